"""A versioned Parquet table with atomic writes.

Every write goes to its own ``version=N`` directory and becomes visible only once it has a marker file in ``commits``.
Files are never overwritten or deleted, so a job can read a table while replacing it. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.execution import collect_metrics
from driftline.operators.versions import get_latest_per_key, upsert_rows
from driftline.sources.files import create_marker, glob_paths

# A version is a full snapshot, a full rewrite of some partitions, or a delta on top of earlier versions.
_WHOLE = "whole"
_PARTS = "parts"
_CHANGES = "changes"
# A merged version adds no new rows. It is a compacted copy of the appends starting at the version in its note.
_MERGED = "merged"

# After this many upserts, the affected partitions are compacted to keep reads cheap.
MAX_PENDING_UPSERTS = 16
# Tiered compaction: this many appends are merged into one directory, this many of those into a larger one, and so on.
APPENDS_PER_MERGE = 16


class MissingTableError(RuntimeError):
    """Raised when a required table does not exist."""


class Commit(NamedTuple):
    """A completed write, parsed from the name of its marker file."""

    version: int
    kind: str
    note: str

    @classmethod
    def of(cls, marker_path: str) -> Commit:
        version, kind, note = marker_path.rpartition("/")[2].split("-", 2)
        return cls(int(version), kind, note)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


@dataclasses.dataclass(frozen=True, eq=False)
class Table:
    """A versioned table at ``path``. If ``key`` is set, later rows replace earlier rows with the same key.

    ``part`` is an integer partition expression, such as the month; for a keyed table, it must be derived from
    the key. Every commit is tagged with ``note``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    part: Column | None = None
    note: str = "batch"

    def noted(self, note: object) -> Table:
        """Return a handle to the same table that tags its commits with ``note``."""
        return dataclasses.replace(self, note=str(note))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.versions())

    def versions(self) -> list[int]:
        """Return the active versions: the latest full snapshot and the versions after it."""
        return list_active_versions(self.spark, self.path)

    def progress_in(self, source: Table) -> int:
        """Return the ``source`` version in the latest commit's note; 0 if there is none or it is no longer active."""
        notes = [commit.note for commit in list_active_commits(self.spark, self.path)]
        return (
            int(notes[-1]) if notes and notes[-1] in map(str, source.versions()) else 0
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, self.schema))

    def read(
        self, missing_ok: bool = False, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result.

        If ``near`` is given, prune the scan to the partitions that its rows belong to.
        """
        commits = self._commits_to_read()
        if not commits and not missing_ok:
            raise MissingTableError(f"There is no table at {self.path}.")
        partition_filter = F.lit(True)
        if near is not None and self.part is not None:
            partition_filter = F.col("part").isin(
                collect_metrics(near, parts=F.collect_set(self.part))["parts"]
            )
        if not self.key:
            return self._scan([commit.version for commit in commits], partition_filter)
        base_versions, delta_versions = _split_base_and_delta_versions(commits)
        base = self._scan(
            base_versions, partition_filter & self._is_newest_of_part(base_versions)
        )
        if not delta_versions:
            return base
        changes = self._scan(delta_versions, partition_filter, "version")
        latest_changes = (
            get_latest_per_key(changes, self.key, ["version"])
            if len(delta_versions) > 1
            else changes
        )
        return upsert_rows(base, latest_changes.drop("version"), self.key)

    def read_added(self, after: int) -> DataFrame:
        """Read the rows written by versions later than ``after``."""
        return self._scan([version for version in self.versions() if version > after])

    def read_own(self) -> DataFrame:
        """Read the rows from commits tagged with this table's ``note``."""
        commits = list_active_commits(self.spark, self.path)
        return self._scan(
            [commit.version for commit in commits if commit.note == self.note]
        )

    def read_marked(self, marker_paths: Iterable[str]) -> DataFrame:
        """Read the rows committed by the given marker files, skipping versions that are no longer active."""
        return self._scan(
            sorted(
                {Commit.of(marker).version for marker in marker_paths}
                & set(self.versions())
            )
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        return self._write(rows, _WHOLE)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` atomically and return them read back from storage."""
        written = self._write(rows, _CHANGES if self.exists() else _WHOLE)
        if not self.key:
            self._merge_appends()
        return written

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them read back from storage."""
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by.")
        written = self.append(rows)
        _, delta_versions = _split_base_and_delta_versions(self._commits_to_read())
        if len(delta_versions) >= MAX_PENDING_UPSERTS:
            self._write(
                self.read(near=self._scan(delta_versions)),
                _WHOLE if self.part is None else _PARTS,
            )
        return written

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        version_dirs = glob_paths(self.spark, f"{self.path}/version=*")
        version = (
            max(
                (int(version_dir.rpartition("=")[2]) for version_dir in version_dirs),
                default=0,
            )
            + 1
        )
        rows = rows.to(StructType.fromDDL(self.schema))
        partition_columns = []
        if self.part is not None:
            rows = rows.withColumn("part", self.part).hint("rebalance", "part")
            partition_columns = ["part"]
        rows.write.partitionBy(*partition_columns).parquet(
            f"{self.path}/version={version}"
        )
        create_marker(self.spark, f"{self.path}/commits/{version}-{kind}-{self.note}")
        return self._scan([version])

    def _merge_appends(self) -> None:
        """Compact appends in tiers, keeping directories per read and copies per row logarithmic in the append count."""
        append_versions = self.versions()[1:]
        merge_count = 1
        while (
            append_versions
            and len(append_versions) % (merge_count * APPENDS_PER_MERGE) == 0
        ):
            merge_count *= APPENDS_PER_MERGE
        if merge_count > 1:
            first_version = append_versions[-merge_count]
            rows = self._scan(
                [
                    commit.version
                    for commit in self._commits_to_read()
                    if commit.version >= first_version
                ]
            )
            self.noted(first_version)._write(rows.hint("rebalance"), _MERGED)

    def _commits_to_read(self) -> list[Commit]:
        """Return the active commits, with compaction commits replacing the commits that they cover."""
        commits: list[Commit] = []
        for commit in list_active_commits(self.spark, self.path, merged=True):
            if commit.kind == _MERGED:
                commits = [
                    earlier for earlier in commits if earlier.version < int(commit.note)
                ]
            commits.append(commit)
        return commits

    def _is_newest_of_part(self, base_versions: Sequence[int]) -> Column:
        if len(base_versions) < 2:
            return F.lit(True)
        paths = glob_paths(
            self.spark,
            f"{self.path}/version={{{','.join(map(str, base_versions))}}}/part=*",
        )
        partitions = sorted(
            (int(v), p)
            for v, p in re.findall(r"version=(\d+)/part=(\d+)$", "\n".join(paths), re.M)
        )
        latest_by_partition = {
            part: f"{version}/{part}" for version, part in partitions
        }
        return F.concat_ws("/", "version", "part").isin(
            list(latest_by_partition.values())
        )

    def _scan(
        self,
        versions: Sequence[int],
        wanted: Column | str = "true",
        *extra_columns: str,
    ) -> DataFrame:
        schema = f"{self.schema}, version int" + (
            "" if self.part is None else ", part int"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        version_dirs = [f"{self.path}/version={version}" for version in versions]
        rows = (
            reader.parquet(*version_dirs)
            if version_dirs
            else create_empty_df(self.spark, schema)
        )
        return rows.filter(wanted).select(
            *StructType.fromDDL(self.schema).fieldNames(), *extra_columns
        )


def _split_base_and_delta_versions(
    commits: Sequence[Commit],
) -> tuple[list[int], list[int]]:
    """Return the base versions, which hold complete partitions, and the delta versions after the latest base."""
    base_versions = [commit.version for commit in commits if commit.kind != _CHANGES]
    return base_versions, [
        commit.version for commit in commits if commit.version > base_versions[-1]
    ]


def list_active_commits(
    spark: SparkSession, path: str, merged: bool = False
) -> list[Commit]:
    """List the commits at ``path`` from the latest full snapshot onward, including compactions only if ``merged``."""
    commits = sorted(map(Commit.of, glob_paths(spark, f"{path}/commits/[0-9]*")))
    snapshot_version = max(
        (commit.version for commit in commits if commit.kind == _WHOLE), default=0
    )
    return [
        commit
        for commit in commits
        if commit.version >= snapshot_version and (merged or commit.kind != _MERGED)
    ]


def list_active_versions(spark: SparkSession, path: str) -> list[int]:
    """List the version numbers of the commits returned by ``list_active_commits``."""
    return [commit.version for commit in list_active_commits(spark, path)]
