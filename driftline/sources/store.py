"""Access to the store (a directory of tables maintained by the jobs) and to the jobs' input directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.times import year_month
from driftline.schemas import CORE_TABLES, SCHEMAS
from driftline.session import make_unique_path
from driftline.sources.files import glob_paths
from driftline.sources.table import MissingTableError, Table, list_active_versions

_SPOT_BAR_KEY = ("symbol", "bar_interval", "opentime")


class Store:
    """A collection of tables under ``root``, which defaults to a new, empty path in the cluster's shared directory.

    Every commit made through the store is tagged with ``note``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, note: str = Table.note
    ) -> None:
        self.spark = spark
        self.root = (root or make_unique_path(spark, "store")).rstrip("/")
        self.note = note
        self.instruments = self.table("instruments")
        self.bars = self.table("bars")
        self.spot_bars = self.table("spot_bars")

    def table(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        part: Column | None = None,
    ) -> Table:
        """Return a declared table, or a job-specific table with the given schema, key and partitioning."""
        if name == "spot_bars":
            key = _SPOT_BAR_KEY
            part = year_month(F.col("opentime"))
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema or SCHEMAS[name],
            tuple(key),
            part,
            self.note,
        )

    def setup(self) -> Store:
        """Create the instrument and bar tables if they do not exist. Existing tables are not modified."""
        for name in CORE_TABLES:
            self.table(name).create()
        return self

    def seed(self, data_dir: str, table_names: Sequence[str] = CORE_TABLES) -> Store:
        """Copy the named tables from ``data_dir`` unchanged, skipping any that already have rows in the store.

        Raises ``MissingTableError`` before copying anything if a table exists in neither location.
        """
        tables = {name: self.table(name) for name in table_names}
        missing = [name for name, table in tables.items() if not table.exists()]
        require_tables(self.spark, data_dir, missing)
        for name, table in tables.items():
            if name in missing or (
                has_table(self.spark, data_dir, name) and table.read().isEmpty()
            ):
                table.replace(read_table(self.spark, data_dir, name))
        return self

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report ``name`` with ``df`` and return the rows read back from storage."""
        return self.table(name, df.schema.toNullable().toDDL()).replace(df)

    def published(self, name: str) -> DataFrame:
        """Read a report or an unkeyed table, inferring the schema from its files."""
        path = f"{self.root}/{name}"
        versions = list_active_versions(self.spark, path)
        if not versions:
            raise MissingTableError(f"There is no table at {path}.")
        return self.spark.read.parquet(
            *(f"{path}/version={version}" for version in versions)
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_streams/{stream_name}"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    return Store(spark, data_dir).table(name).exists() or bool(
        glob_paths(spark, f"{data_dir}/{name}.parquet")
    )


def require_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = CORE_TABLES
) -> None:
    """Raise ``MissingTableError`` unless ``data_dir`` has all the named tables."""
    missing = [name for name in table_names if not has_table(spark, data_dir, name)]
    if missing:
        raise MissingTableError(
            f"{data_dir} lacks required tables: {', '.join(missing)}."
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from a store or from the file or directory ``<name>.parquet``."""
    table = Store(spark, data_dir).table(name)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )
