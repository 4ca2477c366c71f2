"""Helpers for creating the Spark session, reading its configuration and locating its shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SEGMENT_ROWS_SETTING = "spark.driftline.segmentRows"
DEFAULT_SEGMENT_ROWS = 40_000

# A key is always hot if it has over 1/8 of the rows of a large dataset, or over 100 segments' worth of rows.
_MIN_TASKS = 8
_MAX_UNSPLIT_SEGMENTS = 100


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session for the jobs, or return the active one.

    Any other session works too: no result depends on the time zone or on ANSI mode.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The jobs have most stages in common; these two settings let them reuse compiled code from the codegen cache.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("driftline").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def segment_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task when a hot key is split into segments."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def get_hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is hot: the average rows per task, clamped to segment-based bounds."""
    rows_per_task = total_rows // max(get_shuffle_partitions(spark), _MIN_TASKS)
    return min(
        max(rows_per_task, segment_rows(spark)),
        _MAX_UNSPLIT_SEGMENTS * segment_rows(spark),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="driftline-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
