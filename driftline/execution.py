"""Helpers to materialize DataFrames and measure their size, so jobs can choose a plan that fits the data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from driftline.session import make_unique_path, get_shared_folder

# Spark reads files in splits of at least 4 MiB, but a much smaller amount of compressed text can keep a core busy.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for compression, size statistics, column pruning and predicate pushdown."""
    path = make_unique_path(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute the named aggregates in the same pass."""
    observed_df, observation = _observe(frame, metrics)
    return materialize(observed_df), observation.get


def store_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` as Parquet and compute the named aggregates in the same pass."""
    observed_df, observation = _observe(frame, metrics)
    return stored(observed_df), observation.get


def collect_metrics(frame: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute the named aggregates of ``frame`` without the extra shuffle that ``agg`` would need."""
    observed_df, observation = _observe(frame, metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``. For a scan, this is based on file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use all cores, ahead of expensive per-row work."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(frame)
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    return (
        frame.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else frame
    )


def _observe(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
