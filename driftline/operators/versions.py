"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import estimate_size_bytes
from driftline.operators.joins import join_dimension
from driftline.session import broadcast_limit


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts highest by ``order_cols``.

    Partial aggregation runs before the shuffle, so a hot key contributes at most one row per input partition.
    """
    value_cols = [name for name in df.columns if name not in {*keys, *order_cols}]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def upsert_rows(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``changes_df``, plus the rows of ``existing_df`` whose key is not among them.

    If the changed keys are too large to broadcast, only existing rows within the changed time ranges are shuffled.
    """
    changed_keys_df = changes_df.select(*keys)
    if len(keys) == 1 or estimate_size_bytes(changed_keys_df) <= broadcast_limit(
        existing_df.sparkSession
    ):
        return changes_df.unionByName(
            existing_df.join(changed_keys_df, list(keys), "left_anti")
        )
    in_range_df, out_of_range_df = split_by_change_range(
        existing_df, changed_keys_df, keys
    )
    return changes_df.unionByName(
        in_range_df.join(changed_keys_df, list(keys), "left_anti")
    ).unionByName(out_of_range_df)


def split_by_change_range(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows inside and outside the time range that ``changes_df`` covers for their series.

    The last of ``keys`` is the time column and the others identify the series. Changes tend to be recent, so
    only a small part of a long history needs to be joined with them.
    """
    *series_keys, time_col = keys
    ranges_df = changes_df.groupBy(*series_keys).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    is_in_range = (
        F.col(time_col).between(F.col("_first"), F.col("_last")).eqNullSafe(True)
    )
    joined_df = join_dimension(existing_df, ranges_df, series_keys, "left")
    return joined_df.filter(is_in_range).select(*existing_df.columns), joined_df.filter(
        ~is_in_range
    ).select(*existing_df.columns)
