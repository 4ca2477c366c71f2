"""Exact quantiles and quantile buckets.

For ``n`` sorted values and ``parts`` buckets, edge ``j`` is the value at the zero-based rank
``j * (n - 1) / parts``, interpolated linearly. Ranks use integer arithmetic, so an edge at an
integer rank is exactly that value. Buckets are right-closed and the minimum is in bucket 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.execution import materialize_with_metrics, collect_metrics
from driftline.operators.joins import join_dimension
from driftline.operators.segments import split
from driftline.operators.series import SeriesSpec
from driftline.session import get_hot_key_threshold

# Maximum rank error of a percentile sketch, as a fraction of the group's row count.
_SKETCH_RANK_ERROR = 0.0002


@dataclass(frozen=True)
class BucketSpec:
    """Specification of ``parts`` quantile buckets, numbered from 0 in the output column ``name``.

    With ``merge_equal_edges``, duplicate edges are dropped: ties yield fewer buckets and a constant group has none.
    Otherwise all edges are kept, and a constant group falls entirely in bucket 0.
    """

    name: str
    parts: int
    merge_equal_edges: bool


DECILES = BucketSpec("decile", 10, merge_equal_edges=True)
QUARTILES = BucketSpec("quartile", 4, merge_equal_edges=False)


def with_bucket(
    frame: DataFrame, value: str, groups: Sequence[str], buckets: BucketSpec
) -> DataFrame:
    """Add each row's quantile bucket by non-null ``value`` within its group, of any size; null for a null value.

    Groups that fit in one task are ranked there; rows of larger groups are compared with the group's exact edges.
    """
    keys = list(groups) or ["_all"]
    materialized, metrics = materialize_with_metrics(
        frame.withColumn("_all", F.lit(0)), rows=F.count("*")
    )
    hot_key_threshold = get_hot_key_threshold(frame.sparkSession, metrics["rows"])
    large_groups = (
        materialized.groupBy(*keys).count().filter(F.col("count") > hot_key_threshold)
    )
    large_row_count = metrics["rows"] if metrics["rows"] > hot_key_threshold else 0
    if large_row_count and groups:
        large_row_count = collect_metrics(large_groups, rows=F.sum("count"))["rows"]

    if not large_row_count:
        bucketed = with_bucket_by_rank(materialized, value, keys, buckets)
    elif large_row_count == metrics["rows"]:
        bucketed = _with_bucket_by_edges(materialized, value, keys, buckets)
    else:
        small_df, large_df = (
            join_dimension(materialized, large_groups, keys, how)
            for how in ("left_anti", "left_semi")
        )
        bucketed_by_rank = with_bucket_by_rank(small_df, value, keys, buckets)
        bucketed = bucketed_by_rank.unionByName(
            _with_bucket_by_edges(large_df, value, keys, buckets)
        )
    return bucketed.select(*frame.columns, buckets.name)


def with_bucket_by_rank(
    frame: DataFrame, value: str, groups: Sequence[str], buckets: BucketSpec
) -> DataFrame:
    """Compute ``with_bucket`` with a single sort, for groups known to fit in one task.

    An edge lies below a value exactly when its rank is less than the number of smaller values, and two
    edges are equal exactly when their ranks fall in the same run of ties, so edge values are never computed.
    """
    series = SeriesSpec((*groups, "_has_value"), value)
    num_buckets = buckets.parts
    range_window = series.ordered.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_cols = {
        "_place": F.row_number().over(series.ordered),
        "_smaller": F.rank().over(series.ordered).cast("long") - 1,
        "_not_greater": F.count("*").over(range_window),
        "_last_rank": F.count("*").over(series.whole) - 1,
    }
    ranked = frame.withColumn("_has_value", F.col(value).isNotNull()).withColumns(
        rank_cols
    )
    edges_below = (
        f"({num_buckets} * _smaller + _last_rank - 1) DIV greatest(_last_rank, 1)"
    )
    bucket = f"greatest({edges_below} - 1, 0)"
    if buckets.merge_equal_edges:
        duplicate_edges = f"greatest({num_buckets} * (_not_greater - 1) DIV greatest(_last_rank, 1) - {edges_below}, 0)"
        duplicates_per_value = F.expr(
            f"if(_place = _not_greater, {duplicate_edges}, 0)"
        )
        ranked = ranked.withColumn(
            "_repeats", F.sum(duplicates_per_value).over(range_window)
        )
        is_constant = "_smaller = 0 AND _not_greater > _last_rank"
        bucket = f"if({is_constant}, NULL, greatest({edges_below} - (_repeats - {duplicate_edges}) - 1, 0))"
    bucketed = ranked.withColumn(
        buckets.name, F.expr(f"if(_has_value, int({bucket}), NULL)")
    )
    return bucketed.drop(*rank_cols, "_has_value", "_repeats")


def with_quartile(
    frame: DataFrame, value: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``quartile``, from ``Q1`` for the lowest values in a group to ``Q4`` for the highest."""
    return with_bucket(frame, value, groups, QUARTILES).withColumn(
        "quartile", F.expr("'Q' || string(quartile + 1)")
    )


def compute_quantile_edges(
    frame: DataFrame, value: str, groups: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return ``edges``, an array of ``num_buckets + 1`` edges from minimum to maximum, per group of any size.

    Large groups are range-partitioned by value and counted; only the few ranges containing an edge are
    sorted. Equal values are pre-aggregated, so ties cause no skew. ``frame`` is read several
    times and must be deterministic: materialize it first if it is computed.
    """
    edge = F.expr("if(_lower = _upper, _lower, _lower + (_upper - _lower) * _fraction)")
    neighbours = _find_edge_neighbours(frame, value, groups, num_buckets)
    return neighbours.groupBy(*groups).agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )


def _find_edge_neighbours(
    frame: DataFrame, value: str, groups: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return the adjacent ``_lower`` and ``_upper`` values and interpolation ``_fraction`` per group and ``_edge``."""
    segmented = split(
        frame.select(*groups, value).dropna(subset=value),
        SeriesSpec(tuple(groups), value),
        is_stored=True,
    )
    # An edge is interpolated from the one or two values whose ranks differ from its own by less than 1.
    is_near_edge = f"_edge * _last_rank BETWEEN {num_buckets} * (_smaller - 1) + 1 AND {num_buckets} * (_smaller + _copies) - 1"

    def compute_ranks_near_edges(df: DataFrame) -> DataFrame:
        ranges = _compute_ranks(df, segmented.across_segments).filter(
            f"exists(sequence(0, {num_buckets}), _edge -> {is_near_edge})"
        )
        segment_spec = segmented.within_segments
        ranges = ranges.select(
            *segment_spec.keys, F.struct("_smaller", "_last_rank").alias("_range")
        )
        global_ranks = {
            "_smaller": F.expr("_range._smaller + _smaller"),
            "_last_rank": F.col("_range._last_rank"),
        }
        return (
            _compute_ranks(
                segmented.join_segments(df, ranges), segment_spec.by("_range")
            )
            .withColumns(global_ranks)
            .drop("_range")
        )

    ranks = segmented.map(
        lambda df: _compute_ranks(df, segmented.series), compute_ranks_near_edges
    ).rows
    neighbours = ranks.selectExpr(
        "*", f"explode(sequence(0, {num_buckets})) AS _edge"
    ).filter(is_near_edge)
    fraction = F.expr(f"_edge * max(_last_rank) % {num_buckets} / {num_buckets}")
    agg_exprs = (
        F.min(value).alias("_lower"),
        F.max(value).alias("_upper"),
        fraction.alias("_fraction"),
    )
    return neighbours.groupBy(*groups, "_edge").agg(*agg_exprs)


def approximate_percentiles(
    frame: DataFrame,
    groups: Sequence[str],
    percents: Sequence[int],
    count_col: str,
    **value_cols: str,
) -> DataFrame:
    """Return one row per group and ``pct``, with the group size in ``count_col`` and each value column's percentile.

    The sketches are mergeable, so a group of any size needs only one small sketch per task.
    """
    fractions = F.expr(
        f"array({', '.join(f'{percent / 100}D' for percent in percents)})"
    )
    accuracy = int(1 / _SKETCH_RANK_ERROR)
    aggregated = frame.groupBy(*groups).agg(
        F.count("*").alias(count_col),
        F.expr(f"array({', '.join(map(str, percents))}) AS pct"),
        *(
            F.percentile_approx(column, fractions, accuracy).alias(name)
            for name, column in value_cols.items()
        ),
    )
    exploded = aggregated.select(
        *groups, count_col, F.inline(F.arrays_zip("pct", *value_cols))
    )
    return exploded.select(*groups, "pct", count_col, *value_cols)


def _with_bucket_by_edges(
    frame: DataFrame, value: str, groups: Sequence[str], buckets: BucketSpec
) -> DataFrame:
    """Bucket by each edge's lower neighbour, which avoids rounding and is exact as no value lies between neighbours."""
    # Two edges can only be equal if both fall exactly on a data value.
    edge_keys = F.collect_list(F.expr("struct(_lower, if(_lower < _upper, _edge, -1))"))
    lower_bounds = F.sort_array(
        F.array_distinct(edge_keys) if buckets.merge_equal_edges else edge_keys
    )["_lower"]
    edges = (
        _find_edge_neighbours(frame, value, groups, buckets.parts)
        .groupBy(*groups)
        .agg(lower_bounds.alias("_lowers"))
    )
    edges_below = " + ".join(
        f"if(get(_lowers, {j}) < `{value}`, 1, 0)" for j in range(1, buckets.parts + 1)
    )
    bucket = F.expr(
        f"if(`{value}` IS NOT NULL AND size(_lowers) > 1, {edges_below}, NULL)"
    )
    return (
        join_dimension(frame, edges, groups, "left")
        .withColumn(buckets.name, bucket)
        .drop("_lowers")
    )


def _compute_ranks(frame: DataFrame, series: SeriesSpec) -> DataFrame:
    """Count equal (``_copies``) and ``_smaller`` rows per series and order value, and add the series' ``_last_rank``."""
    value_counts = frame.groupBy(*series.keys, series.order).agg(
        F.count("*").alias("_copies")
    )
    smaller_count = F.sum("_copies").over(series.so_far) - F.col("_copies")
    return value_counts.withColumns(
        {
            "_smaller": smaller_count,
            "_last_rank": F.sum("_copies").over(series.whole) - 1,
        }
    )
