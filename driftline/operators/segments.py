"""Window computations on skewed data, where some series are too long for one task.

``split`` isolates the long series and divides them into consecutive segments of similar size. Windows
then run within each segment, which receives only the state it needs from earlier segments: trailing rows
for bounded windows and totals for running aggregates. Results match those of unsegmented windows,
apart from floating-point rounding in sums. Short series take one ordinary pass without this overhead.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import materialize_with_metrics, collect_metrics, stored
from driftline.operators.joins import salted_join
from driftline.operators.series import SeriesSpec, get_latest_rows
from driftline.session import (
    segment_rows,
    get_shuffle_partitions,
    get_hot_key_threshold,
)

SEGMENT = "_segment"
_IS_LAST_SEGMENT = "_is_last_segment"

# A boundary follows every 80th sampled row, so each segment except a series' last has at least 80 rows.
MIN_SEGMENT_ROWS = 80
# One task sorts a series' sampled rows. Above roughly this count they are downsampled, giving larger segments.
MAX_MARKS_PER_SERIES = 16_000_000
# Up to this many segments, a table with one row per segment is under 20 MB. Larger tables use a shuffle join.
MAX_BROADCAST_SEGMENTS = 200_000
# Boundaries per page in a shuffle join, roughly the square root of the maximum boundary count per series.
CUTS_PER_PAGE = 512

# Each running aggregate, paired with a function that merges an earlier partial result with a later one.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda prior, current: F.coalesce(prior + current, prior, current)),
    "count": (F.count, lambda prior, current: F.coalesce(prior + current, current)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SegmentedFrame:
    """A DataFrame split into ``short`` series and, if any, ``long`` series tagged with a ``SEGMENT`` column."""

    series: SeriesSpec
    short: DataFrame
    long: DataFrame | None = None
    segment_count: int = 0
    min_segment_rows: int = MIN_SEGMENT_ROWS

    @property
    def within_segments(self) -> SeriesSpec:
        """The spec that treats each segment as a separate series."""
        return self.series.by(SEGMENT)

    @property
    def across_segments(self) -> SeriesSpec:
        """The spec for a table with one row per segment, ordered by segment."""
        return SeriesSpec(self.series.keys, SEGMENT)

    @property
    def rows(self) -> DataFrame:
        """The union of the short and long series, without the segment columns."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(SEGMENT, _IS_LAST_SEGMENT))
        )

    def map(
        self, transform: Transform, on_long: Transform | None = None
    ) -> SegmentedFrame:
        """Apply ``transform`` to all series, using ``on_long`` instead for the long ones if provided."""
        long_df = None if self.long is None else (on_long or transform)(self.long)
        return replace(self, short=transform(self.short), long=long_df)

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition long-series rows by segment, with a fixed partition count that Spark will not coalesce."""
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *self.within_segments.keys
        )

    def join_segments(self, rows: DataFrame, per_segment_df: DataFrame) -> DataFrame:
        """Join long-series rows to a table with at most one row per segment."""
        can_broadcast = self.segment_count <= MAX_BROADCAST_SEGMENTS
        return rows.join(
            F.broadcast(per_segment_df) if can_broadcast else per_segment_df,
            list(self.within_segments.keys),
        )

    def with_overlap(
        self,
        compute: Callable[[DataFrame, SeriesSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> SegmentedFrame:
        """Compute windows that span at most ``before`` preceding rows and ``after`` following rows."""
        segment_spec = self.within_segments

        def compute_with_overlap(rows: DataFrame) -> DataFrame:
            self.require_segment_rows(before + after)
            trailing_df = get_latest_rows(
                rows.filter(~F.col(_IS_LAST_SEGMENT)), before + after, segment_spec
            ).drop("recency")
            overlap_df = trailing_df.withColumns(
                {SEGMENT: F.col(SEGMENT) + 1, "_own": F.lit(False)}
            )
            extended_df = self.distribute(
                rows.withColumn("_own", F.lit(True)).unionByName(overlap_df)
            )
            # Deduplicate the overlap: emit each row from the segment that owns the last row of its window.
            should_emit = F.coalesce(
                F.lead("_own", after).over(segment_spec.ordered),
                F.max(_IS_LAST_SEGMENT).over(segment_spec.whole),
            )
            return (
                compute(extended_df.withColumn("_kept", should_emit), segment_spec)
                .filter("_kept")
                .drop("_own", "_kept")
            )

        result = self.map(lambda rows: compute(rows, self.series), compute_with_overlap)
        return replace(result, min_segment_rows=self.min_segment_rows - after)

    def with_running(self, **outputs: tuple[str, Column]) -> SegmentedFrame:
        """Add running aggregates over each series, specified as ``name=(kind, column)``.

        Supported kinds are ``sum``, ``count``, ``min`` and ``max``. Each includes the current row.
        """
        agg_exprs = {
            name: _RUNNING_AGGREGATES[kind][0](value)
            for name, (kind, value) in outputs.items()
        }

        def with_running_aggregates(rows: DataFrame, series: SeriesSpec) -> DataFrame:
            return rows.withColumns(
                {
                    name: agg_expr.over(series.so_far)
                    for name, agg_expr in agg_exprs.items()
                }
            )

        def with_prior_totals(rows: DataFrame) -> DataFrame:
            prior_cols, merged_cols = {}, {}
            for name, (kind, _) in outputs.items():
                agg_fn, merge_fn = _RUNNING_AGGREGATES[kind]
                cumulative_fn = F.sum if kind == "count" else agg_fn
                prior_cols[f"_earlier_{name}"] = cumulative_fn(agg_exprs[name]).over(
                    self.across_segments.earlier
                )
                merged_cols[name] = merge_fn(F.col(f"_earlier_{name}"), F.col(name))
            totals_df = rows.groupBy(*self.within_segments.keys).agg(
                *(prior_cols[name].alias(name) for name in prior_cols)
            )
            running_df = with_running_aggregates(
                self.distribute(rows), self.within_segments
            )
            return (
                self.join_segments(running_df, totals_df)
                .withColumns(merged_cols)
                .drop(*prior_cols)
            )

        return self.map(
            lambda rows: with_running_aggregates(rows, self.series), with_prior_totals
        )

    def require_segment_rows(self, rows: int) -> None:
        """Raise unless every non-final segment is guaranteed to have at least ``rows`` rows."""
        if rows > self.min_segment_rows:
            raise ValueError(
                f"This needs a split with min_segment_rows of at least {rows}."
            )


def split(
    df: DataFrame,
    series: SeriesSpec,
    min_segment_rows: int = MIN_SEGMENT_ROWS,
    is_stored: bool = False,
) -> SegmentedFrame:
    """Split each series that is too long for one task into segments of about ``spark.driftline.segmentRows`` rows.

    Boundaries come from a hash-based sample, so they follow the data distribution and are deterministic
    across task retries. ``df`` is read several times, so it is materialized unless ``is_stored`` is set.
    """
    df = df if is_stored else stored(df)
    spark = df.sparkSession
    keys = list(series.keys)
    order = series.order
    row_hash = F.xxhash64(*keys, order)
    sample_interval = max(segment_rows(spark) // min_segment_rows, 1)
    sample_df = (
        df.filter(F.pmod(row_hash, sample_interval) == 0)
        .select(*keys, order)
        .distinct()
    )
    sample_df, sample_metrics = materialize_with_metrics(sample_df, count=F.count("*"))
    if sample_metrics["count"] <= min_segment_rows:
        return SegmentedFrame(series, df)
    hot_key_threshold = get_hot_key_threshold(
        spark, sample_metrics["count"] * sample_interval
    )
    if sample_metrics["count"] > MAX_MARKS_PER_SERIES:
        max_samples = collect_metrics(
            sample_df.groupBy(*keys).count(), most=F.max("count")
        )["most"]
        sample_interval *= math.ceil(max_samples / MAX_MARKS_PER_SERIES)

    boundaries_df, boundary_metrics = materialize_with_metrics(
        sample_df.filter(F.pmod(row_hash, sample_interval) == 0)
        .selectExpr("*", f"row_number() {series.over} - 1 AS _marks_before")
        .filter(f"_marks_before > 0 AND _marks_before % {min_segment_rows} = 0")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(order)).alias("_cuts"),
            F.count("*").alias("_cut_count"),
        )
        .filter(
            F.col("_cut_count") + 1
            > hot_key_threshold / (min_segment_rows * sample_interval)
        ),
        segments=F.expr("sum(size(_cuts) + 1)"),
        most_cuts=F.expr("max(size(_cuts))"),
    )
    if not boundary_metrics["segments"]:
        return SegmentedFrame(series, df)

    if boundary_metrics["segments"] <= MAX_BROADCAST_SEGMENTS:
        short_df = df.join(F.broadcast(boundaries_df), keys, "left_anti")
        long_df = _with_boundary_count(
            df.join(F.broadcast(boundaries_df), keys),
            order,
            boundary_metrics["most_cuts"],
            SEGMENT,
        )
    else:
        short_df, long_df = _split_by_paged_boundaries(
            df, boundaries_df, series, boundary_metrics["most_cuts"]
        )
    long_df = long_df.withColumn(
        _IS_LAST_SEGMENT, F.col(SEGMENT) == F.col("_cut_count")
    ).drop("_cut_count")
    return SegmentedFrame(
        series, short_df, long_df, boundary_metrics["segments"], min_segment_rows
    )


def materialize_and_split(
    df: DataFrame, series: SeriesSpec
) -> tuple[SegmentedFrame, int]:
    """Materialize ``df`` and ``split`` it unless it fits in one task. Also return its row count."""
    df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    fits_one_task = metrics["rows"] <= segment_rows(df.sparkSession)
    return (
        SegmentedFrame(series, df)
        if fits_one_task
        else split(df, series, is_stored=True)
    ), metrics["rows"]


def number_rows(df: DataFrame, order: Column, output_col: str) -> tuple[DataFrame, int]:
    """Add a global 1-based row number sorted by ``order``, which must be unique. Also return the row count."""
    keyed_df = df.withColumns({"_all": F.lit(0), "_order": order})
    segmented, row_count = materialize_and_split(
        keyed_df, SeriesSpec(("_all",), "_order")
    )
    return (
        segmented.with_running(**{output_col: ("count", F.lit(1))}).rows.select(
            *df.columns, output_col
        ),
        row_count,
    )


def _split_by_paged_boundaries(
    df: DataFrame, boundaries_df: DataFrame, series: SeriesSpec, most_cuts: int
) -> tuple[DataFrame, DataFrame]:
    """Return short- and long-series rows. Rows join to an index of each page's last boundary, then to one full page."""
    keys, page_size = list(series.keys), CUTS_PER_PAGE
    index_df = boundaries_df.selectExpr(
        *keys,
        "_cut_count",
        f"filter(_cuts, (cut, i) -> i % {page_size} = {page_size - 1}) AS _cuts",
    )
    pages_sql = f"transform(sequence(0, size(_cuts), {page_size}), first -> slice(_cuts, first + 1, {page_size}))"
    pages_df = boundaries_df.selectExpr(
        *keys, f"posexplode({pages_sql}) AS (_page, _cuts)"
    )

    paged_df = stored(
        _with_boundary_count(
            salted_join(df, index_df, keys, "left"),
            series.order,
            most_cuts // page_size,
            "_page",
        )
    )
    long_df = salted_join(
        paged_df.filter("_cut_count IS NOT NULL"), pages_df, [*keys, "_page"], "inner"
    )
    long_df = _with_boundary_count(
        long_df, series.order, page_size, SEGMENT
    ).withColumn(SEGMENT, F.expr(f"_page * {page_size} + {SEGMENT}"))
    return paged_df.filter("_cut_count IS NULL").drop("_cut_count", "_page"), stored(
        long_df.drop("_page")
    )


def _with_boundary_count(
    df: DataFrame, order: str, most_cuts: int, output_col: str
) -> DataFrame:
    """Count the ``_cuts`` at or before each row using binary search, unrolled to stay in generated code."""
    df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(most_cuts.bit_length()))):
        boundary_reached = f"get(_cuts, {output_col} + {step - 1}) <= `{order}`"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({boundary_reached}, {step}, 0)")
        )
    # The explode blocks predicate pushdown, which would double a filter's expression size at each step.
    return df.withColumn(output_col, F.explode(F.array(output_col))).drop("_cuts")
