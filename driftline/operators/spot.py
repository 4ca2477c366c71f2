"""Deduplication and aggregation of the spot archive, which may store several versions of a bar.

A series is identified by symbol and ``bar_interval``. The most recently fetched version of a bar is used; if it
cannot be parsed, the bar is dropped rather than falling back to an older version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import quote_volume, parse_double
from driftline.functions.times import epoch_to_date
from driftline.operators.segments import MIN_SEGMENT_ROWS, SegmentedFrame, split
from driftline.operators.series import BY_PAIR_AND_INTERVAL, get_latest_rows
from driftline.operators.versions import get_latest_per_key
from driftline.schemas import BAR_VALUES

NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")

_SERIES_KEYS = BY_PAIR_AND_INTERVAL.keys
_TEXT_COLUMNS = dict(zip(NUMERIC_COLUMNS, BAR_VALUES, strict=True))

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_latest_bars(
    spot_bars: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return each bar's latest version, with ``fetched_at`` and ``columns`` parsed as doubles (null if invalid).

    Parsing comes first so that deduplication uses a hash aggregate and values are shuffled as doubles.
    """
    parsed = spot_bars.withColumns(
        {name: parse_double(_TEXT_COLUMNS[name]) for name in columns}
    )
    return get_latest_versions(parsed, columns)


def get_latest_versions(
    versions: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Deduplicate already parsed bars, keeping ``fetched_at`` and ``columns`` from the latest version of each."""
    return versions.groupBy(*_SERIES_KEYS, "opentime").agg(
        F.max("fetched_at").alias("fetched_at"),
        *(F.max_by(name, "fetched_at").alias(name) for name in columns),
    )


def build_close_series(spot_bars: DataFrame, reach: int = 0) -> SegmentedFrame:
    """Return every bar's valid ``close``, with long series segmented to support windows of ``reach`` rows.

    The archive is scanned once, into a narrow table of closes that all later steps read.
    """
    closes = (
        parse_latest_bars(spot_bars, ["close"])
        .drop("fetched_at")
        .filter("close IS NOT NULL")
    )
    return split(closes, BY_PAIR_AND_INTERVAL, max(reach, MIN_SEGMENT_ROWS))


def get_last_bars(spot_bars: DataFrame, limit: int, end_time: int) -> DataFrame:
    """Return each series' last ``limit`` bars up to ``end_time`` (latest version, unparsed), with ``recency``."""
    eligible = spot_bars.filter(F.col("opentime") <= end_time)
    return get_latest_rows(
        get_latest_per_key(eligible, [*_SERIES_KEYS, "opentime"], ["fetched_at"]),
        limit,
        BY_PAIR_AND_INTERVAL,
    )


def compute_quote_volumes(spot_bars: DataFrame) -> DataFrame:
    """Compute each bar's ``quote_volume``; null if its close or volume cannot be parsed."""
    parsed = parse_latest_bars(spot_bars, ["close", "volume"])
    return parsed.withColumn(
        "quote_volume", quote_volume(F.col("close"), F.col("volume"))
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate the output of ``parse_latest_bars`` to one bar per series and UTC ``bar_date``.

    Only bars with all five values non-null are included. ``bar_count`` counts them and may be zero.
    """
    valid_filter = f"FILTER (WHERE {' AND '.join(f'{name} IS NOT NULL' for name in NUMERIC_COLUMNS)})"
    aggregates = {
        "open": "min_by(open, opentime)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, opentime)",
        "volume": "sum(volume)",
        "bar_count": "count(*)",
    }
    by_day = bars.groupBy(
        *_SERIES_KEYS, epoch_to_date(F.col("opentime")).alias("bar_date")
    )
    return by_day.agg(
        *(
            F.expr(f"{aggregate} {valid_filter}").alias(name)
            for name, aggregate in aggregates.items()
        )
    )


def approximate_coverage(spot_bars: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct symbol and bar counts per interval and month."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    month = F.trunc(epoch_to_date(F.col("opentime")), "month").alias("month_start")
    return spot_bars.groupBy("bar_interval", month).agg(
        F.count("*").alias("row_count"),
        approx_distinct("symbol").alias("approx_symbols"),
        approx_distinct("symbol", "opentime").alias("approx_bars"),
    )
