"""Conversion of stored string-typed bars to a long-format panel: one numeric row per symbol and timestamp.

Bars with a timestamp outside the years 1 to 9999, such as one given in nanoseconds, are excluded from all panels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import quote_volume, parse_double
from driftline.functions.times import epoch_to_timestamp, is_in_timestamp_range
from driftline.operators.joins import join_dimension
from driftline.operators.segments import number_rows
from driftline.operators.series import BY_SYMBOL
from driftline.session import segment_rows, get_shuffle_partitions

QUOTE_ASSET = "USDT"
MIN_HISTORY_ROWS = 365


def filter_by_quote_asset(df: DataFrame, quote_asset: str = QUOTE_ASSET) -> DataFrame:
    """Keep the rows whose symbol ends with ``quote_asset`` (case-sensitive)."""
    return df.filter(F.col("symbol").endswith(quote_asset))


def count_history_rows(bars: DataFrame, min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Return the ``row_count`` of each ``coin_id`` with at least ``min_rows`` stored rows, including duplicates."""
    counts = (
        bars.filter("coin_id IS NOT NULL")
        .groupBy("coin_id")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") >= min_rows)


def filter_by_min_history(
    instruments: DataFrame, bars: DataFrame, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Keep the instruments with at least ``min_rows`` stored rows. IDs that share a symbol are counted separately."""
    return instruments.join(
        count_history_rows(bars, min_rows).selectExpr("coin_id AS id"),
        "id",
        "left_semi",
    )


def join_symbols(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each row's ``symbol``, dropping rows whose ``coin_id`` is null or matches no instrument."""
    return join_dimension(
        bars, instruments.selectExpr("id AS coin_id", "symbol"), ["coin_id"]
    )


def to_panel_rows(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Apply ``join_symbols`` and convert ``opentime`` to a timestamp with second precision."""
    epoch_ms = F.col("opentime")
    return join_symbols(
        bars.filter(is_in_timestamp_range(epoch_ms)), instruments
    ).withColumn("opentime", epoch_to_timestamp(epoch_ms))


def close_panel(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the maximum parseable ``close`` per symbol and second, or null if there is none."""
    return _aggregate_by_symbol_and_time(
        bars, instruments, close=F.max(parse_double("closeprice"))
    )


def range_panel(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return ``close_panel`` plus the maximum parseable ``high`` and ``volume`` and the minimum ``low``."""
    return _aggregate_by_symbol_and_time(
        bars,
        instruments,
        high=F.max(parse_double("highprice")),
        low=F.min(parse_double("lowprice")),
        close=F.max(parse_double("closeprice")),
        volume=F.max(parse_double("volume")),
    )


def trading_panel(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return ``close_panel`` plus ``row_count`` and the quote volume count (``valued_count``) and sum (``traded_value``)."""
    close = parse_double("closeprice")
    traded_value = quote_volume(close, parse_double("volume"))
    totals = {
        "row_count": F.count("*"),
        "valued_count": F.count(traded_value),
        "traded_value": F.sum(traded_value),
    }
    return _aggregate_by_symbol_and_time(
        bars, instruments, close=F.max(close), **totals
    )


def traded_values(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return ``close``, ``volume`` and their product ``quote_volume`` for each stored row, without deduplicating."""
    parsed = to_panel_rows(bars, instruments).select(
        "symbol",
        "opentime",
        parse_double("closeprice").alias("close"),
        parse_double("volume").alias("volume"),
    )
    return parsed.withColumn(
        "quote_volume", quote_volume(F.col("close"), F.col("volume"))
    )


def order_by_time(df: DataFrame, newest_first: bool = False) -> DataFrame:
    """Sort by time, then symbol. The input partition ID breaks ties so that duplicates can spread across tasks."""
    time_order = F.desc("opentime") if newest_first else F.asc("opentime")
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(time_order, "symbol", "_origin")
        .drop("_origin")
    )


def get_last_n_bars(symbol_bars: DataFrame, limit: int, end_time: int) -> DataFrame:
    """Return all rows at each symbol's latest ``limit`` distinct times up to ``end_time``, with their ``recency`` rank.

    Identical rows are deduplicated for ranking, then restored in batches distributed across tasks.
    """
    spark = symbol_bars.sparkSession
    batch_size = segment_rows(symbol_bars.sparkSession)
    deduplicated = (
        symbol_bars.filter(F.col("opentime") <= end_time)
        .groupBy(*symbol_bars.columns)
        .count()
    )
    recent = deduplicated.withColumn(
        "recency", F.dense_rank().over(BY_SYMBOL.newest_first)
    ).filter(f"recency <= {limit}")
    batches = recent.selectExpr(
        "*", f"explode(sequence(1, count, {batch_size})) AS _first"
    )
    repartitioned = batches.repartition(
        get_shuffle_partitions(spark), "symbol", "opentime", "_first"
    )
    expanded = repartitioned.selectExpr(
        "*", f"explode(sequence(_first, least(_first + {batch_size - 1}, count)))"
    )
    return expanded.select(*symbol_bars.columns, "recency")


def build_close_matrix(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert a panel to wide format, returning a header and a matrix.

    The header maps each symbol to its 1-based ``position`` in code point order. The matrix has one row
    per timestamp, whose ``closes`` array holds each symbol's close at that position. Only existing closes
    are shuffled; missing positions are padded with nulls afterwards.
    """
    header, num_symbols = number_rows(
        panel.select("symbol").distinct(), F.col("symbol"), "position"
    )
    sparse_rows = (
        join_dimension(panel, header, ["symbol"])
        .groupBy("opentime")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(position) AS position, close))) AS cells"
            ),
            F.count("close").alias("close_count"),
        )
    )
    nulls_before = "array_repeat(double(NULL), cell.position - coalesce(get(cells, i - 1).position, 0) - 1)"
    nulls_after = (
        f"array_repeat(double(NULL), {num_symbols} - element_at(cells, -1).position)"
    )
    closes = f"flatten(transform(cells, (cell, i) -> array_append({nulls_before}, cell.close))) || {nulls_after}"
    return header, sparse_rows.selectExpr(
        "opentime", f"{closes} AS closes", "close_count"
    )


def pivot_closes(panel: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot closes to one row per panel timestamp and one column per symbol, for a short list of ``symbols``."""
    close_cols = (
        F.max(F.when(F.col("symbol") == symbol, F.col("close"))).alias(symbol)
        for symbol in symbols
    )
    return panel.groupBy("opentime").agg(*close_cols)


def _aggregate_by_symbol_and_time(
    bars: DataFrame, instruments: DataFrame, **aggregates: Column
) -> DataFrame:
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        to_panel_rows(bars, instruments).groupBy("symbol", "opentime").agg(*agg_exprs)
    )
