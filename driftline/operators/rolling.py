"""Rolling statistics over the last ``n`` rows of a series.

Spark recomputes a sliding window aggregate for every row, which takes ``n`` steps. Here each row
holds a partial aggregate of one small block, and a window is computed by merging the partial aggregates
of consecutive blocks. That takes about ``2 * sqrt(n)`` steps, shared by all requested windows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.series import BY_SYMBOL, SeriesSpec

# Common lookbacks are multiples of ten, so blocks of ten leave no partial block to aggregate.
_BLOCK_ROWS = 10
# Values scaled to at most this power of two can be squared and summed without overflow.
_SCALED_EXPONENT = 490


class RollingStat(NamedTuple):
    """A statistic of ``column`` over the last ``length`` rows. Variance and deviation use the population formulas."""

    statistic: Literal["min", "max", "mean", "variance", "deviation"]
    column: str
    length: int


def with_rolling(
    df: DataFrame, outputs: Mapping[str, RollingStat], series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add the named rolling statistics. Each is null if its window is incomplete or contains a null.

    Windows end at the current row. For constant values, the mean is exact and the standard deviation is exactly zero.
    """
    if any(stat.length < 1 for stat in outputs.values()):
        raise ValueError("A rolling frame needs at least one row.")
    stddev_cols = {
        stat.column for stat in outputs.values() if stat.statistic == "deviation"
    }
    scale_factors = {
        f"_{column}_scale": _scale_factor(column, series) for column in stddev_cols
    }
    scaled_cols = {
        f"_{column}_scaled": F.col(column) * F.col(f"_{column}_scale")
        for column in stddev_cols
    }
    window_stats, unscaled_cols = dict(outputs), {}
    for name, (statistic, column, length) in outputs.items():
        if column in stddev_cols and statistic in ("mean", "deviation"):
            window_stats[name] = RollingStat(
                "mean" if statistic == "mean" else "variance",
                f"_{column}_scaled",
                length,
            )
            unscaled_cols[name] = (
                F.col(name) if statistic == "mean" else F.sqrt(name)
            ) / F.col(f"_{column}_scale")
    stats_df = _with_window_stats(
        df.withColumns(scale_factors).withColumns(scaled_cols), window_stats, series
    )
    return stats_df.withColumns(unscaled_cols).drop(*scale_factors, *scaled_cols)


def _scale_factor(column: str, series: SeriesSpec) -> Column:
    """Return a factor that prevents overflow and underflow when squaring. It is a power of two, so scaling is lossless."""
    exponent = F.ceil(F.log2(F.max(F.abs(column)).over(series.whole)))
    return F.pow(2.0, _SCALED_EXPONENT - F.greatest(exponent, F.lit(-_SCALED_EXPONENT)))


def _with_window_stats(
    df: DataFrame, outputs: Mapping[str, RollingStat], series: SeriesSpec
) -> DataFrame:
    block_rows = max(
        _BLOCK_ROWS, math.isqrt(max(stat.length for stat in outputs.values()))
    )
    block_stats = {
        _block_column_name(block_stat): block_stat
        for stat in outputs.values()
        for block, _ in _split_into_blocks(stat, block_rows)
        for block_stat in _required_stats(block)
        if block_stat.length > 1
    }
    block_stats_df = _with_merged_blocks(df, block_stats, 1, series)
    return _with_merged_blocks(block_stats_df, outputs, block_rows, series).drop(
        *block_stats
    )


def _with_merged_blocks(
    df: DataFrame,
    outputs: Mapping[str, RollingStat],
    block_rows: int,
    series: SeriesSpec,
) -> DataFrame:
    """Compute ``outputs`` by merging existing partial aggregates over blocks of ``block_rows`` rows."""
    lag_exprs = {
        f"lag(`{_block_column_name(block_stat)}`, {lag}) {series.over} AS `{_block_column_name(block_stat, lag)}`": None
        for stat in outputs.values()
        for block, lag in _split_into_blocks(stat, block_rows)
        for block_stat in _required_stats(block)
        if lag
    }
    passthrough_cols = (f"`{name}`" for name in df.columns if name not in outputs)
    merge_exprs = (
        f"{_build_merge_sql(stat, block_rows)} AS `{name}`"
        for name, stat in outputs.items()
    )
    return df.selectExpr("*", *lag_exprs).selectExpr(*passthrough_cols, *merge_exprs)


def _split_into_blocks(
    stat: RollingStat, block_rows: int
) -> list[tuple[RollingStat, int]]:
    """Split a window into consecutive blocks, newest first, each paired with the lag of its last row."""
    lags = range(0, stat.length, block_rows)
    return [
        (stat._replace(length=min(block_rows, stat.length - lag)), lag) for lag in lags
    ]


def _required_stats(block: RollingStat) -> list[RollingStat]:
    """Return the partial aggregates needed to merge a block with other blocks."""
    return (
        [block, block._replace(statistic="mean")]
        if block.statistic == "variance"
        else [block]
    )


def _block_column_name(block: RollingStat, lag: int = 0) -> str:
    """Return the column name of a block's partial aggregate. A single-row block uses the source column."""
    name = (
        block.column
        if block.length == 1
        else f"_{block.column}_{block.statistic}_{block.length}"
    )
    return f"_{name}_lag_{lag}" if lag else name


def _build_merge_sql(stat: RollingStat, block_rows: int) -> str:
    """Build the SQL expression that merges per-block aggregates into a window statistic."""
    blocks = _split_into_blocks(stat, block_rows)
    if stat.statistic in ("min", "max"):
        block_cols = [f"`{_block_column_name(block, lag)}`" for block, lag in blocks]
        merge_fn = "least" if stat.statistic == "min" else "greatest"
        any_null = " OR ".join(f"{block_col} IS NULL" for block_col in block_cols)
        return (
            f"if({any_null}, NULL, {merge_fn}({', '.join(block_cols)}))"
            if len(blocks) > 1
            else block_cols[0]
        )

    def build_weighted_mean_sql(terms: list[tuple[RollingStat, str]]) -> str:
        weights = (block.length / block_rows for block, _ in terms)
        weighted_terms = (
            term if weight == 1 else f"{term} * {weight}D"
            for weight, (_, term) in zip(weights, terms)
        )
        return f"(({' + '.join(weighted_terms) or f'0D * {reference_mean}'}) / {stat.length / block_rows}D)"

    # Center on the newest block's mean: the deltas are small, so squaring them preserves precision.
    means = [
        (block, f"`{_block_column_name(block._replace(statistic='mean'), lag)}`")
        for block, lag in blocks
    ]
    reference_mean = means[0][1]
    deltas = [(block, f"({mean} - {reference_mean})") for block, mean in means[1:]]
    mean_delta = build_weighted_mean_sql(deltas)
    if stat.statistic == "mean":
        return f"{reference_mean} + {mean_delta}"
    between_block_terms = [(block, f"{delta} * {delta}") for block, delta in deltas]
    within_block_terms = [
        (block, f"`{_block_column_name(block, lag)}`")
        for block, lag in blocks
        if block.length > 1
    ]
    return f"{build_weighted_mean_sql(between_block_terms + within_block_terms)} - {mean_delta} * {mean_delta}"
