"""Evaluate the predictive power and backtest performance of forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import simple_return
from driftline.functions.signals import AVERAGE_FORECAST, forecast_pnl
from driftline.functions.stats import (
    mean_offset,
    merge_moments,
    moment_aggregates,
    pearson,
    pearson_p_value,
    sharpe_from_moments,
    sharpe_ratio,
)
from driftline.operators.indicators import running_total
from driftline.operators.quantiles import DECILES, with_bucket_by_rank
from driftline.operators.segments import SegmentedFrame
from driftline.operators.series import BY_SYMBOL, SeriesSpec


def with_pnl(frame: DataFrame, forecast: str = "forecast") -> DataFrame:
    """Add ``pnl``, the return from holding the position implied by ``forecast`` until the next row."""
    return frame.withColumn("pnl", forecast_pnl(F.col(forecast), F.col("next_ret")))


def with_equity(
    frame: DataFrame, of: str = "pnl", series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``equity``, the running sum of a return column; null on rows without a return."""
    return frame.withColumn("equity", running_total(F.col(of), series))


def drop_incomplete(frame: DataFrame, forecast: str = "unit_forecast") -> DataFrame:
    """Drop rows with a missing forecast, ``ret`` or ``next_ret``."""
    return frame.dropna(subset=[forecast, "ret", "next_ret"])


def with_step_returns(
    df: DataFrame, forecast: str = "unit_forecast", series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``step_ret``, the return to the next row regardless of time gaps, and its ``pnl`` and ``equity``."""
    next_close_df = df.withColumn("_next_close", F.lead("close").over(series.ordered))
    step_ret = simple_return(F.col("_next_close"), F.col("close"))
    pnl_df = next_close_df.withColumns(
        {"step_ret": step_ret, "pnl": forecast_pnl(F.col(forecast), step_ret)}
    )
    return with_equity(pnl_df.drop("_next_close"), series=series)


def correlation_test(
    frame: DataFrame,
    x: Column,
    y: Column,
    *extra_aggs: Column,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Compute ``pair_count``, Pearson's ``r``, its ``p_value`` and any ``extra_aggs`` per series."""
    stats = frame.groupBy(*series.keys).agg(
        F.regr_count(x, y).alias("pair_count"), pearson(x, y).alias("r"), *extra_aggs
    )
    return stats.withColumn("p_value", pearson_p_value(F.col("r"), F.col("pair_count")))


def summarize_performance(
    frame: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``pnl`` per group into ``day_count``, ``total_return`` and annualized ``sharpe``, plus any ``extra_aggs``."""
    pnl = F.col("pnl")
    return frame.groupBy(*group_cols).agg(
        F.count(pnl).alias("day_count"),
        F.sum(pnl).alias("total_return"),
        sharpe_ratio(pnl).alias("sharpe"),
        *extra_aggs,
    )


def summarize_backtest(frame: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Apply ``summarize_performance`` to rows with a ``pnl``, adding ``max_drawdown`` and mean daily ``turnover``."""
    trade = (
        F.abs(F.col("forecast") - F.lag("forecast").over(series.ordered))
        / AVERAGE_FORECAST
    )
    curve = _with_drawdown(
        frame.filter("pnl IS NOT NULL").withColumn("_trade", trade), series
    )
    return summarize_performance(
        curve,
        series.keys,
        F.max("_drawdown").alias("max_drawdown"),
        F.avg("_trade").alias("turnover"),
    )


def segmented_performance(segmented: SegmentedFrame) -> DataFrame:
    """Compute ``bar_count``, ``total_return``, ``sharpe_per_bar`` and ``max_drawdown`` for series of any length.

    The maximum drawdown occurs either within one segment or between an earlier peak and a segment's trough.
    """

    def summarize(df: DataFrame, series: SeriesSpec) -> DataFrame:
        curve = _with_drawdown(df.filter("pnl IS NOT NULL"), series)
        extrema = (
            F.max("_peak").alias("peak"),
            F.min("_equity").alias("trough"),
            F.max("_drawdown").alias("drawdown"),
        )
        return curve.groupBy(*series.keys).agg(*moment_aggregates("pnl"), *extrema)

    def summarize_segments(df: DataFrame) -> DataFrame:
        preceding_window = segmented.across_segments.earlier
        opening_equity = F.col("opening")
        cross_segment_drawdown = F.max(opening_equity + F.col("peak")).over(
            preceding_window
        ) - (opening_equity + F.col("trough"))
        return (
            summarize(df, segmented.within_segments)
            .withColumn(
                "opening", F.coalesce(F.sum("total").over(preceding_window), F.lit(0.0))
            )
            .withColumn("drawdown", F.greatest("drawdown", cross_segment_drawdown))
            .withColumn(
                "offset",
                mean_offset(F.expr("total / count"), segmented.across_segments.so_far),
            )
            .groupBy(*segmented.series.keys)
            .agg(
                *(value.alias(name) for name, value in merge_moments().items()),
                F.max("drawdown").alias("drawdown"),
            )
        )

    summary = segmented.map(
        lambda df: summarize(df, segmented.series).drop("peak", "trough"),
        summarize_segments,
    )
    return summary.rows.select(
        *segmented.series.keys,
        F.col("count").alias("bar_count"),
        F.col("total").alias("total_return"),
        sharpe_from_moments().alias("sharpe_per_bar"),
        F.col("drawdown").alias("max_drawdown"),
    )


def with_decile(frame: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Keep the rows with a ``forecast`` and add its ``decile`` within the series, merging duplicate bin edges."""
    return with_bucket_by_rank(
        frame.filter("forecast IS NOT NULL"), "forecast", series.keys, DECILES
    )


def decile_returns(frame: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, forecast range, and count and mean of ``next_ret`` per group and ``decile``."""
    return (
        frame.filter("decile IS NOT NULL")
        .groupBy(*group_cols, "decile")
        .agg(
            F.count("*").alias("row_count"),
            F.count("next_ret").alias("return_count"),
            F.min("forecast").alias("min_forecast"),
            F.max("forecast").alias("max_forecast"),
            F.avg("next_ret").alias("mean_next_ret"),
        )
    )


def quantile_pairs(
    frame: DataFrame, x: str, y: str, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return the points of a two-sample Q-Q plot: ``x`` and ``y`` sorted independently and paired by ``value_rank``."""
    unpivoted = frame.dropna(subset=[x, y]).select(
        *series.keys, F.posexplode(F.array(x, y)).alias("side", "value")
    )
    by_value = SeriesSpec((*series.keys, "side"), "value")
    ranked = unpivoted.withColumn(
        "value_rank", F.row_number().over(by_value.ordered).cast("long")
    )
    pivot_aggs = (
        F.expr(f"max(if(side = {side}, value, NULL))").alias(name)
        for side, name in enumerate((x, y))
    )
    return ranked.groupBy(*series.keys, "value_rank").agg(*pivot_aggs)


def _with_drawdown(frame: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the running sum of ``pnl``, its running peak (floored at zero), and the drawdown from that peak."""
    expanding_window = series.so_far
    return (
        frame.withColumn("_equity", F.sum("pnl").over(expanding_window))
        .withColumn(
            "_peak", F.greatest(F.max("_equity").over(expanding_window), F.lit(0.0))
        )
        .withColumn("_drawdown", F.col("_peak") - F.col("_equity"))
    )
