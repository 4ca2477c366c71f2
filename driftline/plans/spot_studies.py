"""Research jobs on the spot archive.

Series are not padded and may be heavily skewed: one can be longer than all the others combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import evaluation, spot
from driftline.operators.forecasts import (
    with_band_forecasts,
    with_breakout,
    with_segmented_crossover,
)
from driftline.operators.indicators import (
    BOLLINGER_LOOKBACK,
    BREAKOUT_LOOKBACK,
    FAST_SPAN,
    SLOW_SPAN,
    with_returns,
)
from driftline.operators.liquidity import liquidity_quartiles
from driftline.operators.panel import filter_by_quote_asset
from driftline.operators.quantiles import DECILES, approximate_percentiles, with_bucket
from driftline.operators.segments import SegmentedFrame
from driftline.operators.series import BY_PAIR_AND_INTERVAL, SeriesSpec
from driftline.schemas import BAR_VALUES
from driftline.sources.store import read_table

# 2024-07-01 UTC.
DEFAULT_END_TIME = 1_719_792_000_000

_SERIES_KEYS = BY_PAIR_AND_INTERVAL.keys


def spot_last_n_bars(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1000,
    end_time: int = DEFAULT_END_TIME,
    symbol: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each series' last ``limit`` bars at or before ``end_time``, optionally filtered by symbol or interval."""
    bars = read_table(spark, data_dir, "spot_bars")
    for key, value in zip(_SERIES_KEYS, (symbol, interval)):
        bars = bars if value is None else bars.filter(F.col(key) == value)
    return spot.get_last_bars(bars, limit, end_time).select(
        *_SERIES_KEYS, "opentime", "recency", *BAR_VALUES, "fetched_at"
    )


def spot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' cleaned closes with their one-bar trailing and forward returns."""
    closes = spot.build_close_series(read_table(spark, data_dir, "spot_bars"))
    return closes.with_overlap(with_returns, before=1, after=1).rows


def spot_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spot bars of any interval into the daily bars used by daily research."""
    return spot.aggregate_daily_bars(
        spot.parse_latest_bars(read_table(spark, data_dir, "spot_bars"))
    ).filter("bar_count > 0")


def spot_ema_forecast(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the EMA crossover forecast for every bar, without look-ahead."""
    closes = spot.build_close_series(
        read_table(spark, data_dir, "spot_bars"), reach=max(fast, slow)
    )
    bars = with_segmented_crossover(closes, fast, slow).rows
    return bars.select(*_SERIES_KEYS, "opentime", "ema_fast", "ema_slow", "forecast")


def spot_band_forecasts(
    spark: SparkSession,
    data_dir: str,
    breakout: int = BREAKOUT_LOOKBACK,
    bollinger: int = BOLLINGER_LOOKBACK,
) -> DataFrame:
    """Compute the breakout and Bollinger momentum forecasts for every bar, each with its own lookback."""

    def add_forecasts(closes: DataFrame, series: SeriesSpec) -> DataFrame:
        return with_band_forecasts(
            closes,
            {"breakout_forecast": breakout},
            {"bollinger_forecast": bollinger},
            series,
        )

    max_lookback = max(breakout, bollinger)
    closes = spot.build_close_series(
        read_table(spark, data_dir, "spot_bars"), reach=max_lookback
    )
    return closes.with_overlap(add_forecasts, before=max_lookback - 1).rows.drop(
        "close"
    )


def spot_breakout_summary(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Compute the breakout strategy's total return, per-bar Sharpe ratio and maximum drawdown for each series."""
    return evaluation.segmented_performance(
        _load_breakout_bars(spark, data_dir, lookback).map(evaluation.with_pnl)
    )


def spot_decile_returns(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute each series' mean next-bar return by exact decile of its crossover forecast."""
    closes = spot.build_close_series(
        read_table(spark, data_dir, "spot_bars"), reach=max(fast, slow) + 1
    )
    crossover = with_segmented_crossover(
        closes.with_overlap(with_returns, before=1, after=1), fast, slow
    )
    forecasts = crossover.map(
        lambda bars: bars.select(*_SERIES_KEYS, "forecast", "next_ret").filter(
            "forecast IS NOT NULL"
        )
    )
    deciles = forecasts.map(
        lambda bars: evaluation.with_decile(bars, BY_PAIR_AND_INTERVAL),
        on_long=lambda bars: with_bucket(bars, "forecast", _SERIES_KEYS, DECILES),
    )
    return evaluation.decile_returns(deciles.rows, _SERIES_KEYS).select(
        *_SERIES_KEYS, "decile", "row_count", "mean_next_ret"
    )


def spot_liquidity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign USDT pairs to quartiles by mean quote volume per bar, separately for each interval."""
    quote_volumes = spot.compute_quote_volumes(
        filter_by_quote_asset(read_table(spark, data_dir, "spot_bars"))
    )
    return liquidity_quartiles(quote_volumes, among=["bar_interval"])


def approx_spot_qq(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Approximate a 99-point Q-Q plot of breakout forecasts against next-bar returns, for series of any length."""
    pairs = _load_breakout_bars(spark, data_dir, lookback).rows.dropna(
        subset=["forecast", "next_ret"]
    )
    return approximate_percentiles(
        pairs,
        _SERIES_KEYS,
        range(1, 100),
        "pair_count",
        forecast_quantile="forecast",
        return_quantile="next_ret",
    )


def approx_spot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row count and approximate distinct pair and bar counts per interval and month."""
    return spot.approximate_coverage(read_table(spark, data_dir, "spot_bars"))


def _load_breakout_bars(
    spark: SparkSession, data_dir: str, lookback: int
) -> SegmentedFrame:
    def add_returns_and_breakout(closes: DataFrame, series: SeriesSpec) -> DataFrame:
        return with_breakout(with_returns(closes, series), lookback, series)

    closes = spot.build_close_series(
        read_table(spark, data_dir, "spot_bars"), reach=lookback
    )
    return closes.with_overlap(add_returns_and_breakout, before=lookback - 1, after=1)
