"""Jobs that compute daily trend forecasts for each USDT future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.forecasts import (
    BASE_SIGNALS,
    with_bollinger,
    with_breakout,
    with_crossover,
)
from driftline.operators.indicators import (
    BOLLINGER_LOOKBACK,
    BOLLINGER_WIDTH,
    BREAKOUT_LOOKBACK,
    FAST_SPAN,
    SLOW_SPAN,
    with_returns,
)
from driftline.plans.inputs import load_blended_signals, load_padded_closes


def bollinger_momentum(
    spark: SparkSession,
    data_dir: str,
    lookback: int = BOLLINGER_LOOKBACK,
    width: float = BOLLINGER_WIDTH,
) -> DataFrame:
    """Compute the scaled and capped forecast from the close's position relative to its Bollinger bands."""
    closes, calendar = load_padded_closes(spark, data_dir)
    return calendar.complete(with_bollinger(closes, lookback, width), ["forecast"])


def bollinger_unit(
    spark: SparkSession,
    data_dir: str,
    lookback: int = BOLLINGER_LOOKBACK,
    width: float = BOLLINGER_WIDTH,
) -> DataFrame:
    """Compute the close's position relative to its Bollinger bands, without scaling or capping."""
    closes, calendar = load_padded_closes(spark, data_dir)
    return calendar.complete(with_bollinger(closes, lookback, width), ["unit_forecast"])


def breakout(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Compute the rolling low and high and the breakout forecast, which is 20 at a new high and -20 at a new low."""
    closes, calendar = load_padded_closes(spark, data_dir)
    columns = ["rolling_low", "rolling_high", "unit_forecast", "forecast"]
    return calendar.complete(with_breakout(closes, lookback), columns)


def breakout_unit(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Compute the unscaled breakout forecast, between -1 and 1."""
    return breakout(spark, data_dir, lookback).select(
        "symbol", "opentime", "unit_forecast"
    )


def ema_cross(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the EMA crossover forecast. Scaling uses the symbol's full history, so it has look-ahead bias."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    crossover = with_crossover(
        closes, fast, slow, look_ahead=True, series=calendar.series
    )
    return calendar.complete(
        crossover,
        ["raw", "mean_abs_raw", "scaled", "forecast"],
        per_symbol=["mean_abs_raw"],
    )


def ema_cross_expanding(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the crossover forecast scaled over an expanding window, along with the returns and both EMAs."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    crossover = with_returns(
        with_crossover(closes, fast, slow, look_ahead=False, series=calendar.series)
    )
    columns = [
        "close",
        "ret",
        "next_ret",
        "ema_fast",
        "ema_slow",
        "raw",
        "scaled",
        "forecast",
    ]
    return calendar.complete(crossover, columns)


def expanding_mean_abs(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the expanding mean absolute value of the raw crossover, used to scale it without look-ahead bias."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    crossover = with_crossover(
        closes, fast, slow, look_ahead=False, series=calendar.series
    )
    return calendar.complete(crossover, ["raw", "mean_abs_raw"])


def mean_abs_forecast(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the mean absolute value of each symbol's raw crossover over its full history, in price units."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    crossover = with_crossover(
        closes, fast, slow, look_ahead=True, series=calendar.series
    )
    return crossover.groupBy("symbol").agg(F.avg(F.abs("raw")).alias("mean_abs_raw"))


def combined_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossover, breakout and Bollinger signals and their mean for every day with a close."""
    columns = ["symbol", "opentime", *BASE_SIGNALS.values(), "signal_count", "forecast"]
    return load_blended_signals(spark, data_dir).select(*columns)
