"""Jobs that compute returns and indicators for every USDT future at each timestamp of the shared calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators import indicators
from driftline.operators.forecasts import with_bollinger
from driftline.operators.indicators import (
    BOLLINGER_LOOKBACK,
    BOLLINGER_WIDTH,
    FAST_SPAN,
    SLOW_SPAN,
)
from driftline.operators.panel import MIN_HISTORY_ROWS, range_panel
from driftline.operators.smoothing import with_emas
from driftline.plans.inputs import load_daily_panel, load_padded_closes


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's close with its same-day and next-day returns. Days without a close have a zero return."""
    closes, calendar = load_padded_closes(spark, data_dir)
    return calendar.complete(
        indicators.with_returns(closes), ["close", "ret", "next_ret"]
    )


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple daily returns."""
    return daily_returns(spark, data_dir).select("symbol", "opentime", "ret")


def next_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-day returns, the prediction target of the forecasts."""
    return daily_returns(spark, data_dir).select("symbol", "opentime", "next_ret")


def ema(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute fast and slow exponential moving averages of the closes."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    spans = {"ema_fast": fast, "ema_slow": slow}
    return calendar.complete(with_emas(closes, spans), list(spans))


def rolling_extrema(
    spark: SparkSession, data_dir: str, lookback: int = indicators.BREAKOUT_LOOKBACK
) -> DataFrame:
    """Compute the rolling minimum and maximum close over ``lookback`` days, or null if any close is missing."""
    closes, calendar = load_padded_closes(spark, data_dir)
    return calendar.complete(
        indicators.with_rolling_extrema(closes, lookback),
        ["rolling_low", "rolling_high"],
    )


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    lookback: int = BOLLINGER_LOOKBACK,
    width: float = BOLLINGER_WIDTH,
) -> DataFrame:
    """Compute Bollinger bands and the close's relative position: -1 at the lower band and 1 at the upper band."""
    closes, calendar = load_padded_closes(spark, data_dir)
    columns = ["band_low", "band_mid", "band_high", "unit_forecast"]
    return calendar.complete(with_bollinger(closes, lookback, width), columns)


def donchian_channel(
    spark: SparkSession, data_dir: str, lookback: int = indicators.DONCHIAN_LOOKBACK
) -> DataFrame:
    """Compute the Donchian channel's low, midpoint and high for symbols with at least a year of history."""
    price_ranges, calendar = load_daily_panel(
        spark, data_dir, range_panel, MIN_HISTORY_ROWS
    )
    channel = indicators.with_donchian_channel(
        calendar.pad(price_ranges), lookback, lookback
    )
    return calendar.complete(channel, ["channel_low", "channel_mid", "channel_high"])
