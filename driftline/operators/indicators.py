"""Compute returns and technical indicators on a panel. Window frames are row-based, and only ``next_ret`` looks ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import simple_return
from driftline.operators.rolling import RollingStat, with_rolling
from driftline.operators.series import BY_SYMBOL, SeriesSpec

# Default lookbacks, band width and EMA spans for the studies.
BOLLINGER_LOOKBACK = 30
BOLLINGER_WIDTH = 2.0
BREAKOUT_LOOKBACK = 60
DONCHIAN_LOOKBACK = 50
FAST_SPAN = 8
SLOW_SPAN = 64


def with_returns(panel: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add ``ret``, the return since the previous row, and ``next_ret``, the return to the next row.

    Null closes are forward-filled, so rows in a gap have a return of zero.
    """
    prev_close = F.last("close", ignorenulls=True).over(series.earlier)
    next_row = F.lead(F.struct("close")).over(series.ordered)
    price = F.coalesce("close", "_previous")
    next_price = F.when(
        F.col("_following").isNotNull(), F.coalesce("_following.close", price)
    )
    return (
        panel.withColumns({"_previous": prev_close, "_following": next_row})
        .withColumns(
            {
                "ret": simple_return(price, F.col("_previous")),
                "next_ret": simple_return(next_price, price),
            }
        )
        .drop("_previous", "_following")
    )


def with_rolling_extrema(
    panel: DataFrame, lookback: int = BREAKOUT_LOOKBACK, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``rolling_low`` and ``rolling_high``, the minimum and maximum close over the last ``lookback`` rows."""
    extrema = {
        "rolling_low": RollingStat("min", "close", lookback),
        "rolling_high": RollingStat("max", "close", lookback),
    }
    return with_rolling(panel, extrema, series)


def with_bollinger_bands(
    panel: DataFrame,
    lookback: int = BOLLINGER_LOOKBACK,
    width: float = BOLLINGER_WIDTH,
    series: SeriesSpec = BY_SYMBOL,
    ddof: int = 0,
) -> DataFrame:
    """Add the rolling mean ``band_mid``, the standard deviation ``band_deviation``, and the lower and upper bands.

    Uses the population standard deviation by default; pass ``ddof=1`` for the sample standard deviation.
    """
    moments = {
        "band_mid": RollingStat("mean", "close", lookback),
        "_deviation": RollingStat("deviation", "close", lookback),
    }
    mid = F.col("band_mid")
    stddev = F.col("_deviation") * (lookback / (lookback - ddof)) ** 0.5
    bands = {
        "band_deviation": stddev,
        "band_low": mid - stddev * width,
        "band_high": mid + stddev * width,
    }
    return with_rolling(panel, moments, series).withColumns(bands).drop("_deviation")


def with_donchian_channel(
    panel: DataFrame,
    low_lookback: int = DONCHIAN_LOOKBACK,
    high_lookback: int = DONCHIAN_LOOKBACK,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add ``channel_low`` (rolling minimum of ``low``), ``channel_high`` (rolling maximum of ``high``) and ``channel_mid``."""
    bounds = {
        "channel_low": RollingStat("min", "low", low_lookback),
        "channel_high": RollingStat("max", "high", high_lookback),
    }
    return with_rolling(panel, bounds, series).withColumn(
        "channel_mid", F.expr("(channel_low + channel_high) / 2")
    )


def running_total(value: Column, series: SeriesSpec = BY_SYMBOL) -> Column:
    """Return the cumulative sum of ``value``, without compounding; null where ``value`` is null."""
    return F.when(value.isNotNull(), F.sum(value).over(series.so_far))
