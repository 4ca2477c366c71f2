"""Formulas that convert indicators to forecasts.

A forecast is a signed trend strength: 10 is an average-sized long signal and 20 the strongest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.numbers import clip, range_position

AVERAGE_FORECAST = 10.0
FORECAST_CAP = 20.0


def clip_forecast(forecast: Column) -> Column:
    """Clip ``forecast`` to the range [-20, 20], preserving nulls."""
    return clip(forecast, FORECAST_CAP)


def scale_forecast(raw: Column, mean_abs_raw: Column) -> Column:
    """Rescale ``raw`` to a mean absolute value of 10; null if ``mean_abs_raw`` is zero."""
    return F.try_divide(raw, mean_abs_raw) * AVERAGE_FORECAST


def breakout_unit(close: Column, low: Column, high: Column) -> Column:
    """Scale ``close`` to -1 at the rolling low and 1 at the rolling high; null when they are equal."""
    return range_position(close, low, high) * 2 - 1


def breakout_forecast(close: Column, low: Column, high: Column) -> Column:
    """Scale ``close`` to -20 at the rolling low and 20 at the rolling high; null when they are equal."""
    return breakout_unit(close, low, high) * FORECAST_CAP


def bollinger_unit(close: Column, mean: Column, stddev: Column, width: float) -> Column:
    """Scale ``close`` to -1 at the lower band and 1 at the upper, each ``width`` standard deviations from the mean."""
    return F.try_divide(close - mean, stddev * width)


def bollinger_forecast(
    close: Column, mean: Column, stddev: Column, width: float
) -> Column:
    """Return ``10 * (width * p - 1)``, capped, where ``p`` is %B: 0 at the lower band and 1 at the upper.

    The forecast is zero at the mean only when ``width`` is 2.
    """
    z_score = F.try_divide(close - mean, stddev)
    return clip_forecast((z_score + (width - 2)) * (AVERAGE_FORECAST / 2))


def forecast_pnl(forecast: Column, next_return: Column) -> Column:
    """Compute the return from holding one unit of capital per 10 forecast points until the next bar."""
    return forecast / AVERAGE_FORECAST * next_return
