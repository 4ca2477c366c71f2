"""Update the blended forecast incrementally from a small per-symbol state, processing only the new days.

The state is a snapshot at a symbol's latest close. It holds both EMAs, the running totals used to scale the
crossover, and enough recent closes to fill the rolling windows. Only historical changes need a full recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.signals import clip_forecast, scale_forecast
from driftline.operators.calendar import Calendar
from driftline.operators.forecasts import with_blended_bands, with_mean_signal
from driftline.operators.indicators import (
    BOLLINGER_LOOKBACK,
    BREAKOUT_LOOKBACK,
    FAST_SPAN,
    SLOW_SPAN,
)
from driftline.operators.series import BY_SYMBOL, get_latest_rows
from driftline.operators.smoothing import with_emas

STATE_SCHEMA = (
    "symbol string, opentime timestamp, ema_fast double, ema_slow double, abs_raw_sum double, raw_count bigint, "
    "recent array<struct<opentime timestamp, close double>>"
)

_SPANS = {"ema_fast": FAST_SPAN, "ema_slow": SLOW_SPAN}
_CARRIED = ("opentime", *_SPANS, "abs_raw_sum", "raw_count")
_RECENT_CLOSES = max(BREAKOUT_LOOKBACK, BOLLINGER_LOOKBACK) - 1


def affected_symbols(
    states: DataFrame, new_closes: DataFrame, known_times: DataFrame
) -> DataFrame:
    """Return the symbols whose forecasts ``new_closes`` change or extend, with the start time ``changed_from``.

    This includes every symbol with new closes. A new timestamp in the middle of the calendar also adds a gap to
    every series that extends past it, so those are included too. Symbols that can be updated incrementally have
    their state in ``before`` and ``recent``; the rest are either new or flagged for a full-history ``replay``.
    """
    first_new_time = (
        new_closes.select("opentime")
        .subtract(known_times)
        .agg(F.min("opentime"))
        .scalar()
    )
    first_new_by_symbol = (
        new_closes.filter("close IS NOT NULL")
        .groupBy("symbol")
        .agg(F.min("opentime").alias("first_new"))
    )
    changes = states.join(first_new_by_symbol, "symbol", "full").withColumn(
        "changed_from", F.least("first_new", first_new_time)
    )
    can_resume = "changed_from > opentime AND ema_slow IS NOT NULL"
    return changes.filter(
        "first_new IS NOT NULL OR changed_from < opentime"
    ).selectExpr(
        "symbol",
        "changed_from",
        f"if({can_resume}, struct({', '.join(_CARRIED)}), NULL) AS before",
        f"if({can_resume}, recent, NULL) AS recent",
        f"opentime IS NOT NULL AND NOT ({can_resume}) AS replay",
    )


def continue_blend(
    closes: DataFrame, affected: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute ``forecast`` and the ``is_changed`` flag for the ``closes`` after each state in ``affected``."""
    recent_closes = affected.select("symbol", F.inline("recent"))
    panel = with_blended_bands(
        calendar.pad(closes.unionByName(recent_closes), lead_in=SLOW_SPAN)
    )
    panel = panel.join(affected.drop("recent"), "symbol").filter(
        "before IS NULL OR opentime > before.opentime"
    )
    initial_emas = {name: F.col(f"before.{name}") for name in _SPANS}
    smoothed = calendar.series.distribute(with_emas(panel, _SPANS, starts=initial_emas))

    raw = F.expr("ema_fast - ema_slow")
    expanding_window = BY_SYMBOL.so_far
    abs_raw_sum = F.sum(F.abs(raw)).over(expanding_window) + F.coalesce(
        "before.abs_raw_sum", F.lit(0.0)
    )
    raw_count = F.count(raw).over(expanding_window) + F.coalesce(
        "before.raw_count", F.lit(0)
    )
    signals = smoothed.withColumns(
        {"abs_raw_sum": abs_raw_sum, "raw_count": raw_count}
    ).withColumn(
        "ema_forecast",
        clip_forecast(scale_forecast(raw, F.try_divide("abs_raw_sum", "raw_count"))),
    )
    blend = with_mean_signal(signals).filter("close IS NOT NULL")
    return blend.selectExpr(
        "symbol",
        *_CARRIED,
        "close",
        "forecast",
        "opentime >= changed_from AS is_changed",
    )


def end_states(blend: DataFrame, affected: DataFrame) -> DataFrame:
    """Build the updated state of each ``affected`` symbol from the output of ``continue_blend``."""
    latest_states = (
        get_latest_rows(blend, _RECENT_CLOSES)
        .groupBy("symbol")
        .agg(
            *(F.max_by(name, "opentime").alias(name) for name in _CARRIED),
            F.collect_list(F.struct("opentime", "close")).alias("arrived"),
        )
    )
    recent_sql = f"slice(sort_array(arrived || coalesce(recent, array()), false), 1, {_RECENT_CLOSES}) AS recent"
    return latest_states.join(affected.select("symbol", "recent"), "symbol").selectExpr(
        "symbol", *_CARRIED, recent_sql
    )
