"""End-to-end strategies that turn padded closes into forecasts, positions and daily results.

Spark prunes unselected columns, so callers only pay for the outputs they select.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from driftline.operators.evaluation import (
    drop_incomplete,
    with_equity,
    with_pnl,
    with_step_returns,
)
from driftline.operators.forecasts import (
    stack_forecasts,
    with_band_forecasts,
    with_breakout,
    with_crossover,
    with_crossovers,
)
from driftline.operators.indicators import (
    BREAKOUT_LOOKBACK,
    FAST_SPAN,
    SLOW_SPAN,
    with_returns,
)
from driftline.operators.series import BY_SYMBOL, SeriesSpec
from driftline.operators.sizing import (
    CAPITAL,
    VOLATILITY_TARGET,
    with_forecast_position,
)

_SWEEP_COLUMNS = ("symbol", "opentime", "next_ret")


def with_crossover_strategy(
    closes_df: DataFrame,
    fast_span: int = FAST_SPAN,
    slow_span: int = SLOW_SPAN,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add the crossover forecast (scaled with look-ahead), returns, position, ``pnl`` and ``equity``."""
    crossover_df = with_returns(
        with_crossover(closes_df, fast_span, slow_span, look_ahead=True, series=series),
        series,
    )
    return with_equity(
        with_pnl(with_forecast_position(crossover_df, capital, target, series)),
        series=series,
    )


def run_breakout_strategy(
    closes_df: DataFrame, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Compute the unscaled breakout, drop incomplete rows and add the strategy's return from each row to the next."""
    return with_step_returns(
        drop_incomplete(with_breakout(with_returns(closes_df), lookback))
    )


def sweep_lookbacks(
    closes_df: DataFrame,
    signal: Literal["breakout", "bollinger"],
    lookbacks: Sequence[int],
) -> DataFrame:
    """Return one row per input row and ``lookback``, with its ``forecast`` and ``pnl``."""
    lookbacks_by_name = {f"forecast_{lookback}": lookback for lookback in lookbacks}
    breakouts, bollingers = (
        (lookbacks_by_name, {}) if signal == "breakout" else ({}, lookbacks_by_name)
    )
    wide_df = with_band_forecasts(with_returns(closes_df), breakouts, bollingers)
    labels = {
        name: {"lookback": lookback} for name, lookback in lookbacks_by_name.items()
    }
    return with_pnl(stack_forecasts(wide_df, labels, _SWEEP_COLUMNS))


def sweep_spans(
    closes_df: DataFrame,
    spans: Sequence[tuple[int, int]],
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Return one row per input row and (``fast_span``, ``slow_span``) pair, with its ``forecast`` and ``pnl``."""
    spans_by_name = {f"forecast_{fast}_{slow}": (fast, slow) for fast, slow in spans}
    labels = {
        name: {"fast_span": fast, "slow_span": slow}
        for name, (fast, slow) in spans_by_name.items()
    }
    wide_df = with_returns(with_crossovers(closes_df, spans_by_name, series), series)
    return with_pnl(stack_forecasts(wide_df, labels, _SWEEP_COLUMNS))
