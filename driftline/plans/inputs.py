"""Input loaders shared by the research jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.operators import panel
from driftline.operators.calendar import Calendar
from driftline.operators.forecasts import with_blend
from driftline.operators.indicators import SLOW_SPAN, with_returns
from driftline.sources.store import read_table


def load_universe(
    spark: SparkSession, data_dir: str, min_history: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Load all bars, and the USDT instruments that have at least ``min_history`` bars."""
    bars = read_table(spark, data_dir, "bars")
    instruments = panel.filter_by_quote_asset(
        read_table(spark, data_dir, "instruments")
    )
    if min_history:
        instruments = stored(
            panel.filter_by_min_history(instruments, bars, min_history)
        )
    return bars, instruments


def load_daily_panel(
    spark: SparkSession,
    data_dir: str,
    build_panel: Callable[[DataFrame, DataFrame], DataFrame] = panel.close_panel,
    min_history: int = 0,
    symbols: Sequence[str] | None = None,
) -> tuple[DataFrame, Calendar]:
    """Load a daily panel, optionally filtered to ``symbols``, and the calendar of the full universe.

    The bars are scanned and joined once, and downstream steps read the materialized panel. With ``symbols``, the
    calendar needs a separate scan that reads only IDs and timestamps.
    """
    bars, instruments = load_universe(spark, data_dir, min_history)
    if symbols is None:
        return Calendar.storing(build_panel(bars, instruments))
    filtered_panel = stored(
        build_panel(bars, instruments.filter(F.col("symbol").isin(list(symbols))))
    )
    return filtered_panel, Calendar(panel.to_panel_rows(bars, instruments)).sized_for(
        filtered_panel, len(symbols)
    )


def load_padded_closes(
    spark: SparkSession,
    data_dir: str,
    lead_in: int = 0,
    min_history: int = 0,
    symbols: Sequence[str] | None = None,
) -> tuple[DataFrame, Calendar]:
    """Return the closes from ``load_daily_panel``, padded with ``Calendar.pad``, and their calendar."""
    closes, calendar = load_daily_panel(
        spark, data_dir, min_history=min_history, symbols=symbols
    )
    return calendar.pad(closes, lead_in), calendar


def load_blended_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three signals, their blend and the returns for rows with a non-null close."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=SLOW_SPAN)
    blend = with_blend(closes.select("symbol", "opentime", "close"), calendar.series)
    return with_returns(blend).filter("close IS NOT NULL")
