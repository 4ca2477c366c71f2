"""Daily jobs that ingest new bars and refresh the downstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.functions.times import year_month
from driftline.operators import continuation
from driftline.operators.calendar import Calendar
from driftline.operators.indicators import SLOW_SPAN
from driftline.operators.panel import close_panel
from driftline.operators.sizing import CAPITAL, VOLATILITY_TARGET
from driftline.operators.strategies import with_crossover_strategy
from driftline.plans.inputs import load_padded_closes, load_universe
from driftline.sources.store import Store, read_table, require_tables
from driftline.sources.table import Table, create_empty_df
from driftline.sources.writes import append_new_bars

_FORECAST_SCHEMA = "symbol string, opentime timestamp, forecast double"
_FORECAST_KEY = ["symbol", "opentime"]


def update_and_size(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
) -> DataFrame:
    """Append new bars, then publish each symbol's latest forecast and position as ``target_positions``."""
    store = _init_store(spark, data_dir, store_dir)
    append_new_bars(store, read_table(spark, data_dir, "update_pages"))
    closes, calendar = load_padded_closes(spark, store.root, lead_in=SLOW_SPAN)
    strategy = with_crossover_strategy(
        closes, capital=capital, target=target, series=calendar.series
    )
    positions = strategy.filter("close IS NOT NULL")
    latest_values = (
        F.max_by(name, "opentime").alias(name)
        for name in ("opentime", "close", "forecast", "coins")
    )
    return store.publish(
        "target_positions", positions.groupBy("symbol").agg(*latest_values)
    )


def refresh_forecasts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append new bars, incrementally refresh ``blended_forecasts`` and return the full table.

    A full refresh runs first if the table is missing or the bars were replaced since the last run. Symbols then resume
    from their state in ``blend_states``, and older bars are read only for symbols whose history has changed.
    """
    store = _init_store(spark, data_dir, store_dir)
    partition_month = year_month(F.unix_millis("opentime"))
    forecast_table = store.table(
        "blended_forecasts", _FORECAST_SCHEMA, _FORECAST_KEY, partition_month
    )
    calendar_table = store.table("blend_calendar", "opentime timestamp")
    if not calendar_table.progress_in(store.bars):
        _process_new_bars(store, forecast_table, calendar_table)
    append_new_bars(store, read_table(spark, data_dir, "update_pages"))
    _process_new_bars(store, forecast_table, calendar_table)
    return forecast_table.read()


def _init_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    require_tables(spark, data_dir, ["update_pages"])
    return Store(spark, store_dir).seed(data_dir)


def _process_new_bars(
    store: Store, forecast_table: Table, calendar_table: Table
) -> None:
    """Update the forecast, state and calendar tables, in that order. The calendar write commits the checkpoint.

    If a run stops between writes, the next run reprocesses the same bars. Symbols whose saved state already
    covers those bars are replayed from their full history.
    """
    state_table = store.table("blend_states", continuation.STATE_SCHEMA, ["symbol"])
    checkpoint = calendar_table.progress_in(store.bars)
    latest_version = store.bars.versions()[-1]
    old_states, old_times = (
        table.read() if checkpoint else create_empty_df(store.spark, table.schema)
        for table in (state_table, calendar_table)
    )
    bars, instruments = load_universe(store.spark, store.root)

    closes = stored(close_panel(store.bars.read_added(after=checkpoint), instruments))
    all_times = old_times.union(closes.select("opentime")).distinct()
    affected_symbols = stored(
        continuation.affected_symbols(old_states, closes, old_times)
    )
    replay_symbols = affected_symbols.filter("replay").select("symbol")
    if not replay_symbols.isEmpty():
        replay_closes = close_panel(
            bars, instruments.join(replay_symbols, "symbol", "left_semi")
        )
        closes = closes.join(replay_symbols, "symbol", "left_anti").unionByName(
            replay_closes
        )

    calendar = Calendar(all_times).sized_for(closes, affected_symbols.count())
    blend = stored(continuation.continue_blend(closes, affected_symbols, calendar))
    write = Table.upsert if checkpoint else Table.replace
    write(forecast_table, blend.filter("is_changed"))
    write(state_table, continuation.end_states(blend, affected_symbols))
    calendar_table.noted(latest_version).replace(all_times)
