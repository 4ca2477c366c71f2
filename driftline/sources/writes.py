"""Write operations on the core tables, shared by batch and streaming jobs.

Each is idempotent: it inserts only missing rows, and returns them read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftline.operators import histories
from driftline.operators.instruments import build_new_instruments
from driftline.operators.listings import active_perpetuals
from driftline.operators.panel import join_symbols
from driftline.sources.store import Store


def register_listed_futures(store: Store, futures_info: DataFrame) -> DataFrame:
    """Register the perpetual futures that the listings show as trading."""
    return store.instruments.append(
        build_new_instruments(active_perpetuals(futures_info), store.instruments.read())
    )


def insert_missing_bars(store: Store, fetched_bars: DataFrame) -> DataFrame:
    """Insert the fetched bars that have a ``coin_id`` and whose open time is not yet stored for that instrument."""
    return _append_bars(
        store,
        histories.find_missing_bars(
            fetched_bars.filter("coin_id IS NOT NULL"), store.bars.read()
        ),
    )


def append_new_bars(
    store: Store, update_pages: DataFrame, hold_back: int = histories.UPDATE_HOLD_BACK
) -> DataFrame:
    """Append the polled bars that are newer than their instrument's high-water mark."""
    cursors = join_symbols(_refresh_high_water_marks(store), store.instruments.read())
    return _append_bars(store, histories.get_new_bars(update_pages, cursors, hold_back))


def _refresh_high_water_marks(store: Store) -> DataFrame:
    """Update and return ``bar_marks``, the latest open time per id, reading only bars added since the last call."""
    marks = store.table("bar_marks", "coin_id bigint, opentime bigint")
    processed_version = marks.progress_in(store.bars)
    latest_version = store.bars.versions()[-1]
    new_bars = store.bars.read_added(after=processed_version).select(
        "coin_id", "opentime"
    )
    return marks.noted(latest_version).replace(
        histories.get_high_water_marks(
            marks.read().union(new_bars) if processed_version else new_bars
        )
    )


def _append_bars(store: Store, bars: DataFrame) -> DataFrame:
    # Sorted files compress well and let readers skip row groups by id.
    return store.bars.append(bars.sortWithinPartitions("coin_id", "opentime"))
