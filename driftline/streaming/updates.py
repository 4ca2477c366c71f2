"""Streaming jobs that keep the instrument and bar tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators.histories import UPDATE_HOLD_BACK
from driftline.sources.store import Store
from driftline.sources.writes import register_listed_futures, append_new_bars
from driftline.streaming.runner import run_stream

# Commits from these streams are tagged with this note to distinguish their rows from those of other jobs.
_COMMIT_NOTE = "stream"


def stream_register_instruments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pace
) -> DataFrame:
    """Register perpetual futures that incoming listings show as trading, and return all instruments the stream has added."""
    store = Store(
        spark,
        Store(spark, store_dir).seed(data_dir, ["instruments"]).root,
        _COMMIT_NOTE,
    )
    run_stream(
        store,
        "instruments",
        data_dir,
        "futures_info",
        lambda listings: register_listed_futures(store, listings),
        **pace,
    )
    return store.instruments.read_own().select("symbol", "id")


def stream_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    hold_back: int = UPDATE_HOLD_BACK,
    **pace,
) -> DataFrame:
    """Append new bars from incoming polls, in fetch order per symbol, and return all bars the stream has added."""
    store = Store(spark, Store(spark, store_dir).seed(data_dir).root, _COMMIT_NOTE)
    run_stream(
        store,
        "bars",
        data_dir,
        "update_pages",
        lambda polls: append_new_bars(store, polls, hold_back),
        **pace,
    )
    return store.bars.read_own()
