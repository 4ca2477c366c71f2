"""Jobs that load raw API responses into a store. All are safe to interrupt and rerun."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import materialize, stored
from driftline.operators import histories, listings, quality
from driftline.operators.instruments import with_coin_id
from driftline.operators.versions import get_latest_per_key
from driftline.sources import writes
from driftline.sources.store import Store, read_table

logger = logging.getLogger(__name__)


def register_instruments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register the perpetual futures marked as trading in any listing snapshot, and return the new ones."""
    store = Store(spark, store_dir).seed(data_dir, ["instruments"])
    return writes.register_listed_futures(
        store, read_table(spark, data_dir, "futures_info")
    ).select("symbol", "id")


def backfill_perp(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each future's overlapping pages into one daily history and publish it as ``futures_history``."""
    history = histories.merge_futures_pages(
        read_table(spark, data_dir, "history_pages")
    )
    return Store(spark, store_dir).publish(
        "futures_history", history.orderBy("symbol", "opentime")
    )


def backfill_spot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each spot series' pages into one history with all bar fields and publish it as ``spot_history``.

    Responses with an HTTP status other than 200 are reported in ``failed_spot_requests`` but are still parsed.
    """
    store = Store(spark, store_dir)
    pages = read_table(spark, data_dir, "spot_pages")
    failed_requests = pages.filter("http_status IS DISTINCT FROM 200").drop("body")
    _publish_issues(store, "failed_spot_requests", failed_requests, logging.WARNING)
    return store.publish("spot_history", histories.merge_spot_pages(pages))


def append_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert and return the backfilled bars missing from the bar table. Existing bars are never updated.

    Unregistered symbols are reported as errors in ``unknown_symbols`` and do not block the load.
    """
    store = Store(spark, store_dir).seed(data_dir)
    history = _load_history_with_coin_id(store, data_dir)
    unknown_symbols = (
        history.filter("coin_id IS NULL")
        .groupBy("symbol")
        .agg(F.count("*").alias("bar_count"))
    )
    _publish_issues(store, "unknown_symbols", unknown_symbols, logging.ERROR)
    return writes.insert_missing_bars(store, history)


def initial_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a store from listings and history pages alone, and summarize the stored bars per instrument."""
    store = Store(spark, store_dir).setup()
    writes.register_listed_futures(store, read_table(spark, data_dir, "futures_info"))
    writes.insert_missing_bars(store, _load_history_with_coin_id(store, data_dir))
    bars_by_id = store.bars.read().groupBy(F.col("coin_id").alias("id"))
    bar_stats = bars_by_id.agg(
        F.count("*").alias("bar_count"),
        F.min("opentime").alias("first_opentime"),
        F.max("opentime").alias("last_opentime"),
        F.max_by("closeprice", "opentime").alias("last_closeprice"),
    )
    summary = store.instruments.read().join(bar_stats, "id", "left")
    return summary.select("symbol", *bar_stats.columns).fillna({"bar_count": 0})


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    hold_back: int = histories.UPDATE_HOLD_BACK,
) -> DataFrame:
    """Append and return the polled bars that are newer than each instrument's latest stored bar.

    The last ``hold_back`` bars of each poll are deferred to a later poll. Instruments without bars need a backfill.
    """
    store = Store(spark, store_dir).seed(data_dir)
    return writes.append_new_bars(
        store, read_table(spark, data_dir, "update_pages"), hold_back
    )


def merge_spot_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the scraped bars of active pairs into the spot archive, and return the full archive.

    Bars are deduplicated by keeping the most recently fetched version, preferring the newly scraped one on ties.
    The merge reads and writes only the monthly partitions that have scraped bars.
    """
    archive = Store(spark, store_dir).spot_bars
    if not archive.exists():
        archive.replace(
            get_latest_per_key(
                read_table(spark, data_dir, "spot_bars"), archive.key, ["fetched_at"]
            )
        )
    history = histories.merge_spot_pages(read_table(spark, data_dir, "spot_pages"))
    active_pairs = listings.active_spot_pairs(read_table(spark, data_dir, "spot_info"))
    scraped_bars = materialize(histories.get_listed_spot_bars(history, active_pairs))
    archive.upsert(
        histories.get_bars_to_upsert(scraped_bars, archive.read(near=scraped_bars))
    )
    return archive.read()


def repair_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the bars from stored and newly fetched data, keeping one valid bar per symbol and day.

    Publishes the result as ``repaired_bars``, and invalid rows with their rejection reason as ``repair_quarantine``.
    The input tables are not modified.
    """
    store = Store(spark, store_dir)
    fetched = histories.merge_futures_pages(
        read_table(spark, data_dir, "history_pages")
    )
    bars, instruments = (
        read_table(spark, data_dir, name) for name in ("bars", "instruments")
    )
    candidates = stored(quality.build_repair_candidates(bars, fetched, instruments))
    store.publish("repair_quarantine", candidates.filter("reason IS NOT NULL"))
    return store.publish(
        "repaired_bars",
        quality.deduplicate_daily_bars(candidates.filter("reason IS NULL")),
    )


def _load_history_with_coin_id(store: Store, data_dir: str) -> DataFrame:
    history = histories.merge_futures_pages(
        read_table(store.spark, data_dir, "history_pages")
    )
    return materialize(with_coin_id(history, store.instruments.read()))


def _publish_issues(
    store: Store, table_name: str, issues: DataFrame, level: int
) -> None:
    """Publish ``issues`` and, if there are any, log their count and location."""
    issue_count = store.publish(table_name, issues).count()
    if issue_count:
        logger.log(
            level,
            "%d %s, listed in %s/%s",
            issue_count,
            table_name.replace("_", " "),
            store.root,
            table_name,
        )
