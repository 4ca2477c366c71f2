"""Build bar histories from fetched pages and find the rows to insert or upsert into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.joins import join_dimension
from driftline.operators.panel import join_symbols
from driftline.operators.payloads import decode_bars, decode_slots
from driftline.operators.segments import materialize_and_split
from driftline.operators.series import SeriesSpec
from driftline.operators.versions import get_latest_per_key, split_by_change_range
from driftline.schemas import BAR_VALUES

# A poll's last bar is incomplete; it and the complete bar before it are deferred to the next poll.
UPDATE_HOLD_BACK = 2

_BAR_KEY = ["coin_id", "opentime"]
_SPOT_BAR_KEY = ["symbol", "bar_interval", "opentime"]
_RECENCY_ORDER = ["fetched_at", "page_id", "element_index"]


def merge_futures_pages(history_pages: DataFrame) -> DataFrame:
    """Decode futures pages and deduplicate the bars by symbol and open time, keeping the latest fetch.

    Each page's last valid bar is dropped: it is either incomplete or repeated at the start of the newer page.
    """
    bars = decode_bars(
        history_pages.select("symbol", "fetched_at", "page_id", "body"), hold_back=1
    )
    return get_latest_per_key(bars, ["symbol", "opentime"], _RECENCY_ORDER).select(
        "symbol", "opentime", *BAR_VALUES
    )


def merge_spot_pages(spot_pages: DataFrame) -> DataFrame:
    """Like ``merge_futures_pages``, but per pair and interval, keeping all ``slots`` and requiring only an integer open time."""
    elements = decode_slots(
        spot_pages.select("symbol", "bar_interval", "fetched_at", "page_id", "body"),
        hold_back=1,
    )
    bars = get_latest_per_key(
        elements.filter("opentime IS NOT NULL"), _SPOT_BAR_KEY, _RECENCY_ORDER
    )
    return bars.select(*_SPOT_BAR_KEY, "slots", "fetched_at")


def find_missing_bars(fetched_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the ``fetched_bars`` with no exact match on ``coin_id`` and ``opentime`` in ``stored_bars``."""
    stored_keys, _ = split_by_change_range(
        stored_bars.select(*_BAR_KEY), fetched_bars, _BAR_KEY
    )
    return fetched_bars.join(stored_keys.distinct(), _BAR_KEY, "left_anti")


def get_high_water_marks(bars: DataFrame) -> DataFrame:
    """Return the maximum ``opentime`` for each ``coin_id``."""
    return (
        bars.filter("coin_id IS NOT NULL")
        .groupBy("coin_id")
        .agg(F.max("opentime").alias("opentime"))
    )


def get_cursors(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the ``coin_id``, ``symbol`` and latest stored ``opentime`` of each instrument that has bars."""
    return join_symbols(get_high_water_marks(bars), instruments).select(
        "coin_id", "symbol", "opentime"
    )


def get_latest_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the stored rows at each instrument's cursor, including duplicates, with their ``symbol``."""
    return join_dimension(bars, get_cursors(bars, instruments), _BAR_KEY)


def get_bars_since(
    fetched_bars: DataFrame, cursors: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Return the fetched bars since each instrument's cursor (see ``get_cursors``), joined on ``symbol``."""
    joined = join_dimension(
        fetched_bars, cursors.withColumnRenamed("opentime", "cursor"), ["symbol"]
    )
    return joined.filter(f"opentime {'>=' if inclusive else '>'} cursor").select(
        *_BAR_KEY, *BAR_VALUES
    )


def get_incremental_bars(
    update_pages: DataFrame, hold_back: int = UPDATE_HOLD_BACK
) -> DataFrame:
    """Return the bars that advance each symbol's cursor when its polls are applied sequentially in fetch order.

    A poll only adds bars past the high-water mark of all earlier polls. Each bar therefore comes from the first
    poll that contains it, and is dropped if an earlier poll already returned a later bar. This avoids looping
    over the polls, and partial aggregation deduplicates repeated polls before the shuffle.
    """
    bars = decode_bars(
        update_pages.select("symbol", "fetched_at", "page_id", "body"), hold_back
    )
    version = F.struct(
        F.struct("fetched_at", "page_id").alias("poll"), "element_index", *BAR_VALUES
    )
    first_versions = bars.groupBy("symbol", "opentime").agg(
        F.min(version).alias("offer")
    )
    newest_first, _ = materialize_and_split(
        first_versions.select(
            "symbol", "opentime", F.bitwise_not("opentime").alias("age"), "offer.*"
        ),
        SeriesSpec(("symbol",), "age"),
    )
    candidates = newest_first.with_running(first_to_reach=("min", F.col("poll"))).rows
    return candidates.filter("poll = first_to_reach").select(
        "symbol", "opentime", *BAR_VALUES
    )


def get_new_bars(
    update_pages: DataFrame, cursors: DataFrame, hold_back: int = UPDATE_HOLD_BACK
) -> DataFrame:
    """Return the bars from ``update_pages`` to append to a bar table with the given ``cursors``."""
    return get_bars_since(
        get_incremental_bars(update_pages, hold_back), cursors, inclusive=False
    )


def get_listed_spot_bars(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter the output of ``merge_spot_pages`` to the symbols in ``pairs`` and project it to the spot archive schema."""
    value_exprs = (
        f"get(slots, {slot}) AS {name}" for slot, name in enumerate(BAR_VALUES, 1)
    )
    bars = history.selectExpr(*_SPOT_BAR_KEY, *value_exprs, "fetched_at")
    return join_dimension(
        bars, pairs.select("symbol").distinct(), ["symbol"], "left_semi"
    )


def get_bars_to_upsert(fetched_bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the bars to upsert into a deduplicated archive: new bars, and changed bars no older than the stored version."""
    stored_bars, _ = split_by_change_range(archive, fetched_bars, _SPOT_BAR_KEY)
    same_key = " AND ".join(f"new.{name} = old.{name}" for name in _SPOT_BAR_KEY)
    same_version = " AND ".join(
        f"new.{name} <=> old.{name}" for name in (*BAR_VALUES, "fetched_at")
    )
    is_stale_or_unchanged = F.expr(
        f"{same_key} AND (old.fetched_at > new.fetched_at OR {same_version})"
    )
    return fetched_bars.alias("new").join(
        stored_bars.alias("old"), is_stale_or_unchanged, "left_anti"
    )
