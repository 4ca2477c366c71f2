"""Jobs that decode landed exchange responses without storing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import histories, listings, payloads
from driftline.schemas import BAR_VALUES
from driftline.sources.store import read_table

_DECODED_BAR_COLUMNS = ("page_id", "element_index", "symbol", "opentime", *BAR_VALUES)


def ingest_perp_klines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode the valid bars of every futures history page. With ``strict``, raise on any unparseable input."""
    pages = read_table(spark, data_dir, "history_pages")
    if strict:
        payloads.require_usable(pages)
    return payloads.decode_bars(pages).select(*_DECODED_BAR_COLUMNS)


def ingest_spot_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every element of every spot page, keeping all of its fields in ``slots`` without validation."""
    elements = payloads.decode_slots(read_table(spark, data_dir, "spot_pages"))
    return elements.select(
        "page_id", "element_index", "symbol", "bar_interval", "slots"
    )


def drop_page_tail(spark: SparkSession, data_dir: str, hold_back: int = 1) -> DataFrame:
    """Decode the valid bars of every futures history page, excluding each page's last ``hold_back`` bars.

    The last bar of a page is either incomplete or repeated on the next page.
    """
    return payloads.decode_bars(
        read_table(spark, data_dir, "history_pages"), hold_back
    ).select(*_DECODED_BAR_COLUMNS)


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid futures bars from history and update pages, keeping duplicates."""

    def decode_source(source: str) -> DataFrame:
        bars = payloads.decode_bars(read_table(spark, data_dir, f"{source}_pages"))
        return bars.select(F.lit(source).alias("source"), *_DECODED_BAR_COLUMNS)

    return decode_source("history").unionByName(decode_source("update"))


def bars_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled bars at or after each instrument's latest stored open time, one row per delivery."""
    cursors = histories.get_cursors(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "instruments")
    )
    return histories.get_bars_since(
        payloads.decode_bars(read_table(spark, data_dir, "update_pages")), cursors
    )


def active_perpetuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the perpetual futures marked as trading in each listing snapshot."""
    return listings.active_perpetuals(read_table(spark, data_dir, "futures_info"))


def active_spot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot pairs marked as trading in each listing snapshot, with their base and quote assets."""
    return listings.active_spot_pairs(read_table(spark, data_dir, "spot_info"))
