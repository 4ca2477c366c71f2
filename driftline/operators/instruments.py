"""Assign and look up instrument IDs for symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.joins import join_dimension
from driftline.operators.segments import number_rows


def build_new_instruments(listings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build instrument rows for unregistered symbols in ``listings``, with IDs above the current maximum."""
    new_symbols = (
        listings.select("symbol")
        .distinct()
        .join(instruments.select("symbol").distinct(), "symbol", "left_anti")
    )
    numbered, _ = number_rows(new_symbols, F.col("symbol"), "position")
    max_id = instruments.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return numbered.select((max_id + F.col("position")).alias("id"), "symbol")


def with_coin_id(
    df: DataFrame, instruments: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``coin_id``, the lowest instrument ID whose symbol exactly matches the row's.

    An unknown symbol gets a null ID or, if ``strict``, fails the job.
    """
    joined = join_dimension(
        df,
        instruments.groupBy("symbol").agg(F.min("id").alias("coin_id")),
        ["symbol"],
        "left",
    )
    coin_id_or_error = F.expr(
        "coalesce(coin_id, raise_error('Unknown symbol: ' || symbol))"
    )
    return joined.withColumn("coin_id", coin_id_or_error) if strict else joined


def build_symbol_catalog(instruments: DataFrame) -> DataFrame:
    """Return a single row with all symbols as a sorted JSON array, and their count.

    Intended for clients that display the list. If the symbols do not fit in one document, read the table instead.
    """
    symbols_json = F.to_json(F.sort_array(F.collect_list("symbol")))
    return instruments.agg(
        symbols_json.alias("symbols_json"), F.count("*").alias("symbol_count")
    )
