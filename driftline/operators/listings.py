"""Parsing of raw exchange listings, whose ``body`` is a JSON object with a ``symbols`` array of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions import documents
from driftline.operators.payloads import with_document
from driftline.operators.segments import materialize_and_split
from driftline.operators.series import SeriesSpec
from driftline.operators.versions import get_latest_per_key

# Exchange API values for an active market's status and a perpetual future's contract type.
TRADING = "TRADING"
PERPETUAL = "PERPETUAL"


def explode_listing_entries(snapshots: DataFrame, **fields: str) -> DataFrame:
    """Return one row per entry, with a column per requested JSON field; null if it is missing or not a string."""
    entries = F.posexplode(
        documents.get_array_at(F.col("document"), "$.symbols")
    ).alias("entry_index", "entry")
    field_cols = {
        name: documents.get_string_at(F.col("entry"), f"$.{field}")
        for name, field in fields.items()
    }
    return (
        with_document(snapshots)
        .select("snapshot_id", "fetched_at", entries)
        .withColumns(field_cols)
        .drop("entry")
    )


def perpetual_observations(futures_info: DataFrame) -> DataFrame:
    """Return the perpetual futures entries with a non-empty ``symbol`` and a non-null ``status``."""
    entries = explode_listing_entries(
        futures_info, symbol="symbol", status="status", kind="contractType"
    )
    return entries.filter(
        f"kind = '{PERPETUAL}' AND symbol != '' AND status IS NOT NULL"
    ).drop("kind")


def active_perpetuals(futures_info: DataFrame) -> DataFrame:
    """Return the perpetual futures that each snapshot lists as trading."""
    active = perpetual_observations(futures_info).filter(F.col("status") == TRADING)
    return active.select("snapshot_id", "entry_index", "symbol")


def active_spot_pairs(spot_info: DataFrame) -> DataFrame:
    """Return the spot pairs that each snapshot lists as trading, with their base and quote assets."""
    entries = explode_listing_entries(
        spot_info,
        symbol="symbol",
        base_asset="baseAsset",
        quote_asset="quoteAsset",
        status="status",
    )
    return entries.filter(F.col("status") == TRADING).drop("fetched_at", "status")


def status_changes(futures_info: DataFrame) -> DataFrame:
    """Return each perpetual's first observation and every subsequent status change.

    Duplicates within a snapshot resolve to the symbol's last entry. Absence from a snapshot is not a change.
    """
    observations = get_latest_per_key(
        perpetual_observations(futures_info), ["symbol", "snapshot_id"], ["entry_index"]
    )
    with_sort_key = observations.withColumn(
        "seen", F.struct("fetched_at", "snapshot_id")
    )
    segmented, _ = materialize_and_split(with_sort_key, SeriesSpec(("symbol",), "seen"))
    with_old_status = segmented.with_overlap(
        lambda df, series: df.withColumn(
            "old_status", F.lag("status").over(series.ordered)
        ),
        before=1,
    )
    changes = with_old_status.rows.filter("old_status IS DISTINCT FROM status")
    return changes.selectExpr(
        "symbol", "snapshot_id", "fetched_at", "old_status", "status AS new_status"
    )


def current_status(futures_info: DataFrame) -> DataFrame:
    """Return the latest observed ``status`` of each perpetual."""
    order_cols = ["fetched_at", "snapshot_id", "entry_index"]
    return get_latest_per_key(
        perpetual_observations(futures_info), ["symbol"], order_cols
    ).select("symbol", "status")
