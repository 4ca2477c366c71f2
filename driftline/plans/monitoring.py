"""Jobs that monitor the stored tables, the raw API responses and the data feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import materialize
from driftline.operators import chains, listings, quality
from driftline.operators.histories import merge_futures_pages
from driftline.operators.payloads import classify_pages
from driftline.schemas import CORE_TABLES, SCHEMAS
from driftline.sources.store import Store, has_table, read_table, require_tables
from driftline.sources.table import create_empty_df


def audit_tables(
    spark: SparkSession, data_dir: str, production: bool = False
) -> DataFrame:
    """Count the violations of each data quality rule on the instrument and bar tables.

    A missing table is reported as a violation, or raises an error if ``production`` is set.
    """
    if production:
        require_tables(spark, data_dir)
    missing_tables = [
        name for name in CORE_TABLES if not has_table(spark, data_dir, name)
    ]
    instruments, bars = (
        (
            create_empty_df(spark, SCHEMAS[name])
            if name in missing_tables
            else read_table(spark, data_dir, name)
        )
        for name in CORE_TABLES
    )
    return quality.count_rule_violations(instruments, bars, len(missing_tables))


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate open times per instrument and flag duplicates with conflicting values."""
    return quality.find_duplicate_bars(read_table(spark, data_dir, "bars"))


def bar_quality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find stored bars with invalid text, prices or timestamps, and publish the full rows as ``bar_quarantine``."""
    invalid_bars = quality.find_invalid_bars(read_table(spark, data_dir, "bars"))
    return (
        Store(spark, store_dir)
        .publish("bar_quarantine", invalid_bars)
        .select("coin_id", "opentime", "reason")
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing days within each instrument's history."""
    return quality.find_bar_gaps(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "instruments")
    )


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that differ from newly fetched history. Append-only loads never correct these."""
    return quality.find_revised_values(
        merge_futures_pages(read_table(spark, data_dir, "history_pages")),
        read_table(spark, data_dir, "bars"),
        read_table(spark, data_dir, "instruments"),
    )


def payload_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify every raw page, and publish those that are not ``ok`` with their bodies as ``page_quarantine``."""
    raw_pages = (
        read_table(spark, data_dir, f"{source}_pages").select(
            F.lit(source).alias("source"), "page_id", "body"
        )
        for source in ("history", "update", "spot")
    )
    classified = classify_pages(reduce(DataFrame.unionByName, raw_pages))
    audit = materialize(
        classified.withColumn(
            "body", F.expr("if(outcome = 'ok', NULL, body)")
        ).distinct()
    )
    Store(spark, store_dir).publish("page_quarantine", audit.filter("outcome != 'ok'"))
    return audit.select("source", "page_id", "outcome", "element_count", "valid_count")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each perpetual future's first listing and subsequent status changes."""
    return listings.status_changes(read_table(spark, data_dir, "futures_info"))


def stale_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments with no bars or stale bars, with their listing status to distinguish outages from delistings."""
    return quality.find_stale_instruments(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "bars"),
        listings.current_status(read_table(spark, data_dir, "futures_info")),
    )


def backfill_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each future's backfill is complete and, if not, the end time for the next request."""
    return chains.futures_resume_points(read_table(spark, data_dir, "history_pages"))


def spot_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each spot series' backfill is complete and, if not, the end time for the next request."""
    return chains.spot_resume_points(read_table(spark, data_dir, "spot_pages"))
