"""Read-only data quality checks for stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import materialize_with_metrics
from driftline.functions.numbers import parse_double
from driftline.functions.times import epoch_to_date, millis_of_day
from driftline.operators.histories import get_high_water_marks
from driftline.operators.instruments import with_coin_id
from driftline.operators.joins import join_dimension
from driftline.operators.panel import join_symbols
from driftline.operators.series import SeriesSpec
from driftline.operators.versions import get_latest_per_key
from driftline.schemas import BAR_VALUES


def count_rule_violations(
    instruments: DataFrame, bars: DataFrame, missing_table_count: int = 0
) -> DataFrame:
    """Return one row per rule with its number of ``violations``.

    Parquet does not enforce constraints, so the ``declared`` ones are checked here. The other rules are warnings.
    """
    counts_by_bar = bars.groupBy("coin_id", "opentime").agg(
        F.count("*").alias("copies"),
        F.expr(
            f"count_if({' OR '.join(f'{name} IS NULL' for name in ('opentime', *BAR_VALUES))}) AS with_null"
        ),
    )
    counts_by_coin = counts_by_bar.groupBy("coin_id").agg(
        F.sum("copies").alias("bar_count"),
        F.sum("with_null").alias("with_null"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
    )
    id_counts = instruments.groupBy("id").count()
    symbol_counts = instruments.groupBy("symbol").count()
    reports = [
        _evaluate_rules(
            id_counts,
            ("missing_table", True, str(missing_table_count)),
            ("null_id", True, "sum(count) FILTER (WHERE id IS NULL)"),
            ("repeated_id", True, "count(id) FILTER (WHERE count > 1)"),
        ),
        _evaluate_rules(
            symbol_counts,
            ("null_symbol", True, "sum(count) FILTER (WHERE symbol IS NULL)"),
            ("repeated_symbol", False, "count(symbol) FILTER (WHERE count > 1)"),
        ),
        _evaluate_rules(
            counts_by_coin.join(id_counts, F.expr("coin_id = id"), "left"),
            ("null_bar_value", True, "sum(with_null)"),
            (
                "unknown_coin",
                True,
                "sum(bar_count) FILTER (WHERE coin_id IS NOT NULL AND id IS NULL)",
            ),
            ("repeated_bar", False, "sum(repeated) FILTER (WHERE coin_id IS NOT NULL)"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def find_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Return duplicate ``(coin_id, opentime)`` keys with their number of rows (``copies``) and distinct ``versions``."""
    versions = (
        bars.filter("coin_id IS NOT NULL")
        .groupBy("coin_id", "opentime", *BAR_VALUES)
        .count()
    )
    key_counts = versions.groupBy("coin_id", "opentime").agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    return key_counts.filter("copies > 1")


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that fail validation, each with its ``reason`` from ``with_invalid_reason``."""
    # Use explode instead of a filter: predicate pushdown would repeat the parsing for every reference to a value.
    return with_invalid_reason(bars).selectExpr(
        *bars.columns, "explode(if(reason IS NULL, NULL, array(reason))) AS reason"
    )


def with_invalid_reason(bars: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation check a bar fails, or null if it is valid.

    The reasons are ``unreadable``, ``bad_sign``, ``bad_range`` and ``off_midnight``.
    """
    parsed = bars.withColumns({f"_{name}": parse_double(name) for name in BAR_VALUES})
    reason = (
        F.when(
            F.expr(" OR ".join(f"_{name} IS NULL" for name in BAR_VALUES)), "unreadable"
        )
        .when(
            F.expr(
                "least(_openprice, _highprice, _lowprice, _closeprice) <= 0 OR _volume < 0"
            ),
            "bad_sign",
        )
        .when(F.expr("greatest(_openprice, _closeprice) > _highprice"), "bad_range")
        .when(F.expr("least(_openprice, _closeprice) < _lowprice"), "bad_range")
        .when(millis_of_day(F.col("opentime")) != 0, "off_midnight")
    )
    return parsed.select(*bars.columns, reason.alias("reason"))


def build_repair_candidates(
    bars: DataFrame, fetched_bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Union the stored and fetched bars, adding their ``source`` and a ``reason`` for the invalid ones.

    ``coin_id`` is normalized to the symbol's smallest ID. A bar with no matching instrument keeps its original ID or
    ``symbol``. Timestamps not aligned to midnight are not flagged, since they can be truncated.
    """
    canonical_ids = with_coin_id(instruments, instruments).selectExpr(
        "id AS coin_id", "symbol", "coin_id AS _smallest"
    )
    stored = join_dimension(bars, canonical_ids, ["coin_id"], "left").withColumn(
        "source", F.lit("stored")
    )
    incoming = with_coin_id(fetched_bars, instruments).withColumns(
        {"_smallest": F.col("coin_id"), "source": F.lit("fetched")}
    )
    return with_invalid_reason(stored.unionByName(incoming)).selectExpr(
        "coalesce(_smallest, coin_id) AS coin_id",
        "symbol",
        "opentime",
        *BAR_VALUES,
        "source",
        "if(_smallest IS NULL, 'no_instrument', nullif(reason, 'off_midnight')) AS reason",
    )


def deduplicate_daily_bars(candidates: DataFrame) -> DataFrame:
    """Keep one midnight-aligned bar per ``coin_id`` and UTC day: prefer fetched, then rank by volume and raw strings."""
    priority_cols = {
        "_is_fetched": F.expr("source = 'fetched'"),
        "_volume": parse_double("volume"),
    }
    midnight = F.try_subtract("opentime", millis_of_day(F.col("opentime"))).alias(
        "opentime"
    )
    daily_bars = candidates.select("coin_id", midnight, *BAR_VALUES, "source").filter(
        "opentime IS NOT NULL"
    )
    return get_latest_per_key(
        daily_bars.withColumns(priority_cols),
        ["coin_id", "opentime"],
        [*priority_cols, *BAR_VALUES],
    ).drop(*priority_cols)


def find_bar_gaps(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per range of missing UTC dates between an instrument's consecutive stored dates."""
    dates = bars.select(
        "coin_id", epoch_to_date(F.col("opentime")).alias("date")
    ).distinct()
    with_next_date = dates.withColumn(
        "next_date", F.lead("date").over(SeriesSpec(("coin_id",), "date").ordered)
    )
    gaps = with_next_date.selectExpr(
        "coin_id",
        "date_add(date, 1) AS first_missing",
        "date_sub(next_date, 1) AS last_missing",
        "datediff(next_date, date) - 1 AS missing_days",
    )
    symbol_gaps = join_symbols(gaps.filter("missing_days > 0"), instruments)
    return symbol_gaps.select(
        "coin_id", "symbol", "first_missing", "last_missing", "missing_days"
    )


def find_revised_values(
    fetched_bars: DataFrame, bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return each distinct stored string that differs from the fetched string for the same bar and field."""
    incoming = fetched_bars.withColumnsRenamed(
        {name: f"fetched_{name}" for name in BAR_VALUES}
    )
    joined = join_dimension(
        join_symbols(bars, instruments), incoming, ["symbol", "opentime"]
    )
    stack_args = ", ".join(f"'{name}', {name}, fetched_{name}" for name in BAR_VALUES)
    unpivot_expr = f"stack({len(BAR_VALUES)}, {stack_args}) AS (field_name, stored_text, fetched_text)"
    return (
        joined.filter(" OR ".join(f"{name} != fetched_{name}" for name in BAR_VALUES))
        .selectExpr("coin_id", "opentime", unpivot_expr)
        .filter("stored_text != fetched_text")
        .distinct()
    )


def find_stale_instruments(
    instruments: DataFrame, bars: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return instruments that have no bars or lag the latest overall date, with ``days_behind`` and listing ``status``."""
    latest_dates = (
        instruments.selectExpr("id AS coin_id", "symbol")
        .join(get_high_water_marks(bars), "coin_id", "left")
        .select(
            "coin_id", "symbol", epoch_to_date(F.col("opentime")).alias("newest_date")
        )
    )
    latest_dates, metrics = materialize_with_metrics(
        latest_dates, day=F.max(F.unix_date("newest_date"))
    )
    with_lag = latest_dates.withColumn(
        "days_behind", F.lit(metrics["day"]).cast("int") - F.unix_date("newest_date")
    )
    stale = join_dimension(
        with_lag.filter("days_behind IS NULL OR days_behind > 0"),
        statuses,
        ["symbol"],
        "left",
    )
    return stale.select(*with_lag.columns, "status")


def _evaluate_rules(df: DataFrame, *rules: tuple[str, bool, str]) -> DataFrame:
    """Evaluate rules, given as (name, declared, SQL aggregate) tuples, in a single pass over ``df``."""
    stack_args = ", ".join(
        f"'{name}', {declared}, bigint(coalesce({count_sql}, 0))"
        for name, declared, count_sql in rules
    )
    return df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule_name, declared, violations)"
    )
