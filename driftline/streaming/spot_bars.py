"""Streaming jobs for spot bars that handle late, duplicate and revised records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.signals import breakout_forecast
from driftline.functions.times import DAY_MILLIS, epoch_to_date, year_month
from driftline.operators import spot
from driftline.operators.indicators import BREAKOUT_LOOKBACK
from driftline.operators.joins import join_dimension
from driftline.operators.series import BY_PAIR_AND_INTERVAL, get_latest_rows
from driftline.sources.store import Store
from driftline.streaming.runner import run_stream

_SERIES_KEYS = BY_PAIR_AND_INTERVAL.keys
_DAILY_BAR_KEY = (*_SERIES_KEYS, "bar_date")
_BREAKOUT_SCHEMA = (
    "symbol string, bar_interval string, opentime bigint, close double, rolling_low double, rolling_high double, "
    "forecast double, recent array<struct<opentime bigint, fetched_at timestamp, close double>>"
)
_NUMERIC_COLUMNS_DDL = ", ".join(f"{name} double" for name in spot.NUMERIC_COLUMNS)
_DAILY_SCHEMA = f"symbol string, bar_interval string, bar_date date, {_NUMERIC_COLUMNS_DDL}, bar_count bigint"
_LOG_SCHEMA = f"symbol string, bar_interval string, bar_date date, opentime bigint, fetched_at timestamp, {_NUMERIC_COLUMNS_DDL}"


def stream_spot_breakout(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    lookback: int = BREAKOUT_LOOKBACK,
    **pace,
) -> DataFrame:
    """Maintain ``current_spot_breakouts``, the breakout forecast over the latest bars of each series.

    Each row stores those bars as state. Older bars cannot affect future forecasts, so the row size is bounded.
    """
    store = Store(spark, store_dir)
    breakouts_table = store.table(
        "current_spot_breakouts", _BREAKOUT_SCHEMA, key=_SERIES_KEYS
    )

    def process_batch(spot_bars: DataFrame) -> None:
        breakouts_table.upsert(
            update_breakouts(breakouts_table.read(missing_ok=True), spot_bars, lookback)
        )

    run_stream(
        store, "current_spot_breakouts", data_dir, "spot_bars", process_batch, **pace
    )
    return breakouts_table.read(missing_ok=True).drop("recent")


def stream_spot_daily_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pace
) -> DataFrame:
    """Maintain ``spot_daily_bars`` from intraday bars, correcting days that receive late or revised bars.

    A revision can lower a day's high, so every day affected by a batch is recomputed from
    ``spot_bar_log``. Only the month partitions containing those days are read.
    """
    store = Store(spark, store_dir)
    month_partition = year_month(F.unix_date("bar_date").cast("long") * DAY_MILLIS)
    log_table = store.table("spot_bar_log", _LOG_SCHEMA, part=month_partition)
    daily_table = store.table(
        "spot_daily_bars", _DAILY_SCHEMA, _DAILY_BAR_KEY, month_partition
    )

    def process_batch(spot_bars: DataFrame) -> None:
        is_first_batch = not log_table.exists()
        bars = log_table.append(
            spot.parse_latest_bars(spot_bars).withColumn(
                "bar_date", epoch_to_date(F.col("opentime"))
            )
        )
        if not is_first_batch:
            bars = spot.get_latest_versions(
                join_dimension(
                    log_table.read(near=bars),
                    bars.select(*_DAILY_BAR_KEY).distinct(),
                    _DAILY_BAR_KEY,
                    "left_semi",
                )
            )
        daily_table.upsert(spot.aggregate_daily_bars(bars))

    run_stream(store, "spot_daily_bars", data_dir, "spot_bars", process_batch, **pace)
    return daily_table.read(missing_ok=True).filter("bar_count > 0")


def update_breakouts(
    current_breakouts: DataFrame,
    spot_bars: DataFrame,
    lookback: int = BREAKOUT_LOOKBACK,
) -> DataFrame:
    """Return updated ``current_breakouts`` rows for the series present in ``spot_bars``."""
    incoming_bars = (
        get_latest_rows(
            spot.parse_latest_bars(spot_bars, ["close"]), lookback, BY_PAIR_AND_INTERVAL
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.collect_list(F.struct("opentime", "fetched_at", "close")).alias("arrived")
        )
    )
    # Sort descending so that deduplication keeps the latest version of each bar.
    versions_expr = "sort_array(arrived || coalesce(recent, array()), false)"
    latest_versions_expr = "filter(versions, (bar, i) -> bar.opentime IS DISTINCT FROM get(versions, i - 1).opentime)"
    is_full_window = f"size(array_compact(recent.close)) = {lookback}"
    return (
        incoming_bars.join(current_breakouts, list(_SERIES_KEYS), "left")
        .selectExpr(*_SERIES_KEYS, f"{versions_expr} AS versions")
        .selectExpr(
            *_SERIES_KEYS, f"slice({latest_versions_expr}, 1, {lookback}) AS recent"
        )
        .selectExpr(
            "*",
            "recent[0].opentime AS opentime",
            "recent[0].close AS close",
            f"if({is_full_window}, array_min(recent.close), NULL) AS rolling_low",
            f"if({is_full_window}, array_max(recent.close), NULL) AS rolling_high",
        )
        .withColumn(
            "forecast",
            breakout_forecast(
                F.col("close"), F.col("rolling_low"), F.col("rolling_high")
            ),
        )
    )
