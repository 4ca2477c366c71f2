"""Streaming job that maintains the latest crossover forecast for every USDT future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import materialize
from driftline.functions.signals import clip_forecast, scale_forecast
from driftline.operators.indicators import FAST_SPAN, SLOW_SPAN
from driftline.operators.joins import join_dimension
from driftline.operators.panel import close_panel, filter_by_quote_asset
from driftline.operators.segments import split
from driftline.operators.series import BY_SYMBOL
from driftline.operators.smoothing import with_segmented_emas
from driftline.sources.store import Store, read_table
from driftline.sources.table import Table
from driftline.streaming.runner import run_stream

_SPANS = {"ema_fast": FAST_SPAN, "ema_slow": SLOW_SPAN}
_LOG_PARTITIONS = 32
_CLOSE_SCHEMA = "symbol string, opentime timestamp, close double"
_FORECAST_SCHEMA = (
    "symbol string, opentime timestamp, bar_count bigint, ema_fast double, ema_slow double, "
    "forecast double, abs_raw_sum double"
)


def stream_ema_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pace
) -> DataFrame:
    """Maintain each symbol's latest forecast in ``current_crossovers`` as daily bars arrive in any order.

    If all of a symbol's new bars are later than its latest bar, it is updated incrementally from its stored EMAs.
    A late or duplicate bar triggers a recompute from ``close_log``, to which every batch appends its closes. The
    log is hash-partitioned by symbol, and only the partitions of the symbols being recomputed are read.
    """
    store = Store(spark, store_dir)
    instruments = filter_by_quote_asset(read_table(spark, data_dir, "instruments"))
    close_log = store.table(
        "close_log",
        _CLOSE_SCHEMA,
        part=F.pmod(F.hash("symbol"), F.lit(_LOG_PARTITIONS)),
    )
    state_table = store.table("current_crossovers", _FORECAST_SCHEMA, key=["symbol"])

    def process_batch(bars: DataFrame) -> None:
        new_closes = close_log.append(
            close_panel(bars, instruments).filter("close IS NOT NULL")
        )
        state_table.upsert(
            update_crossovers(state_table.read(missing_ok=True), new_closes, close_log)
        )

    run_stream(store, "current_crossovers", data_dir, "bars", process_batch, **pace)
    return state_table.read(missing_ok=True).drop("abs_raw_sum")


def update_crossovers(
    state: DataFrame, new_closes: DataFrame, close_log: Table
) -> DataFrame:
    """Return updated ``state`` rows for the symbols in ``new_closes``, which ``close_log`` must already contain."""
    is_incremental = F.expr("first_new > opentime AND ema_slow IS NOT NULL")
    affected_symbols = materialize(
        new_closes.groupBy("symbol")
        .agg(F.min("opentime").alias("first_new"))
        .join(state, "symbol", "left")
        .select(
            "symbol",
            F.when(is_incremental, F.struct("bar_count", "abs_raw_sum", *_SPANS)).alias(
                "before"
            ),
        )
    )
    incremental_closes = join_dimension(
        new_closes, affected_symbols.filter("before IS NOT NULL"), ["symbol"]
    )
    symbols_to_replay = affected_symbols.filter("before IS NULL")
    replayed_closes = join_dimension(
        close_log.read(near=symbols_to_replay),
        symbols_to_replay,
        ["symbol"],
        "left_semi",
    )
    closes = incremental_closes.unionByName(
        replayed_closes.groupBy("symbol", "opentime").agg(
            F.max("close").alias("close")
        ),
        allowMissingColumns=True,
    )

    initial_emas = {name: F.col(f"before.{name}") for name in _SPANS}
    smoothed = with_segmented_emas(
        split(closes, BY_SYMBOL), _SPANS, starts=initial_emas
    ).rows
    latest = smoothed.groupBy("symbol").agg(
        *(F.max_by(name, "opentime").alias(name) for name in ("opentime", *_SPANS)),
        F.expr("count(*) + coalesce(max(before.bar_count), 0) AS bar_count"),
        F.expr(
            "sum(abs(ema_fast - ema_slow)) + coalesce(max(before.abs_raw_sum), 0D) AS abs_raw_sum"
        ),
    )
    mean_abs_raw = F.expr(f"try_divide(abs_raw_sum, bar_count - {SLOW_SPAN - 1})")
    return latest.withColumn(
        "forecast",
        clip_forecast(scale_forecast(F.expr("ema_fast - ema_slow"), mean_abs_raw)),
    )
