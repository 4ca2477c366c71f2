"""End-to-end research on a selected set of symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.indicators import SLOW_SPAN
from driftline.plans.band_studies import buy_and_hold_curve, report_breakouts
from driftline.plans.crossover_studies import report_crossover
from driftline.plans.inputs import load_padded_closes
from driftline.plans.positions import report_positions
from driftline.sources.store import Store

DEFAULT_SYMBOLS = ("KWGJHKUSDT", "NLZCXSUSDT", "GJNNQZUSDT", "CTTSZPUSDC")


def chosen_symbols_study(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    symbols: Sequence[str] = DEFAULT_SYMBOLS,
) -> DataFrame:
    """Run the market-wide risk, crossover, breakout and benchmark studies on the selected USDT futures only.

    For other symbols, only the open times are read, to build the common calendar. Publishes the tables of
    ``position_summary``, ``ema_study`` and ``breakout_study``, plus ``buy_and_hold_equity``.
    """
    store = Store(spark, store_dir)
    closes, calendar = load_padded_closes(
        spark, data_dir, lead_in=SLOW_SPAN, symbols=symbols
    )
    equity_curves = store.publish(
        "buy_and_hold_equity", buy_and_hold_curve(spark, data_dir, symbols=symbols)
    )
    benchmark = equity_curves.groupBy("symbol").agg(
        F.max_by("equity", "opentime").alias("buy_and_hold_return")
    )
    return (
        report_positions(store, closes)
        .join(
            _select_signal_metrics("ema", report_crossover(store, closes, calendar)),
            "symbol",
        )
        .join(
            _select_signal_metrics("breakout", report_breakouts(store, closes)),
            "symbol",
        )
        .join(benchmark, "symbol", "left")
    )


def _select_signal_metrics(signal: str, report: DataFrame) -> DataFrame:
    column_mapping = {
        "r": f"{signal}_r",
        "p_value": f"{signal}_p_value",
        "total_return": f"{signal}_return",
    }
    return report.drop("pair_count", "complete_rows").withColumnsRenamed(column_mapping)
