"""Test that more market data increases the number of tasks rather than their size."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.plans import blend_studies, crossover_studies, forecasts
from driftline.plans.inputs import load_padded_closes
from driftline.session import SEGMENT_ROWS_SETTING, session_settings
from tests.market import history
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_tables,
)

SYMBOLS, DAYS = 240, 100
# Targets 1,000 padded rows (ten symbols) per task.
SMALL_TASK_SETTINGS = {SEGMENT_ROWS_SETTING: "200"}
# Symbols are hash-partitioned, so allow for some skew between tasks.
MAX_SYMBOLS_PER_TASK = 25


def write_market_data(data_dir, days_listed: int) -> str:
    """Write synthetic data in which one symbol trades every day and the rest for the first ``days_listed`` days."""
    bars = [
        bar
        for coin_id in range(SYMBOLS)
        for bar in history(coin_id, range(days_listed if coin_id else DAYS))
    ]
    return write_tables(
        data_dir,
        instruments=[(coin_id, f"C{coin_id}USDT") for coin_id in range(SYMBOLS)],
        bars=bars,
    )


def count_symbols_per_task(df: DataFrame) -> list[int]:
    counts_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_distinct("symbol"))
    )
    return [count for _, count in collect_rows(counts_df)]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    return write_market_data(tmp_path_factory.mktemp("market"), DAYS)


@pytest.mark.parametrize(
    "job",
    [
        blend_studies.trading_cost_estimate,
        blend_studies.signal_scoreboard,
        crossover_studies.ema_span_sweep,
        crossover_studies.equity_curve,
        forecasts.breakout,
    ],
)
def test_study_partition_sizes_are_bounded(spark, market_dir, job):
    with session_settings(spark, SMALL_TASK_SETTINGS):
        counts = count_symbols_per_task(job(spark, market_dir))
    assert max(counts) <= MAX_SYMBOLS_PER_TASK
    assert sum(counts) == SYMBOLS


def test_partition_sizing_includes_padded_rows_of_delisted_symbols(spark, tmp_path):
    with session_settings(spark, SMALL_TASK_SETTINGS):
        counts = count_symbols_per_task(
            load_padded_closes(spark, write_market_data(tmp_path, 2))[0]
        )
    assert max(counts) <= MAX_SYMBOLS_PER_TASK
    assert sum(counts) == SYMBOLS


def test_smaller_tasks_preserve_trading_costs_without_extra_shuffles(spark, market_dir):
    baseline_df = blend_studies.trading_cost_estimate(spark, market_dir)
    with session_settings(spark, SMALL_TASK_SETTINGS):
        small_tasks_df = blend_studies.trading_cost_estimate(spark, market_dir)
    assert (
        get_physical_plan(small_tasks_df).count("Exchange ")
        == get_physical_plan(baseline_df).count("Exchange ")
        == 2
    )
    assert_same_rows(small_tasks_df, baseline_df, tolerance=0)
