"""Test that the tables published by each study match the corresponding standalone jobs."""

from __future__ import annotations

import pytest

from driftline.definitions import get_job_sql
from driftline.plans import (
    band_studies,
    crossover_studies,
    forecasts,
    indicators,
    panels,
    positions,
)
from driftline.sources.store import Store
from tests.support import assert_same_rows, run_reference_query, collect_rows, run_sql


def assert_published(store: Store, name: str, job, data_dir: str) -> None:
    """Assert that a report matches a job's SQL on their shared columns, ignoring rows with all non-key values null."""
    report = store.published(name)
    expected = run_sql(get_job_sql(job), data_dir)
    shared_columns = [
        column for column in expected.column_names if column in report.columns
    ]
    actual_rows, expected_rows = (
        [
            row
            for row in collect_rows(table.select(shared_columns))
            if set(row[2:]) != {None}
        ]
        for table in (report, expected)
    )
    assert len(shared_columns) > 2 and expected_rows
    assert_same_rows(actual_rows, expected_rows)


def test_volatility_study_publishes_daily_rows_starting_at_first_bar(
    spark, awkward_dir, store_dir
):
    positions.position_summary(spark, awkward_dir, store_dir)
    first_bar_times = {
        symbol: time
        for symbol, time, _ in sorted(
            run_reference_query(panels.load_closes, awkward_dir), reverse=True
        )
    }
    expected = [
        row
        for row in run_reference_query(positions.vol_target_position, awkward_dir)
        if row[1] >= first_bar_times[row[0]]
    ]
    assert_same_rows(Store(spark, store_dir).published("vol_target_days"), expected)


def test_crossover_study_publishes_daily_rows_and_deciles(
    spark, awkward_dir, store_dir
):
    crossover_studies.ema_study(spark, awkward_dir, store_dir)
    for name, job in [
        ("crossover_days", forecasts.ema_cross),
        ("crossover_days", positions.forecast_position),
        ("crossover_days", crossover_studies.equity_curve),
        ("crossover_deciles", crossover_studies.decile_returns),
    ]:
        assert_published(Store(spark, store_dir), name, job, awkward_dir)


def test_breakout_study_publishes_daily_rows_quantile_pairs_and_equity(
    spark, awkward_dir, store_dir
):
    band_studies.breakout_study(spark, awkward_dir, store_dir)
    for name, job in [
        ("breakout_days", forecasts.breakout),
        ("breakout_quantile_pairs", band_studies.qq_pairs),
        ("breakout_equity", band_studies.breakout_returns),
    ]:
        assert_published(Store(spark, store_dir), name, job, awkward_dir)
    band_columns = ["symbol", "opentime", "band_low", "band_mid", "band_high"]
    expected = (
        run_sql(get_job_sql(indicators.bollinger_bands), awkward_dir)
        .select(band_columns)
        .drop_null()
    )
    assert_same_rows(
        Store(spark, store_dir)
        .published("breakout_days")
        .select(band_columns)
        .dropna(),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        positions.position_summary,
        crossover_studies.ema_study,
        band_studies.breakout_study,
    ],
)
def test_study_filtered_by_symbol_matches_row_in_full_study(spark, awkward_dir, job):
    expected = [
        row for row in run_reference_query(job, awkward_dir) if row[0] == "GONEUSDT"
    ]
    assert_same_rows(
        job(
            spark, awkward_dir, symbols=["GONEUSDT", "GONEUSDT", "EMPTYUSDT", "USDTBTC"]
        ),
        expected,
    )
