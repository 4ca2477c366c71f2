"""Test that retrying a job after an interrupted write, then rerunning it, matches a single clean run."""

from __future__ import annotations

from typing import NamedTuple

import pytest

from driftline.definitions import get_job_sql
from driftline.plans.daily_run import refresh_forecasts, update_and_size
from driftline.plans.forecasts import combined_forecast, ema_cross
from driftline.plans.loading import (
    append_bars,
    incremental_update,
    initial_load,
    merge_spot_history,
    register_instruments,
)
from driftline.plans.panels import load_closes
from driftline.plans.positions import forecast_position
from driftline.sources.store import read_table
from driftline.sources.table import list_active_versions
from tests.market import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_rows,
    run_sql,
    run_concurrently,
    stopped_before_commit,
    write_tables,
    read_parquet_rows,
)

# For each job: the table whose write is interrupted, and the number of writes to it that succeed first.
FAILURE_POINTS = {
    refresh_forecasts: ("blended_forecasts", 1),
    update_and_size: ("target_positions", 0),
    register_instruments: ("instruments", 1),
    append_bars: ("bars", 1),
    incremental_update: ("bars", 1),
    initial_load: ("bars", 1),
    merge_spot_history: ("spot_bars", 1),
}


class RestartResult(NamedTuple):
    store_dir: str
    resumed: list[tuple]
    repeated: list[tuple]


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, tmp_path_factory):
    store_dirs = {job: str(tmp_path_factory.mktemp("store")) for job in FAILURE_POINTS}

    def run_with_restarts(job) -> RestartResult:
        with stopped_before_commit(store_dirs[job], *FAILURE_POINTS[job]):
            job(spark, awkward_dir, store_dirs[job])
        return RestartResult(
            store_dirs[job],
            *(collect_rows(job(spark, awkward_dir, store_dirs[job])) for _ in range(2)),
        )

    return run_concurrently(run_with_restarts, FAILURE_POINTS)


@pytest.fixture(scope="module")
def updated_dir(awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case tables as expected after the incremental update and return their directory."""
    tables = make_edge_case_tables()
    tables["bars"] += run_reference_query(incremental_update, awkward_dir)
    return write_tables(tmp_path_factory.mktemp("updated"), **tables)


@pytest.mark.parametrize("job", [register_instruments, append_bars, incremental_update])
def test_appends_are_idempotent_and_preserve_existing_rows(
    spark, outcomes, awkward_dir, job
):
    result, (table_name, _) = outcomes[job].result(), FAILURE_POINTS[job]
    existing_df = read_table(spark, awkward_dir, table_name)
    new_rows = run_sql(get_job_sql(job), awkward_dir)
    assert_same_rows(result.resumed, new_rows)
    assert result.repeated == []
    stored_df = read_table(spark, result.store_dir, table_name)
    assert_same_rows(
        stored_df,
        collect_rows(existing_df) + collect_rows(new_rows.select(existing_df.columns)),
    )


@pytest.mark.parametrize("job", [initial_load, merge_spot_history])
def test_restarted_full_loads_match_reference_query(outcomes, awkward_dir, job):
    for rows in outcomes[job].result()[1:]:
        assert_same_rows(rows, run_reference_query(job, awkward_dir))


@pytest.mark.parametrize("job", [initial_load, merge_spot_history, refresh_forecasts])
def test_rerun_writes_no_rows(spark, outcomes, job):
    table_path = f"{outcomes[job].result().store_dir}/{FAILURE_POINTS[job][0]}"
    assert (
        read_parquet_rows(
            f"{table_path}/version={list_active_versions(spark, table_path)[-1]}"
        )
        == []
    )


def test_target_positions_use_updated_history(spark, outcomes, updated_dir):
    forecasts = {
        row[:2]: row[-1] for row in run_reference_query(ema_cross, updated_dir)
    }
    positions = {
        row[:2]: row[2] for row in run_reference_query(forecast_position, updated_dir)
    }
    latest_closes = {
        row[0]: row
        for row in sorted(run_reference_query(load_closes, updated_dir))
        if row[2] is not None
    }
    store_dir, *runs = outcomes[update_and_size].result()
    for targets in runs:
        assert_same_rows(
            targets,
            [
                (*row, forecasts[row[:2]], positions[row[:2]])
                for row in latest_closes.values()
            ],
        )
    assert_same_rows(
        read_table(spark, store_dir, "bars"), read_table(spark, updated_dir, "bars")
    )


def test_refreshed_forecasts_match_full_recompute(outcomes, updated_dir):
    expected = [
        (*row[:2], row[-1])
        for row in run_reference_query(combined_forecast, updated_dir)
    ]
    for forecasts in outcomes[refresh_forecasts].result()[1:]:
        assert_same_rows(forecasts, expected)
