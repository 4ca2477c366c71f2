"""Test that streams match their batch reference queries regardless of batching, ordering, duplicates or restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest

from driftline.definitions import get_job_sql
from driftline.plans.loading import (
    incremental_update,
    initial_load,
    register_instruments,
)
from driftline.schemas import CORE_TABLES
from driftline.session import SEGMENT_ROWS_SETTING, session_settings
from driftline.sources.store import Store, read_table
from driftline.sources.table import MissingTableError
from driftline.streaming.crossovers import stream_ema_forecast
from driftline.streaming.spot_bars import stream_spot_breakout, stream_spot_daily_bars
from driftline.streaming.updates import stream_register_instruments, stream_update
from tests.market import (
    make_edge_case_tables,
    make_bar,
    day_millis,
    make_listing_body,
    minute_timestamp,
    make_page_body,
    values,
)
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_df,
    collect_rows,
    run_sql,
    run_concurrently,
    stopped_before_commit,
    write_tables,
)


class Scenario(NamedTuple):
    """A streaming job with its source table, input batches, sink table and static input tables."""

    job: Callable
    landed: str
    batches: list[list]
    maintained: str
    fixed: tuple[str, ...] = ()


TABLES = make_edge_case_tables()
POLLS = sorted(TABLES["update_pages"], key=lambda poll: (poll[3], poll[0]))
LISTINGS = sorted(TABLES["futures_info"])
SPOT_BATCHES = [
    TABLES["spot_bars"][:900],
    TABLES["spot_bars"][900:-30],
    TABLES["spot_bars"][-60:],
]


def make_crossover_scenario(bars: list) -> Scenario:
    batches = [bars[:600], bars[600:2500], bars[2500:]]
    return Scenario(
        stream_ema_forecast, "bars", batches, "current_crossovers", ("instruments",)
    )


SCENARIOS = {
    "polls": Scenario(
        stream_update,
        "update_pages",
        [POLLS[:15], POLLS[15:40], POLLS[40:] + POLLS[:20]],
        "bars",
        CORE_TABLES,
    ),
    "listings": Scenario(
        stream_register_instruments,
        "futures_info",
        [LISTINGS[:12], LISTINGS[12:], LISTINGS[:20]],
        "instruments",
        ("instruments",),
    ),
    "bars in order": make_crossover_scenario(
        sorted(TABLES["bars"], key=lambda bar: bar[1])
    ),
    "bars shuffled": make_crossover_scenario(TABLES["bars"]),
    "spot breakouts": Scenario(
        stream_spot_breakout, "spot_bars", SPOT_BATCHES, "current_spot_breakouts"
    ),
    "spot days": Scenario(
        stream_spot_daily_bars, "spot_bars", SPOT_BATCHES, "spot_daily_bars"
    ),
}


def run_scenario(spark, scenario: Scenario, base_dir: Path) -> tuple[list, list]:
    """Process the first batch, write the rest, interrupt the stream during the second, then restart it.

    Returns the output rows after the first batch and after all batches.
    """
    job, source_table, batches, sink_table, static_tables = scenario
    data_dir = write_tables(
        base_dir,
        **{source_table: batches[0]},
        **{name: TABLES[name] for name in static_tables},
    )
    store_dir = f"{data_dir}/store"
    initial_rows = collect_rows(job(spark, data_dir, store_dir))
    for batch_id, batch in enumerate(batches[1:], 1):
        write_tables(base_dir, f"part-{batch_id}", **{source_table: batch})
    with stopped_before_commit(store_dir, sink_table):
        job(spark, data_dir, store_dir, files_per_batch=1)
    return initial_rows, collect_rows(
        job(spark, data_dir, store_dir, files_per_batch=1)
    )


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    base_dirs = {name: tmp_path_factory.mktemp("stream") for name in SCENARIOS}
    with session_settings(spark, {SEGMENT_ROWS_SETTING: "100"}):
        return run_concurrently(
            lambda name: run_scenario(spark, SCENARIOS[name], base_dirs[name]),
            SCENARIOS,
        )


@pytest.mark.parametrize(
    "name", [name for name, scenario in SCENARIOS.items() if get_job_sql(scenario.job)]
)
def test_stream_output_matches_reference_query(outcomes, awkward_dir, name):
    _, final_rows = outcomes[name].result()
    assert_same_rows(final_rows, run_sql(get_job_sql(SCENARIOS[name].job), awkward_dir))


def test_listings_register_each_symbol_once_with_stable_id(outcomes, awkward_dir):
    initial_rows, final_rows = outcomes["listings"].result()
    symbols, ids = zip(*final_rows)
    assert sorted(symbols) == sorted(
        run_sql(get_job_sql(register_instruments), awkward_dir)["symbol"].to_pylist()
    )
    assert len(set(ids)) == len(ids) and min(ids) > max(TABLES["instruments"])[0]
    assert initial_rows and set(initial_rows) < set(final_rows)


def test_invalid_revision_removes_daily_bar(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path, spot_bars=[("A", "1h", day_millis(0), *values(), minute_timestamp(0))]
    )
    assert stream_spot_daily_bars(spark, data_dir, store_dir).count() == 1
    write_tables(
        tmp_path,
        "part-1",
        spot_bars=[("A", "1h", day_millis(0), *values("n/a"), minute_timestamp(1))],
    )
    assert stream_spot_daily_bars(spark, data_dir, store_dir).count() == 0


def test_streams_continue_from_initial_load_and_return_only_their_own_rows(
    spark, tmp_path, store_dir
):
    source_tables = {
        **dict.fromkeys(TABLES, ()),
        "futures_info": [(1, minute_timestamp(0), 200, make_listing_body("AUSDT"))],
        "history_pages": [
            (
                1,
                "AUSDT",
                day_millis(80),
                minute_timestamp(0),
                200,
                make_page_body(range(81)),
            )
        ],
        "update_pages": [
            (
                1,
                "AUSDT",
                day_millis(79),
                minute_timestamp(1),
                200,
                make_page_body(range(79, 86)),
            )
        ],
    }

    def export_snapshot(name: str) -> str:
        core_tables = {
            table: collect_rows(read_table(spark, store_dir, table))
            for table in CORE_TABLES
        }
        return write_tables(tmp_path / name, **{**source_tables, **core_tables})

    data_dir = write_tables(tmp_path / "landed", **source_tables)
    initial_load(spark, data_dir, store_dir)
    snapshot_dir = export_snapshot("loaded")
    assert_same_rows(
        stream_ema_forecast(spark, store_dir, store_dir),
        run_reference_query(stream_ema_forecast, snapshot_dir),
    )
    assert stream_register_instruments(spark, data_dir, store_dir).count() == 0
    with stopped_before_commit(store_dir, "bars"):
        Store(spark, store_dir).bars.append(
            make_df(spark, [make_bar(1, 99, "123")], "bars")
        )
    with stopped_before_commit(store_dir, "bars"):
        stream_update(spark, data_dir, store_dir)
    assert_same_rows(
        stream_update(spark, data_dir, store_dir),
        run_reference_query(incremental_update, snapshot_dir),
    )
    forecasts = collect_rows(stream_ema_forecast(spark, store_dir, store_dir))
    assert forecasts[0][2] == 84
    assert_same_rows(
        forecasts, run_reference_query(stream_ema_forecast, export_snapshot("updated"))
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="bars"):
        stream_ema_forecast(spark, write_tables(tmp_path, instruments=[]))
