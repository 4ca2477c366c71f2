"""Test the persisted tables and reported results of jobs that write to the store."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest

from driftline.plans import daily_run, forecasts, loading, monitoring
from driftline.sources.store import Store
from driftline.sources.table import MissingTableError
from tests.market import (
    make_edge_case_tables,
    make_bar,
    day_millis,
    history,
    minute_timestamp,
    make_page_body,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    stopped_before_commit,
    write_tables,
    read_parquet_rows,
)


@pytest.mark.parametrize(("hold_back", "days"), [(2, [4, 5]), (1, [4, 5, 6])])
def test_incremental_update_excludes_latest_polled_bars(
    spark, tmp_path, hold_back, days
):
    polls = [
        (1, "A", day_millis(3), minute_timestamp(0), 200, make_page_body(range(3, 8))),
        (2, "B", 0, minute_timestamp(0), 200, make_page_body(range(8))),
    ]
    data_dir = write_tables(
        tmp_path,
        instruments=[(1, "A"), (2, "B")],
        bars=[make_bar(1, 3)] * 2,
        update_pages=polls,
    )
    assert_same_rows(
        loading.incremental_update(spark, data_dir, hold_back=hold_back),
        [make_bar(1, n) for n in days],
    )


def test_unknown_symbols_are_reported_as_errors(spark, awkward_dir, store_dir, caplog):
    loading.append_bars(spark, awkward_dir, store_dir)
    assert collect_rows(Store(spark, store_dir).published("unknown_symbols")) == [
        ("NEWUSDT", 2)
    ]
    assert [
        record.levelno
        for record in caplog.records
        if "unknown symbols" in record.message
    ] == [logging.ERROR]


def test_failed_spot_requests_are_reported(spark, awkward_dir, store_dir):
    loading.backfill_spot(spark, awkward_dir, store_dir)
    failed_page_ids = sorted(
        row[0] for row in make_edge_case_tables()["spot_pages"] if row[5] != 200
    )
    assert (
        collect_column(
            Store(spark, store_dir).published("failed_spot_requests"),
            "page_id",
            "page_id",
        )
        == failed_page_ids
    )


def test_histories_are_written_in_time_order(spark, awkward_dir, store_dir):
    loading.backfill_perp(spark, awkward_dir, store_dir)
    written_rows = read_parquet_rows(store_dir)
    assert written_rows and written_rows == sorted(written_rows)


def test_quarantine_tables_preserve_raw_records(spark, tmp_path, store_dir):
    # The page and the price are deliberately corrupted.
    polls = [(1, "A", 0, minute_timestamp(0), 200, "<html>")] * 2 + [
        (2, "A", 0, minute_timestamp(0), 200, make_page_body([1]))
    ]
    bars = [make_bar(1, 0), make_bar(1, 1, "1,5")]
    data_dir = write_tables(
        tmp_path, bars=bars, update_pages=polls, history_pages=[], spot_pages=[]
    )
    monitoring.payload_audit(spark, data_dir, store_dir)
    monitoring.bar_quality(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    pages = store.published("page_quarantine")
    assert collect_rows(pages.select("page_id", "body", "outcome")) == [
        (1, "<html>", "invalid_json")
    ]
    assert collect_rows(store.published("bar_quarantine")) == [(*bars[1], "unreadable")]


def test_audit_counts_every_violation_type(spark, tmp_path):
    instruments = [(1, "A"), (1, "A"), (None, "B"), (None, None), (2, None)]
    bars = [
        make_bar(1, 0),
        make_bar(1, 0),
        make_bar(None, 0),
        make_bar(None, 0),
        make_bar(7, 0),
        make_bar(7, 1),
        (2, None, *make_bar(2, 0)[2:]),
    ]
    audit = monitoring.audit_tables(
        spark, write_tables(tmp_path, instruments=instruments, bars=bars)
    )
    assert dict(collect_rows(audit.drop("declared"))) == {
        "missing_table": 0,
        "null_id": 2,
        "null_symbol": 2,
        "repeated_id": 1,
        "null_bar_value": 1,
        "unknown_coin": 2,
        "repeated_symbol": 1,
        "repeated_bar": 1,
    }


def test_missing_table_is_reported_by_audit_but_raises_in_production(spark, tmp_path):
    data_dir = write_tables(tmp_path, bars=[make_bar(1, 0)], update_pages=[])
    violations = dict(
        collect_rows(monitoring.audit_tables(spark, data_dir).drop("declared"))
    )
    assert (
        len(violations),
        violations["missing_table"],
        violations["unknown_coin"],
    ) == (8, 1, 1)
    with pytest.raises(MissingTableError, match="instruments"):
        monitoring.audit_tables(spark, data_dir, production=True)
    with pytest.raises(MissingTableError, match="instruments"):
        daily_run.update_and_size(spark, data_dir)


def test_late_arriving_bars_can_change_forecasts_of_other_symbols(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        instruments=[(1, "AHEADUSDT"), (2, "BEHINDUSDT"), (3, "GONEUSDT")],
        bars=history(1, [*range(100), *range(103, 150)])
        + history(2, range(100))
        + history(3, range(90)),
        update_pages=[
            (
                1,
                "BEHINDUSDT",
                0,
                minute_timestamp(0),
                200,
                make_page_body(range(99, 104)),
            )
        ],
    )
    refreshed_df = daily_run.refresh_forecasts(spark, data_dir, store_dir)
    assert_same_rows(
        refreshed_df,
        forecasts.combined_forecast(spark, store_dir).select(*refreshed_df.columns),
    )
    rewritten_counts = (
        spark.read.parquet(f"{store_dir}/blended_forecasts/version=2")
        .groupBy("symbol")
        .count()
    )
    assert_same_rows(rewritten_counts, [("AHEADUSDT", 47), ("BEHINDUSDT", 2)])


@pytest.mark.parametrize("stop_at", [None, "blend_states", "blend_calendar"])
def test_forecasts_resume_from_saved_state(spark, tmp_path, store_dir, stop_at):
    instruments = [(1, "AUSDT"), (2, "GAPUSDT"), (3, "YOUNGUSDT")]
    bars = (
        history(1, range(160))
        + history(2, [*range(138), *range(143, 160)])
        + history(3, range(120, 160))
    )

    def write_polls(first_day: int, last_day: int, **extra_tables: list) -> str:
        batch_bars = [
            row
            for row in bars
            if day_millis(first_day) <= row[1] <= day_millis(last_day)
        ]
        bars_per_coin = (
            [row[1:] for row in batch_bars if row[0] == coin_id]
            for coin_id, _ in instruments
        )
        bodies = (json.dumps(rows + rows[-1:] * 2) for rows in bars_per_coin)
        polls = [
            (first_day + coin_id, symbol, 0, minute_timestamp(first_day), 200, body)
            for (coin_id, symbol), body in zip(instruments, bodies)
        ]
        return write_tables(
            tmp_path / str(first_day), update_pages=polls, **extra_tables
        )

    initial_bars = [row for row in bars if row[1] < day_millis(140)]
    daily_run.refresh_forecasts(
        spark,
        write_polls(140, 149, instruments=instruments, bars=initial_bars),
        store_dir,
    )
    data_dir = write_polls(150, 159)
    if stop_at:
        with stopped_before_commit(store_dir, stop_at):
            daily_run.refresh_forecasts(spark, data_dir, store_dir)
    else:
        # Corrupt the first 140 days so that the refresh fails if it reads them.
        for file in Path(store_dir, "bars", "version=1").glob("*.parquet"):
            file.write_text("unreadable")
    refreshed_df = daily_run.refresh_forecasts(spark, data_dir, store_dir)
    recomputed_df = forecasts.combined_forecast(
        spark, write_tables(tmp_path / "all", instruments=instruments, bars=bars)
    )
    assert_same_rows(refreshed_df, recomputed_df.select(*refreshed_df.columns))


def test_repair_keeps_highest_ranked_valid_bar_per_day(spark, tmp_path, store_dir):
    instruments = [(5, "A"), (2, "A")]
    high_volume_bar = (5, day_millis(0) + 7, "1", "2", "0.5", "1.5", "1e2")
    # The last four bars are deliberately invalid.
    bars = [
        make_bar(2, 0),
        high_volume_bar,
        make_bar(2, 1, "1.25"),
        make_bar(2, 1, "1.3"),
        make_bar(5, 2, "2"),
    ]
    bars += [
        make_bar(2, 3, "n/a"),
        make_bar(2, 4, "9"),
        make_bar(2, 5, "0"),
        make_bar(8, 0),
    ]
    pages = [
        (1, "A", 0, minute_timestamp(0), 200, make_page_body([2, 3])),
        (2, "B", 0, minute_timestamp(0), 200, make_page_body([2, 3])),
    ]
    data_dir = write_tables(
        tmp_path / "first", instruments=instruments, bars=bars, history_pages=pages
    )
    expected = [
        (2, day_millis(0), *high_volume_bar[2:], "stored"),
        (*make_bar(2, 1, "1.3"), "stored"),
        (*make_bar(2, 2), "fetched"),
    ]
    assert_same_rows(loading.repair_bars(spark, data_dir, store_dir), expected)
    assert_same_rows(
        Store(spark, store_dir)
        .published("repair_quarantine")
        .select("coin_id", "reason"),
        [
            (2, "unreadable"),
            (2, "bad_range"),
            (2, "bad_sign"),
            (8, "no_instrument"),
            (None, "no_instrument"),
        ],
    )
    repaired_bars = [row[:-1] for row in expected]
    rerun_dir = write_tables(
        tmp_path / "again",
        instruments=instruments,
        bars=repaired_bars,
        history_pages=pages,
    )
    assert_same_rows(loading.repair_bars(spark, rerun_dir), expected)


def test_forecasts_are_rebuilt_when_bars_are_replaced(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data",
        instruments=[(1, "AUSDT")],
        bars=history(1, range(9)),
        update_pages=[],
    )
    assert daily_run.refresh_forecasts(spark, data_dir, store_dir).count() == 9
    Store(spark, store_dir).bars.replace(make_df(spark, history(1, range(4)), "bars"))
    assert daily_run.refresh_forecasts(spark, data_dir, store_dir).count() == 4
