from __future__ import annotations

import pytest

from driftline.operators import calendar, panel
from driftline.operators.calendar import Calendar
from driftline.operators.forecasts import with_crossover
from driftline.plans import panels
from driftline.session import session_settings
from driftline.sources.store import Store
from tests.market import make_bar, day_millis, history, values
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    read_parquet_rows,
)


def make_close_panel(spark, bars: list, instruments=((1, "A"), (2, "B"))):
    return panel.close_panel(
        make_df(spark, bars, "bars"), make_df(spark, instruments, "instruments")
    )


def test_quote_asset_filter_matches_exact_suffix(spark):
    instruments = make_df(
        spark, enumerate(["AUSDT", "AUSDC", "USDTA", "ausdt", "AUSDT "]), "instruments"
    )
    assert collect_rows(panel.filter_by_quote_asset(instruments)) == [(0, "AUSDT")]


def test_min_history_filter_counts_rows_not_days(spark):
    bars = make_df(
        spark,
        history(1, range(364)) + history(2, range(365)) + history(3, range(200)) * 2,
        "bars",
    )
    instruments = make_df(spark, [(1, "A"), (2, "A"), (3, "C")], "instruments")
    assert_same_rows(
        panel.filter_by_min_history(instruments, bars), [(2, "A"), (3, "C")]
    )


@pytest.mark.parametrize(
    "times",
    [
        [day_millis(0), day_millis(1), day_millis(2), day_millis(3)],
        [day_millis(0), day_millis(1), day_millis(2), day_millis(9)],
        [day_millis(0), day_millis(0) + 1000, day_millis(2), day_millis(3)],
    ],
    ids=["daily", "days missing", "uneven"],
)
@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_align_returns_one_row_per_symbol_and_timestamp(
    spark, monkeypatch, times, broadcast_limit
):
    monkeypatch.setattr(calendar, "MAX_BROADCAST_TIMES", broadcast_limit)
    closes = make_close_panel(
        spark,
        [(1, times[i], *values(i)) for i in (0, 2, 3)]
        + [(2, times[1], *values("n/a"))],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        aligned_df = (
            Calendar(closes)
            .align(closes)
            .selectExpr("symbol", "unix_millis(opentime)", "close", "has_bar")
        )
        expected = [
            ("A", time, None if i == 1 else float(i), i != 1)
            for i, time in enumerate(times)
        ]
        assert_same_rows(
            aligned_df,
            expected + [("B", time, None, i == 1) for i, time in enumerate(times)],
        )


def test_limited_padding_matches_full_alignment(spark):
    first_days = [0, 3, 4, 5, 11, 12, 13, 40]
    bars = [
        row
        for coin_id, first_day in enumerate(first_days)
        for row in history(coin_id, range(first_day, 55 + coin_id))
    ]
    closes = make_close_panel(
        spark, bars, [(coin_id, f"S{coin_id}") for coin_id in range(len(first_days))]
    )
    panel_calendar = Calendar(closes)
    columns = ["close", "forecast", "mean_abs_raw"]
    padded_df = with_crossover(
        panel_calendar.pad(closes, lead_in=12), 4, 12, look_ahead=True
    )
    aligned_df = with_crossover(panel_calendar.align(closes), 4, 12, look_ahead=True)
    assert_same_rows(
        panel_calendar.complete(padded_df, columns, ["mean_abs_raw"]),
        aligned_df.select("symbol", "opentime", *columns),
    )


def test_pivot_creates_one_column_per_selected_symbol(spark):
    pivoted_df = panel.pivot_closes(
        make_close_panel(
            spark, [make_bar(1, 0, 5), make_bar(1, 0, 6), make_bar(2, 1, 7)]
        ),
        ["A", "B"],
    )
    assert collect_rows(pivoted_df.orderBy("opentime").drop("opentime")) == [
        (6, None),
        (None, 7),
    ]


def test_close_matrix_is_written_in_time_order_with_sorted_header(
    spark, awkward_dir, store_dir
):
    panels.pivot_closes(spark, awkward_dir, store_dir)
    matrix = read_parquet_rows(f"{store_dir}/close_matrix")
    assert [time for time, *_ in matrix] == sorted(time for time, *_ in matrix)
    header = collect_column(
        Store(spark, store_dir).published("close_matrix_header"), "symbol", "position"
    )
    assert header == sorted(header)
    assert header[-2:] == ["ｘUSDT", "𝒳USDT"]
    assert {len(closes) for _, closes, _ in matrix} == {len(header)}


@pytest.mark.parametrize(
    ("job", "newest_first"),
    [
        (panels.load_closes, False),
        (panels.bars_by_time, False),
        (panels.load_close_volume, True),
    ],
)
def test_panels_are_sorted_by_time(spark, awkward_dir, job, newest_first):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        times = job(spark, awkward_dir).toArrow()["opentime"].to_pylist()
    assert times == sorted(times, reverse=newest_first)
