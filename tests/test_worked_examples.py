"""Small test cases covering ties, nulls and duplicates, with hand-calculated expected results."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest

from driftline.operators import evaluation, fitting, liquidity, portfolio
from driftline.plans import (
    band_studies,
    liquidity_studies,
    loading,
    monitoring,
    responses,
    spot_studies,
)
from tests.market import (
    make_bar,
    day_millis,
    make_listing_body,
    minute_timestamp,
    make_page_body,
    values,
)
from tests.support import assert_same_rows, make_df, write_tables


def january_date(day: int) -> datetime:
    return datetime(2023, 1, day)


def fetch_timestamp(minute: int) -> datetime:
    return minute_timestamp(minute).replace(tzinfo=None)


def make_tables_from_closes(closes: list) -> dict[str, list]:
    return {
        "instruments": [(1, "AUSDT")],
        "bars": [make_bar(1, day, close) for day, close in enumerate(closes)] * 2,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tmp_path, **tables), *args
    )


def test_duplicate_bars_compares_exact_strings_and_timestamps(run):
    bars = [
        make_bar(1, 0, "1.5"),
        make_bar(1, 0, "1.5"),
        make_bar(1, 0, "1.50"),
        (1, day_millis(0) + 1, *values()),
    ]
    bars += [make_bar(9, 1), make_bar(9, 1), make_bar(None, 0), make_bar(None, 0)]
    assert_same_rows(
        run(monitoring.duplicate_bars, bars=bars),
        [(1, day_millis(0), 3, 2), (9, day_millis(1), 2, 1)],
    )


def test_gaps_are_detected_per_instrument_id_not_symbol(run):
    bars = [
        make_bar(1, 0),
        make_bar(1, 0),
        (1, day_millis(3) + 5, *values("")),
        make_bar(1, 4),
        make_bar(1, 6),
        make_bar(2, 1),
        make_bar(9, 0),
        make_bar(9, 5),
    ]
    assert_same_rows(
        run(monitoring.bar_gaps, instruments=[(1, "A"), (2, "A")], bars=bars),
        [
            (1, "A", date(2023, 1, 2), date(2023, 1, 3), 2),
            (1, "A", date(2023, 1, 6), date(2023, 1, 6), 1),
        ],
    )


def test_revised_bars_reports_each_mismatched_value_once(run):
    bars = [
        make_bar(1, 0, "1.50"),
        make_bar(1, 0, "1.50"),
        make_bar(1, 0, "1.5"),
        make_bar(2, 1, "2"),
        make_bar(2, 2, "7"),
        make_bar(1, 9),
    ]
    pages = [(1, "A", 0, minute_timestamp(0), 200, make_page_body([0, 1, 2], "1.5"))]
    assert_same_rows(
        run(
            monitoring.revised_bars,
            instruments=[(1, "A"), (2, "A")],
            bars=bars,
            history_pages=pages,
        ),
        [
            (1, day_millis(0), "closeprice", "1.50", "1.5"),
            (2, day_millis(1), "closeprice", "2", "1.5"),
        ],
    )


def test_staleness_reference_date_ignores_unknown_ids(run):
    snapshots = [
        (2, minute_timestamp(0), 200, make_listing_body("A", status="HALT")),
        (1, minute_timestamp(0), 200, make_listing_body("A")),
    ]
    bars = [
        make_bar(1, 5),
        make_bar(2, 3),
        make_bar(2, 3),
        make_bar(9, 20),
        make_bar(None, 20),
    ]
    instruments = [(1, "A"), (2, "A"), (3, "B")]
    stale_df = run(
        monitoring.stale_instruments,
        instruments=instruments,
        bars=bars,
        futures_info=snapshots,
    )
    assert_same_rows(
        stale_df, [(2, "A", date(2023, 1, 4), 2, "HALT"), (3, "B", None, None, None)]
    )


def test_listing_changes_are_ordered_by_fetch_time_then_id(run):
    entries = [
        {"symbol": "A", "status": status, "contractType": "PERPETUAL"}
        for status in ("HALT", "TRADING", None)
    ]
    snapshots = [
        (5, minute_timestamp(0), 200, make_listing_body("A")),
        (1, minute_timestamp(1), 200, json.dumps({"symbols": entries})),
        (2, minute_timestamp(2), 200, make_listing_body()),
        (4, minute_timestamp(3), 200, make_listing_body("A")),
        (3, minute_timestamp(3), 200, make_listing_body("A", status="trading")),
    ]
    assert_same_rows(
        run(monitoring.listing_changes, futures_info=snapshots),
        [
            ("A", 5, fetch_timestamp(0), None, "TRADING"),
            ("A", 3, fetch_timestamp(3), "TRADING", "trading"),
            ("A", 4, fetch_timestamp(3), "trading", "TRADING"),
        ],
    )


def test_active_spot_pairs_preserve_duplicates_and_list_positions(run):
    pair = {"symbol": "AB", "status": "TRADING", "baseAsset": "A", "quoteAsset": "B"}
    entries = [
        pair,
        7,
        {**pair, "status": "trading"},
        pair,
        {"symbol": "", "status": "TRADING", "baseAsset": 1},
    ]
    snapshots = [
        (1, minute_timestamp(0), 500, json.dumps({"symbols": entries})),
        (2, minute_timestamp(0), 200, None),
    ]
    expected = [(1, 0, "AB", "A", "B"), (1, 3, "AB", "A", "B"), (1, 4, "", None, None)]
    assert_same_rows(run(responses.active_spot_pairs, spot_info=snapshots), expected)


def test_merge_keeps_latest_fetch_and_prefers_incoming_bar_on_tie(run):
    spot_bars = [
        ("A", "1d", day_millis(day), *values("old"), minute_timestamp(day))
        for day in (0, 1, 2, 2)
    ]
    spot_bars.append(("B", "1d", day_millis(0), *[None] * 5, minute_timestamp(0)))
    pages = [
        (
            page_id,
            symbol,
            "1d",
            0,
            minute_timestamp(1),
            200,
            make_page_body(range(5), "new"),
        )
        for page_id, symbol in enumerate("AB")
    ]
    snapshots = [(1, minute_timestamp(0), 200, make_listing_body("A"))]
    merged_df = run(
        loading.merge_spot_history,
        spot_bars=spot_bars,
        spot_pages=pages,
        spot_info=snapshots,
    )
    assert_same_rows(
        merged_df.select("symbol", "opentime", "closeprice"),
        [
            ("A", day_millis(0), "new"),
            ("A", day_millis(1), "new"),
            ("A", day_millis(2), "old"),
            ("A", day_millis(3), "new"),
            ("B", day_millis(0), None),
        ],
    )


def test_spot_bars_are_deduplicated_before_applying_limit(run):
    versions = [
        (1, "a", 0),
        (2, "b", 0),
        (3, "c", 0),
        (3, "c", 0),
        (3, "n/a", 1),
        (4, "late", 0),
    ]
    spot_bars = [
        (symbol, "1s", time, *values(close), minute_timestamp(minute))
        for symbol in "AB"
        for time, close, minute in versions
    ]
    latest_df = run(spot_studies.spot_last_n_bars, 2, 3, "A", spot_bars=spot_bars)
    expected = [("A", 3, 1, "n/a"), ("A", 2, 2, "b")]
    assert_same_rows(
        latest_df.select("symbol", "opentime", "recency", "closeprice"), expected
    )


def test_qq_pairs_sort_each_column_independently(run):
    pairs_df = run(
        band_studies.qq_pairs, **make_tables_from_closes([1] * 59 + [2, 1, 1, 4, 2])
    )
    assert_same_rows(
        pairs_df.drop("symbol"),
        [(1, -1.0, -0.5), (2, -1.0, -0.5), (3, 1.0, 0.0), (4, 1.0, 3.0)],
    )


def test_breakout_returns_skip_flat_and_missing_days(run):
    assert_same_rows(
        run(
            band_studies.breakout_returns,
            2,
            **make_tables_from_closes([1, 2, 2, 4, "n/a", 3, 6, 3, 9]),
        ).drop("symbol"),
        [
            (january_date(2), 1.0, 1.0, 0.1, 0.1),
            (january_date(4), 1.0, 0.5, 0.05, 0.15),
            (january_date(7), 1.0, -0.5, -0.05, 0.1),
            (january_date(8), -1.0, None, None, None),
        ],
    )


def test_universe_counts_duplicates_and_assigns_equal_means_to_same_tier(run):
    instruments = [(1, "AUSDT"), (2, "BUSDT"), (3, "CUSDT"), (4, "DUSDT")]
    bars = [
        make_bar(1, 0, 1),
        make_bar(1, 0, 1),
        make_bar(1, 1, 7),
        make_bar(2, 0, "n/a"),
        make_bar(2, 1, 2),
        make_bar(3, 0, 1),
        make_bar(3, 1, 3),
    ]
    assert_same_rows(
        run(
            liquidity_studies.point_in_time_universe,
            2,
            instruments=instruments,
            bars=bars + [make_bar(4, 0, "")] * 2,
        ),
        [
            ("AUSDT", january_date(1), 2, 10.0, "Q1"),
            ("AUSDT", january_date(2), 3, 30.0, "Q4"),
            ("BUSDT", january_date(2), 2, 20.0, "Q1"),
            ("CUSDT", january_date(2), 2, 20.0, "Q1"),
        ],
    )


def test_choose_lookbacks_prefers_smaller_on_tie_and_excludes_constant_pnl(spark):
    pnl_by_lookback = {
        20: [1, 2, 3, None],
        30: [2, 4, 6, 5],
        40: [9, 9, 9, 9],
        50: [None, 8, 9, 1],
    }
    months = [datetime(2023, month, 1, tzinfo=UTC) for month in (1, 2, 3, 4)]
    rows = [
        ("A", lookback, *result)
        for lookback, pnl in pnl_by_lookback.items()
        for result in zip(months, pnl)
    ]
    sweep_df = make_df(
        spark, rows, "symbol string, lookback int, opentime timestamp, pnl double"
    )
    assert_same_rows(
        fitting.choose_lookbacks(sweep_df, min_days=3),
        [("A", date(2023, 4, 1), 20, 38.0, 0, None)],
    )


def test_linear_regression_requires_three_points_and_non_constant_forecast(spark):
    points = {
        "rising": [(0, 0), (0, 2), (2, 4), (2, 6), (None, 9), (9, None)],
        "level": [(0, 3), (1, 3), (2, 3)],
        "stuck": [(1, 0), (1, 1), (1, 2)],
        "few": [(0, 0), (1, 1)],
    }
    rows = [(name, *point) for name in points for point in points[name]]
    regressions_df = fitting.fit_linear_regressions(
        make_df(spark, rows, "name string, forecast double, next_ret double"), ["name"]
    )
    assert_same_rows(
        regressions_df, [("rising", 4, 1.0, 2.0, 0.8), ("level", 3, 3.0, 0.0, None)]
    )


def test_backtest_summary_skips_null_pnl_and_measures_drawdown_from_zero(spark):
    rows = [
        ("A", 0, 10, -3),
        ("A", 1, None, 5),
        ("A", 2, -10, -1),
        ("A", 3, -10, 1),
        ("A", 4, 20, None),
    ]
    rows.append(("B", 0, 5, 2))
    daily_df = make_df(
        spark, rows, "symbol string, opentime int, forecast double, next_ret double"
    )
    expected = [("A", 3, -3.0, -9.5, 3.0, 1.0), ("B", 1, 1.0, None, 0.0, None)]
    assert_same_rows(
        evaluation.summarize_backtest(evaluation.with_pnl(daily_df)), expected
    )


def test_symbols_without_sharpe_count_in_tier_but_not_in_median(spark):
    tiers_df = make_df(
        spark, zip("ABCDEF", ["Q1"] * 5 + ["Q4"]), "symbol string, quartile string"
    )
    sharpe_df = make_df(
        spark, zip("ABCDE", [1, 1, 2, 8, None]), "symbol string, sharpe double"
    )
    assert_same_rows(
        liquidity.sharpe_by_tier(tiers_df, sharpe_df),
        [("Q1", 5, 4, 3.0, 1.5), ("Q4", 1, 0, None, None)],
    )


def test_portfolio_allocates_capital_closes_positions_and_deducts_costs(spark):
    rows = [
        ("A", 0, None, 10),
        ("A", 1, 100, 10),
        ("A", 2, 80, 20),
        ("A", 3, None, 5),
        ("A", 4, None, 5),
    ]
    rows += [("B", 2, -40, 2), ("B", 3, None, 2), ("B", 4, None, 2)]
    daily_df = make_df(
        spark, rows, "symbol string, opentime int, sole_exposure double, price double"
    )
    daily_df = daily_df.selectExpr(
        "*", "sole_exposure IS NOT NULL AS member", "0D AS liquidity"
    )
    orders_df = portfolio.with_order_costs(
        portfolio.generate_orders(daily_df), portfolio.CostRates(0.02, 0.03, 0.05)
    )
    assert_same_rows(
        portfolio.compute_daily_results(
            orders_df, daily_df.select("opentime").distinct(), 1000.0
        ),
        [
            (1, 1, 100.0, 100.0, 10.0, 0.0, -10.0, 990.0, 10.0),
            (2, 2, 60.0, 180.0, 18.0, 100.0, 82.0, 1072.0, 0.0),
            (3, 0, 0.0, 30.0, 3.0, -30.0, -33.0, 1039.0, 33.0),
            (4, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 1039.0, 33.0),
        ],
    )
