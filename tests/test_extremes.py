"""Results are independent of series and group size, and no job fails on extreme values."""

from __future__ import annotations

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from driftline.jobs import discover_jobs
from driftline.operators.quantiles import QUARTILES, with_bucket
from driftline.operators.segments import split
from driftline.operators.series import BY_SYMBOL
from driftline.operators.smoothing import with_emas, with_segmented_emas
from driftline.plans import band_studies, forecasts, panels, spot_studies
from driftline.session import SEGMENT_ROWS_SETTING, session_settings
from tests.market import (
    make_edge_case_tables,
    make_bar,
    history,
    minute_timestamp,
    random_walk,
    values,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    run_concurrently,
    write_tables,
)

LOW_VARIANCE_CLOSES = {
    "compounding": [f"{100 * 1.01**step:.8f}" for step in range(400)],
    "creeping": [f"{60_000 + 0.01 * step:.8f}" for step in range(400)],
}
NANOSECONDS = 1_700_000_000 * 10**9


def make_spot_series(symbol: str, closes: list) -> list[tuple]:
    return [
        (symbol, "1s", 1000 * step, *[str(close)] * 5, minute_timestamp(0))
        for step, close in enumerate(closes)
    ]


def reference_sharpe(pnl: list[float]) -> float:
    return statistics.fmean(pnl) / statistics.stdev(pnl)


def reference_bollinger(closes: list[float]) -> float:
    return max(
        -20,
        min(
            20, 5 * (closes[-1] - statistics.fmean(closes)) / statistics.pstdev(closes)
        ),
    )


def test_series_with_long_flat_runs_has_ten_deciles(spark, tmp_path):
    steps = np.random.default_rng(1).normal(0, 0.01, 200_000) * (
        np.arange(200_000) % 100_000 < 30_000
    )
    data_dir = write_tables(
        tmp_path,
        spot_bars=make_spot_series("A", (100 + steps.cumsum()).round(8).tolist()),
    )
    segmented_rows = collect_rows(spot_studies.spot_decile_returns(spark, data_dir))
    assert len(segmented_rows) == 10 and {row[3] for row in segmented_rows} == {
        19_993,
        19_994,
    }
    with session_settings(spark, {SEGMENT_ROWS_SETTING: "1000000"}):
        assert_same_rows(
            spot_studies.spot_decile_returns(spark, data_dir), segmented_rows
        )


def test_segmented_ema_converges_to_exact_unsegmented_value_on_flat_prices(
    spark, short_segments
):
    closes = random_walk(1, 300) + [101.7] * 4000
    df = make_df(
        spark,
        [("A", *row) for row in enumerate(closes)],
        "symbol string, opentime bigint, close double",
    )
    spans = {"fast": 8, "slow": 64}
    segmented_df = with_segmented_emas(split(df, BY_SYMBOL), spans).rows
    converged_dfs = (
        ema_df.filter("opentime > 3000").select("opentime", *spans)
        for ema_df in (segmented_df, with_emas(df, spans))
    )
    assert_same_rows(*converged_dfs, tolerance=0)


@pytest.mark.parametrize("segment_rows", ["100", "40000"])
def test_bucketing_is_consistent_for_small_and_large_groups(spark, segment_rows):
    groups = {
        "nulls": (
            [None] * 300 + list(range(300)),
            {None: 300, 0: 75, 1: 75, 2: 75, 3: 75},
        ),
        "neighbours": ([1.0] * 150 + [math.nextafter(1, 2)] * 450, {0: 150, 1: 450}),
        "infinite": (list(range(300)) + [math.inf] * 300, {0: 150, 1: 150, 2: 300}),
        "only nulls": ([None] * 600, {None: 600}),
    }
    df = make_df(
        spark,
        [(name, x) for name, (numbers, _) in groups.items() for x in numbers],
        "g string, x double",
    )
    with session_settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        rows = collect_rows(with_bucket(df, "x", ["g"], QUARTILES))
    for name, (_, expected_counts) in groups.items():
        assert (
            Counter(bucket for group, _, bucket in rows if group == name)
            == expected_counts
        )


@pytest.mark.parametrize("segment_rows", ["100", "40000"])
def test_sharpe_is_numerically_stable_for_low_variance_returns(
    spark, tmp_path, segment_rows
):
    data_dir = write_tables(
        tmp_path,
        spot_bars=[
            row
            for name in LOW_VARIANCE_CLOSES
            for row in make_spot_series(name, LOW_VARIANCE_CLOSES[name])
        ],
    )
    expected = [
        (
            name,
            reference_sharpe(
                [
                    2 * (float(next_close) / float(close) - 1)
                    for close, next_close in zip(closes[59:], closes[60:])
                ]
            ),
        )
        for name, closes in LOW_VARIANCE_CLOSES.items()
    ]
    with session_settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        summary = spot_studies.spot_breakout_summary(spark, data_dir)
    assert_same_rows(summary.select("symbol", "sharpe_per_bar"), expected, 1e-6)


def test_walk_forward_selects_best_lookback_on_low_variance_series(spark, tmp_path):
    bars = [
        make_bar(1, day, close)
        for day, close in enumerate(LOW_VARIANCE_CLOSES["compounding"])
    ]
    data_dir = write_tables(tmp_path, instruments=[(1, "AUSDT")], bars=bars)
    sweep = collect_rows(band_studies.lookback_sweep(spark, data_dir))
    expected = []
    for quarter in {
        time.date().replace(month=(time.month - 1) // 3 * 3 + 1, day=1)
        for _, _, time, *_ in sweep
    }:
        pnl_by_lookback = {
            lookback: [
                row[3] / 10 * row[4]
                for row in sweep
                if row[1] == lookback and row[2].date() < quarter
            ]
            for lookback in band_studies.LOOKBACKS
        }
        if scores := [
            (19 * reference_sharpe(pnl), lookback)
            for lookback, pnl in pnl_by_lookback.items()
            if len(pnl) >= 60
        ]:
            expected.append((quarter, *max(scores)))
    actual = band_studies.walk_forward_lookback(spark, data_dir)
    assert_same_rows(
        actual.select("quarter_start", "train_sharpe", "lookback"), expected, 1e-6
    )


@pytest.mark.parametrize(("unit", "outlier"), [(1.0, 1e160), (1e-200, 1e-190)])
def test_bollinger_forecast_avoids_overflow_and_underflow(
    spark, tmp_path, unit, outlier
):
    closes = [unit * close for close in random_walk(1, 90)]
    closes[40] = outlier
    bars = [make_bar(1, day, repr(close)) for day, close in enumerate(closes)]
    actual = forecasts.bollinger_momentum(
        spark, write_tables(tmp_path, instruments=[(1, "AUSDT")], bars=bars)
    )
    assert collect_column(actual, "forecast")[29:] == pytest.approx(
        [reference_bollinger(closes[n : n + 30]) for n in range(61)]
    )


def test_panel_excludes_out_of_range_timestamps(spark, tmp_path):
    bars = [make_bar(1, 0), (1, NANOSECONDS, *values()), (1, -(2**63), *values())]
    data_dir = write_tables(tmp_path, instruments=[(1, "AUSDT")], bars=bars)
    assert panels.load_closes(spark, data_dir).count() == 1
    assert panels.bar_times(spark, data_dir).filter("opened_at IS NULL").count() == 2


def test_no_job_fails_or_returns_nan_on_extreme_values(spark, tmp_path):
    bars = (
        history(1, range(500))
        + history(2, range(500))
        + [make_bar(1, 400, "1e160"), (2, NANOSECONDS, *values())]
    )
    spot_bars = [
        *make_spot_series("AUSDT", [*random_walk(1, 99), 1e160, *random_walk(2, 99)])
    ]
    spot_bars.append(("AUSDT", "1s", NANOSECONDS, *values(), minute_timestamp(0)))
    tables = {
        **make_edge_case_tables(),
        "instruments": [(1, "AUSDT"), (2, "BUSDT")],
        "bars": bars,
        "spot_bars": spot_bars,
    }
    data_dir = write_tables(tmp_path, **tables)
    jobs = discover_jobs()

    def find_nan_columns(name: str) -> list[str]:
        result = jobs[name](spark, data_dir).toArrow()
        double_columns = (
            field.name for field in result.schema if field.type == "double"
        )
        return [
            column
            for column in double_columns
            if any(result[column].is_nan().to_pylist())
        ]

    failures = {
        name: future.exception() or future.result()
        for name, future in run_concurrently(find_nan_columns, jobs).items()
    }
    assert {name: failure for name, failure in failures.items() if failure} == {}
