"""Test sketches, fitted models and cost estimates against exact counts and reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from driftline.definitions import get_job_sql
from driftline.operators import costs, fitting, spot
from driftline.operators.forecasts import ALL_SIGNALS
from driftline.operators.indicators import with_returns
from driftline.operators.quantiles import approximate_percentiles
from driftline.plans import blend_studies, spot_studies
from driftline.plans.forecasts import combined_forecast
from driftline.plans.indicators import daily_returns
from tests.market import make_edge_case_tables, history
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    run_sql,
    write_tables,
)


def run_reference_as_dicts(job, data_dir: str) -> list[dict]:
    return run_sql(get_job_sql(job), data_dir).to_pylist()


def assert_near_percentile(
    values: list[float], percentile: int, estimate: float
) -> None:
    sorted_values = sorted(values)
    quantile = percentile / 100
    assert (
        bisect_left(sorted_values, estimate - 1e-9)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate + 1e-9)
        >= (quantile - 0.001) * len(values) - 1
    )


def test_approx_forecast_edges_are_close_to_exact_deciles(spark, awkward_dir):
    forecast_rows = run_reference_as_dicts(combined_forecast, awkward_dir)
    bin_edges = collect_rows(blend_studies.approx_forecast_edges(spark, awkward_dir))
    assert len(bin_edges) == 4 * 9
    for signal, percentile, count, bin_edge in bin_edges:
        values = [
            row[ALL_SIGNALS[signal]]
            for row in forecast_rows
            if row[ALL_SIGNALS[signal]] is not None
        ]
        assert count == len(values)
        assert_near_percentile(values, percentile, bin_edge)


def test_approx_spot_qq_is_close_to_exact_percentiles(
    spark, awkward_dir, short_segments
):
    next_returns = {
        tuple(bar.values())[:3]: bar["next_ret"]
        for bar in run_reference_as_dicts(spot_studies.spot_returns, awkward_dir)
    }
    pairs = defaultdict(list)
    for bar in run_reference_as_dicts(spot_studies.spot_band_forecasts, awkward_dir):
        key = tuple(bar.values())[:3]
        if None not in (pair := (bar["breakout_forecast"], next_returns[key])):
            pairs[key[:2]].append(pair)
    qq_points = collect_rows(spot_studies.approx_spot_qq(spark, awkward_dir))
    assert len(qq_points) == 99 * len(pairs)
    for symbol, interval, percentile, count, *estimates in qq_points:
        assert count == len(pairs[symbol, interval])
        for values, estimate in zip(zip(*pairs[symbol, interval]), estimates):
            assert_near_percentile(values, percentile, estimate)


def test_percentile_sketches_are_accurate_after_compression(spark):
    ranks_df = spark.range(200_000).selectExpr(
        "'all' AS g", "double(id * 7919 % 200000) AS x"
    )
    for _, percentile, count, estimate in collect_rows(
        approximate_percentiles(ranks_df, ["g"], range(1, 100), "n", at="x")
    ):
        assert estimate / count == pytest.approx(percentile / 100, abs=0.0005)


def test_approx_spot_coverage_is_close_to_exact_counts(spark, awkward_dir):
    monthly_bars = defaultdict(list)
    for symbol, interval, open_time, *_ in make_edge_case_tables()["spot_bars"]:
        monthly_bars[
            interval,
            (date(1970, 1, 1) + timedelta(milliseconds=open_time)).replace(day=1),
        ].append((symbol, open_time))
    coverage = {
        row[:2]: row[2:]
        for row in collect_rows(spot_studies.approx_spot_coverage(spark, awkward_dir))
    }
    assert coverage.keys() == monthly_bars.keys()
    for key, bars in monthly_bars.items():
        assert coverage[key][0] == len(bars)
        assert coverage[key][1:] == pytest.approx(
            (len(dict(bars)), len(set(bars))), rel=0.05, abs=2
        )


def test_coverage_sketches_are_accurate_at_high_cardinality(spark):
    columns = (
        "string(id % 50000) AS symbol",
        "'1s' AS bar_interval",
        "id % 200000 AS opentime",
    )
    bars_df = spark.range(400_000).selectExpr(*columns)
    assert collect_rows(spot.approximate_coverage(bars_df))[0][2:] == pytest.approx(
        (400_000, 50_000, 200_000), rel=0.03
    )


def test_learned_weights_match_least_squares(spark, awkward_dir):
    next_returns = {
        (row["symbol"], row["opentime"]): row["next_ret"]
        for row in run_reference_as_dicts(daily_returns, awkward_dir)
    }
    examples_by_quarter = defaultdict(list)
    for symbol, open_time, *signals, _, _ in map(
        dict.values, run_reference_as_dicts(combined_forecast, awkward_dir)
    ):
        if None not in (example := (1, *signals, next_returns[symbol, open_time])):
            examples_by_quarter[
                date(open_time.year, (open_time.month - 1) // 3 * 3 + 1, 1)
            ].append(example)
    expected = []
    for quarter, examples in examples_by_quarter.items():
        train = np.array(
            [
                row
                for train_quarter in examples_by_quarter
                if train_quarter < quarter
                for row in examples_by_quarter[train_quarter]
            ]
        )
        test = np.array(examples)
        if len(train) >= 100:
            weights = np.linalg.lstsq(train[:, :4], train[:, 4])[0]
            test_r = np.corrcoef(test[:, :4] @ weights, test[:, 4])[0, 1]
            expected.append((quarter, len(train), len(test), *weights, test_r))
    assert len(expected) >= 3
    assert_same_rows(blend_studies.learned_signal_weights(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("second_feature", "expected"),
    [
        (lambda feature_a, noise: noise, (1.0, 2.0, -3.0, 1.0)),
        (lambda feature_a, noise: 0.1, (None,) * 4),
        (lambda feature_a, noise: 0.3 * feature_a + 7, (None,) * 4),
    ],
    ids=["independent", "constant", "collinear"],
)
def test_weights_are_fitted_only_for_full_rank_features(
    spark, second_feature, expected
):
    rng, rows = random.Random(2), []
    for hour in range(0, 24 * 120, 12):
        feature_a = rng.uniform(-20, 20)
        feature_b = second_feature(feature_a, rng.uniform(-20, 20))
        open_time = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
        rows.append(
            (open_time, feature_a, feature_b, 1 + 2 * feature_a - 3 * feature_b)
        )
    examples_df = make_df(
        spark, rows, "opentime timestamp, a double, b double, next_ret double"
    )
    weights_df = fitting.fit_walk_forward_weights(examples_df, {"w_a": "a", "w_b": "b"})
    assert_same_rows(weights_df, [(date(2024, 4, 1), 182, 58, *expected)])


def test_fitted_scalar_gives_mean_absolute_forecast_of_ten_after_capping(spark):
    rng = random.Random(4)
    raw_forecasts = {
        "heavy tails": [rng.gauss(0, 1) ** 5 for _ in range(200)],
        "half zero": [0, 0, 1, 2],
        "mild": [1, -2],
    }
    rows = [(name, raw) for name, values in raw_forecasts.items() for raw in values]
    forecasts_df = make_df(spark, rows, "symbol string, raw double")
    fitted_scalars = {
        name: scalars
        for name, _, *scalars in collect_rows(fitting.fit_forecast_scalar(forecasts_df))
    }
    capped = [
        min(20, abs(raw) * fitted_scalars["heavy tails"][1])
        for raw in raw_forecasts["heavy tails"]
    ]
    assert statistics.fmean(capped) == pytest.approx(10)
    assert fitted_scalars["half zero"][1] is None
    assert fitted_scalars["mild"] == pytest.approx([10 / 1.5] * 2)


def reference_costs(
    bars: list[tuple], forecasts: list, model: costs.CostModel
) -> tuple:
    """Compute the cost summary for one signal over a single series of valid bars with no gaps."""
    highs, lows, closes, volumes = (
        [float(bar[field_index]) for bar in bars] for field_index in range(3, 7)
    )
    log_mids = [math.log(high * low) / 2 for high, low in zip(highs, lows)]
    returns = [
        next_close / close - 1 for close, next_close in zip(closes, closes[1:])
    ] + [0]
    spread_terms = [
        (math.log(close) - mid) * (math.log(close) - next_mid)
        for close, mid, next_mid in zip(closes, log_mids, log_mids[1:])
    ]
    daily_metrics, position = [], 0
    for day, forecast in enumerate(forecasts):
        turnover, position = abs((forecast or 0) / 10 - position), (forecast or 0) / 10
        if forecast is not None:
            avg_traded_value = statistics.fmean(np.multiply(closes, volumes)[: day + 1])
            impact = statistics.stdev(returns[:day]) * math.sqrt(
                turnover * model.capital / avg_traded_value
            )
            cost_components = [
                turnover * rate
                for rate in (
                    model.fee,
                    math.sqrt(max(statistics.fmean(spread_terms[:day]), 0)),
                    impact,
                )
            ]
            daily_metrics.append(
                (
                    turnover,
                    position * returns[day],
                    *cost_components,
                    position * returns[day] - sum(cost_components),
                )
            )
    turnovers, *pnl_columns = zip(*daily_metrics)
    sharpe_ratios = (
        19 * statistics.fmean(pnl) / statistics.stdev(pnl)
        for pnl in (pnl_columns[0], pnl_columns[-1])
    )
    return (
        len(daily_metrics),
        statistics.fmean(turnovers),
        0,
        *map(sum, pnl_columns),
        *sharpe_ratios,
    )


def test_trading_costs_match_reference_implementation(spark, tmp_path):
    bars = history(1, range(150))
    tables = make_edge_case_tables() | {
        "instruments": [(1, "AUSDT")],
        "bars": bars + bars[:40] + history(None, range(9)),
    }
    data_dir = write_tables(tmp_path, **tables)
    forecast_rows = sorted(
        run_reference_as_dicts(combined_forecast, data_dir),
        key=lambda row: row["opentime"],
    )
    expected = [
        (
            "AUSDT",
            signal,
            *reference_costs(
                bars,
                [row[column] for row in forecast_rows],
                costs.CostModel(capital=5000),
            ),
        )
        for signal, column in ALL_SIGNALS.items()
    ]
    assert_same_rows(
        blend_studies.trading_cost_estimate(spark, data_dir, capital=5000), expected
    )


def test_costs_are_finite_and_non_negative_on_invalid_bars(spark, awkward_dir):
    for row in blend_studies.trading_cost_estimate(spark, awkward_dir).collect():
        cost_components = [row.fee_cost, row.spread_cost, row.impact_cost]
        assert all(0 <= cost < math.inf for cost in cost_components)
        assert row.net_return == pytest.approx(row.gross_return - sum(cost_components))


def test_spread_estimator_recovers_known_half_spread(spark):
    rng = np.random.default_rng(6)
    efficient_log_prices = np.cumsum(rng.normal(0, 0.001, 3000 * 400)).reshape(
        3000, 400
    )
    trade_prices = np.exp(
        efficient_log_prices + 0.01 * rng.choice([-1, 1], efficient_log_prices.shape)
    )
    rows = [
        ("A", open_time, prices.max(), prices.min(), prices[-1], 1.0)
        for open_time, prices in enumerate(trade_prices)
    ]
    bars_df = make_df(
        spark,
        rows,
        "symbol string, opentime int, high double, low double, close double, volume double",
    )
    estimates = collect_column(
        costs.with_market_conditions(with_returns(bars_df)), "half_spread"
    )
    assert estimates[-1] == pytest.approx(0.01, rel=0.1)
