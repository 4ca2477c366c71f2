"""Test indicators and forecasts against worked examples and pure-Python reference implementations."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from driftline.operators import evaluation, forecasts, sizing
from driftline.operators.indicators import (
    with_bollinger_bands,
    with_donchian_channel,
    with_returns,
)
from driftline.operators.rolling import RollingStat, with_rolling
from driftline.operators.smoothing import with_emas
from driftline.operators.strategies import with_crossover_strategy
from driftline.session import session_settings
from tests.market import random_walk
from tests.support import assert_same_rows, collect_column, make_df, collect_rows

EXAMPLE_CLOSES = [10, 12, 14, 13, 17, 16, 12, 11]


def make_panel(spark, **closes):
    rows = [
        (symbol, time, close)
        for symbol, series in closes.items()
        for time, close in enumerate(series)
    ]
    return make_df(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "symbol string, opentime bigint, close double",
    )


def with_gaps(closes: list, seed: int, null_fraction: float) -> list:
    rng = random.Random(seed)
    return [None if rng.random() < null_fraction else close for close in closes]


def reference_ema(closes: list, span: int) -> list:
    alpha = 2 / (span + 1)
    ema = None
    last_updated_row = 0
    emas = []
    for row_number, close in enumerate(closes, 1):
        if row_number == span and (
            seed_values := [value for value in closes[:span] if value is not None]
        ):
            ema = statistics.mean(seed_values)
            last_updated_row = row_number
        elif row_number > span and close is not None:
            effective_alpha = alpha / (
                (1 - alpha) ** (row_number - last_updated_row) + alpha
            )
            ema = close if ema is None else ema + effective_alpha * (close - ema)
            last_updated_row = row_number
        emas.append(ema)
    return emas


def approx_list(*expected):
    return pytest.approx(list(expected), abs=1e-6)


def test_returns_are_zero_for_missing_closes(spark):
    returns = with_returns(make_panel(spark, A=[None, 100, 110, None, 121, None]))
    assert collect_column(returns, "ret") == approx_list(None, None, 0.1, 0, 0.1, 0)
    assert collect_column(returns, "next_ret") == approx_list(
        None, 0.1, 0, 0.1, 0, None
    )


def test_band_forecasts_match_worked_example(spark):
    panel = make_panel(spark, A=EXAMPLE_CLOSES)
    assert collect_column(forecasts.with_breakout(panel, 3), "forecast") == approx_list(
        None, None, 20, 0, 20, 10, -20, -20
    )
    bollinger = collect_column(forecasts.with_bollinger(panel, 3), "forecast")
    assert bollinger == approx_list(
        None, None, 6.123724, 0, 6.864065, 1.961161, -6.943651, -4.629100
    )


def test_crossovers_match_worked_example(spark):
    panel = make_panel(spark, A=EXAMPLE_CLOSES)
    causal_forecasts = collect_column(
        forecasts.with_crossover(panel, 2, 3, look_ahead=False), "forecast"
    )
    assert causal_forecasts == approx_list(
        None, None, 10, 6.666667, 11.379310, 7.014218, -5.888502, -8.897022
    )
    strategy_df = with_crossover_strategy(panel, 2, 3)
    look_ahead_forecasts = collect_column(strategy_df, "forecast")
    assert look_ahead_forecasts == approx_list(
        None, None, 15.384311, 7.692156, 14.102285, 7.905826, -6.018399, -8.897022
    )
    assert_same_rows(
        evaluation.summarize_performance(strategy_df, ["symbol"]),
        [("A", 5, -0.103653, -2.329018)],
        1e-6,
    )


def test_position_size_matches_worked_example(spark):
    positions = sizing.with_vol_target_position(
        with_returns(make_panel(spark, A=EXAMPLE_CLOSES))
    )
    assert_same_rows(
        positions.filter("opentime = 0").select("annual_risk", "coins"),
        [(3.773837, 529.964599)],
        1e-6,
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_emas_match_reference_for_any_arrow_batch_size(spark, batch_rows):
    series = {
        "dense": random_walk(1, 300),
        "sparse": with_gaps(random_walk(2, 300), 2, 0.6),
        "late": [None] * 70 + random_walk(3, 30) + [None] * 5,
        "short": random_walk(4, 7),
        "empty": [None] * 80,
    }
    spans = {f"ema_{span}": span for span in (1, 2, 3, 8, 64)}
    expected = [
        (symbol, time, *emas)
        for symbol, closes in series.items()
        for time, emas in enumerate(
            zip(*(reference_ema(closes, span) for span in spans.values()))
        )
    ]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        assert_same_rows(
            with_emas(make_panel(spark, **series), spans).drop("close"), expected, 1e-12
        )


@pytest.mark.parametrize("lengths", [(1, 2, 10), (11, 37, 60), (150,)])
def test_rolling_statistics_match_full_window_reference(spark, lengths):
    closes = [1e6 + close for close in random_walk(5, 200)] + with_gaps(
        random_walk(6, 200), 6, 0.02
    )
    stat_funcs = {"min": min, "max": max, "mean": statistics.fmean}
    stat_funcs |= {"variance": statistics.pvariance, "deviation": statistics.pstdev}
    outputs = {
        f"{stat}_{length}": RollingStat(stat, "close", length)
        for stat in stat_funcs
        for length in lengths
    }

    def compute_window_stat(spec: RollingStat, end: int):
        window = closes[max(end - spec.length, 0) : end]
        return (
            stat_funcs[spec.statistic](window)
            if len(window) == spec.length and None not in window
            else None
        )

    times = range(len(closes))
    expected = [
        (time, *(compute_window_stat(spec, time + 1) for spec in outputs.values()))
        for time in times
    ]
    assert_same_rows(
        with_rolling(make_panel(spark, A=closes), outputs).select("opentime", *outputs),
        expected,
    )


def test_ema_seed_and_bollinger_ddof_are_configurable(spark):
    panel = make_panel(spark, A=EXAMPLE_CLOSES[:3])
    assert collect_column(
        with_emas(panel, {"ema": 3}, seed_with_mean=False), "ema"
    ) == approx_list(10, 11, 12.5)
    assert collect_column(
        with_bollinger_bands(panel, 3, ddof=1), "band_high"
    ) == approx_list(None, None, 16)


def test_donchian_channel_supports_separate_low_and_high_lookbacks(spark):
    rows = [("A", 0, 5, 1), ("A", 1, 4, 2), ("A", 2, 3, 3)]
    bars = make_df(spark, rows, "symbol string, opentime int, high double, low double")
    assert collect_column(
        with_donchian_channel(bars, low_lookback=2, high_lookback=3), "channel_mid"
    ) == [None, None, 3.5]


def test_constant_prices_give_no_signal(spark):
    panel = make_panel(spark, A=[None] * 3 + [0.1] * 200)
    assert set(collect_column(forecasts.with_blend(panel), "forecast")) == {None}
    assert set(collect_rows(with_crossover_strategy(panel).select("raw", "coins"))) == {
        (None, None),
        (0.0, None),
    }
    assert collect_column(forecasts.with_bollinger(panel), "band_low")[-1] == 0.1


def test_signals_are_bounded_causal_and_scale_invariant(spark):
    closes = with_gaps(random_walk(7, 400), 7, 0.005)
    panel = make_panel(
        spark,
        whole=closes,
        cut_short=closes[:250],
        rescaled=[close and close * 1e-7 for close in closes],
    )
    rows = collect_rows(
        forecasts.with_blend(panel).select(
            "symbol", "opentime", *forecasts.ALL_SIGNALS.values()
        )
    )
    full, truncated, rescaled = (
        [row[1:] for row in rows if row[0] == name]
        for name in ("whole", "cut_short", "rescaled")
    )
    assert_same_rows(truncated, [row for row in full if row[0] < 250])
    assert_same_rows(rescaled, full)
    assert (
        max(abs(value) for row in full for value in row[1:] if value is not None) == 20
    )


def test_window_lengths_must_be_positive(spark):
    panel = make_panel(spark, A=EXAMPLE_CLOSES)
    with pytest.raises(ValueError, match="at least one row"):
        with_emas(panel, {"ema": 0})
    with pytest.raises(ValueError, match="at least one row"):
        forecasts.with_breakout(panel, 0)


def test_portfolio_volatility_matches_target(spark):
    panel = make_panel(
        spark, **{f"S{seed}": random_walk(seed, 150) for seed in range(4)}
    )
    portfolio = sizing.compute_portfolio_returns(
        sizing.with_annual_risk(with_returns(forecasts.with_blend(panel))), target=0.3
    )
    assert_same_rows(portfolio.agg(F.stddev_samp("portfolio_ret") * 365**0.5), [(0.3,)])
