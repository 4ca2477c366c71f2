"""Jobs that compare the three signals with each other and with their blend, without look-ahead bias."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.stats import pearson
from driftline.operators import costs, evaluation, fitting
from driftline.operators.forecasts import BASE_SIGNALS, stack_signals, with_blend
from driftline.operators.indicators import SLOW_SPAN, with_returns
from driftline.operators.panel import range_panel
from driftline.operators.quantiles import approximate_percentiles
from driftline.operators.series import BY_SYMBOL
from driftline.plans.inputs import load_blended_signals, load_daily_panel

_BY_SIGNAL = BY_SYMBOL.by("signal_name")


def signal_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return, Sharpe ratio, maximum drawdown and turnover of each signal and the blend per symbol."""
    signals = stack_signals(
        load_blended_signals(spark, data_dir), ["symbol", "opentime", "next_ret"]
    )
    return evaluation.summarize_backtest(evaluation.with_pnl(signals), _BY_SIGNAL)


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise signal correlations per symbol, over the days that have all three signals."""
    correlations = (
        pearson(F.col(BASE_SIGNALS[left]), F.col(BASE_SIGNALS[right])).alias(
            f"r_{left}_{right}"
        )
        for left, right in combinations(BASE_SIGNALS, 2)
    )
    signals = load_blended_signals(spark, data_dir).dropna(
        subset=list(BASE_SIGNALS.values())
    )
    return signals.groupBy("symbol").agg(F.count("*").alias("day_count"), *correlations)


def approx_forecast_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each signal's decile boundaries across all symbols, to check scaling and define buckets."""
    signals = stack_signals(load_blended_signals(spark, data_dir), []).dropna()
    return approximate_percentiles(
        signals, ["signal_name"], range(10, 100, 10), "value_count", edge="forecast"
    )


def forecast_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of next-day returns on forecasts for each symbol and signal."""
    signals = stack_signals(
        load_blended_signals(spark, data_dir), ["symbol", "next_ret"], BASE_SIGNALS
    )
    return fitting.fit_linear_regressions(signals, _BY_SIGNAL.keys)


def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit market-wide signal weights on the data before each quarter and evaluate them on that quarter."""
    features = {f"w_{name}": column for name, column in BASE_SIGNALS.items()}
    return fitting.fit_walk_forward_weights(
        load_blended_signals(spark, data_dir), features
    )


def trading_cost_estimate(
    spark: SparkSession, data_dir: str, **model: float
) -> DataFrame:
    """Estimate fees, spread, market impact and performance net of costs for each symbol and signal.

    ``model`` overrides fields of ``CostModel``.
    """
    bars, calendar = load_daily_panel(spark, data_dir, range_panel)
    blend = with_blend(calendar.pad(bars, lead_in=SLOW_SPAN), calendar.series)
    market_data = costs.with_market_conditions(with_returns(blend))
    passthrough_columns = [
        "symbol",
        "opentime",
        "next_ret",
        "half_spread",
        "volatility",
        "traded_value",
    ]
    signals = stack_signals(
        market_data.filter("close IS NOT NULL"), passthrough_columns
    )
    return costs.summarize_costs(
        costs.with_trading_costs(signals, costs.CostModel(**model), _BY_SIGNAL),
        _BY_SIGNAL,
    )
