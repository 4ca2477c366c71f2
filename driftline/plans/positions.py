"""Jobs that size positions to a volatility target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.stats import annualized_stddev, sharpe_ratio
from driftline.operators import sizing
from driftline.operators.forecasts import with_blend
from driftline.operators.indicators import SLOW_SPAN, with_returns
from driftline.operators.sizing import CAPITAL, VOLATILITY_TARGET
from driftline.operators.strategies import with_crossover_strategy
from driftline.plans.inputs import load_padded_closes
from driftline.sources.store import Store


def annualized_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized standard deviation of each symbol's daily returns over its full history."""
    closes, _ = load_padded_closes(spark, data_dir)
    return (
        with_returns(closes)
        .groupBy("symbol")
        .agg(annualized_stddev(F.col("ret")).alias("annual_risk"))
    )


def vol_target_position(
    spark: SparkSession,
    data_dir: str,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
) -> DataFrame:
    """Compute each symbol's daily volatility-targeted long position, in coins, and its same-day return."""
    closes, calendar = load_padded_closes(spark, data_dir)
    positions = sizing.with_vol_target_position(with_returns(closes), capital, target)
    return calendar.complete(
        positions, ["annual_risk", "coins", "position_ret"], per_symbol=["annual_risk"]
    )


def vol_target_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day return, in coins, of the volatility-targeted long position."""
    return vol_target_position(spark, data_dir).select(
        "symbol", "opentime", "position_ret"
    )


def position_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Summarize each symbol's risk, mean position and position volatility; publish daily rows as ``vol_target_days``."""
    closes, _ = load_padded_closes(spark, data_dir, symbols=symbols)
    return report_positions(Store(spark, store_dir), closes, capital, target)


def report_positions(
    store: Store,
    closes: DataFrame,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
) -> DataFrame:
    """Build the ``position_summary`` report from the given padded closes."""
    daily_positions = sizing.with_vol_target_position(
        with_returns(closes), capital, target
    )
    columns = "symbol", "opentime", "annual_risk", "coins", "position_ret"
    return sizing.summarize_positions(
        store.publish("vol_target_days", daily_positions.select(*columns))
    )


def forecast_position(
    spark: SparkSession,
    data_dir: str,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
) -> DataFrame:
    """Compute the crossover strategy's signed daily position, in coins, and its next-day return."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=SLOW_SPAN)
    strategy = with_crossover_strategy(
        closes, capital=capital, target=target, series=calendar.series
    )
    return calendar.complete(strategy, ["coins", "position_ret"])


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day return, in coins, of the crossover strategy's position."""
    return forecast_position(spark, data_dir).drop("coins")


def sharpe_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Sharpe ratio of the crossover strategy's position for each symbol."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=SLOW_SPAN)
    strategy = with_crossover_strategy(closes, series=calendar.series)
    return strategy.groupBy("symbol").agg(
        sharpe_ratio(F.col("position_ret")).alias("sharpe")
    )


def portfolio_vol_target(
    spark: SparkSession, data_dir: str, target: float = VOLATILITY_TARGET
) -> DataFrame:
    """Compute the daily return and equity of a risk-weighted portfolio that trades every symbol's blended forecast."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=SLOW_SPAN)
    forecasts = sizing.with_annual_risk(
        with_returns(with_blend(closes, calendar.series))
    )
    return sizing.compute_portfolio_returns(
        forecasts.filter("close IS NOT NULL"), target
    )
