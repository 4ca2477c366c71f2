"""Daily backtest jobs for a portfolio of USDT futures, free of look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.execution import stored
from driftline.operators import portfolio
from driftline.operators.indicators import SLOW_SPAN
from driftline.operators.panel import trading_panel
from driftline.operators.sizing import CAPITAL, VOLATILITY_TARGET
from driftline.plans.inputs import load_daily_panel
from driftline.sources.store import Store

RISK_LOOKBACK = 365

_ORDER_COLUMNS = ("symbol", "opentime", "member", "price", "coins", "order_coins")


def rebalance_orders(
    spark: SparkSession,
    data_dir: str,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
) -> DataFrame:
    """Return the daily target positions for the trading universe and the orders needed to reach them."""
    return portfolio.generate_orders(
        stored(_load_trading_days(spark, data_dir, capital, target))
    ).select(*_ORDER_COLUMNS)


def portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
    **rates: float,
) -> DataFrame:
    """Return daily results in the quote asset, net of costs, with every rebalancing order filled at the close.

    ``rates`` overrides fields of ``CostRates``. The job publishes ``backtest_universe``, ``backtest_orders``,
    ``backtest_days`` and ``backtest_summary``.
    """
    store = Store(spark, store_dir)
    trading_days_df = stored(_load_trading_days(spark, data_dir, capital, target))
    universe_df = trading_days_df.filter("member").select(
        "symbol", "opentime", "forecast", "deviation", "liquidity"
    )
    store.publish("backtest_universe", universe_df)
    orders_df = portfolio.with_order_costs(
        portfolio.generate_orders(trading_days_df), portfolio.CostRates(**rates)
    )
    orders_df = store.publish(
        "backtest_orders",
        orders_df.select(*_ORDER_COLUMNS, "traded_value", "cost", "gross_pnl"),
    )
    open_times_df = trading_days_df.select("opentime").distinct()
    results_df = store.publish(
        "backtest_days",
        portfolio.compute_daily_results(orders_df, open_times_df, capital),
    )
    store.publish("backtest_summary", portfolio.summarize_backtest(results_df, capital))
    return results_df


def portfolio_risk_monitor(
    spark: SparkSession,
    data_dir: str,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
    lookback: int = RISK_LOOKBACK,
) -> DataFrame:
    """Return risk versus target and the worst loss for each day's portfolio, simulated over the past ``lookback`` days."""
    trading_days_df = _load_trading_days(spark, data_dir, capital, target, lookback)
    return portfolio.compute_historical_risk(trading_days_df, lookback, capital, target)


def _load_trading_days(
    spark: SparkSession, data_dir: str, capital: float, target: float, lead_in: int = 0
) -> DataFrame:
    panel_df, calendar = load_daily_panel(spark, data_dir, trading_panel)
    return portfolio.build_trading_days(
        calendar.pad(panel_df, max(lead_in, SLOW_SPAN)),
        capital,
        target,
        series=calendar.series,
    )
