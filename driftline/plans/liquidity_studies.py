"""Jobs that group USDT futures into liquidity tiers by quote volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.stats import sharpe_ratio
from driftline.operators import liquidity
from driftline.operators.indicators import SLOW_SPAN
from driftline.operators.panel import MIN_HISTORY_ROWS, traded_values, trading_panel
from driftline.operators.quantiles import with_quartile
from driftline.operators.strategies import with_crossover_strategy
from driftline.plans.inputs import load_daily_panel, load_universe


def avg_quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean quote volume per stored bar."""
    return liquidity.average_quote_volume(
        traded_values(*load_universe(spark, data_dir))
    )


def liquidity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean quote volume and its quartile across all symbols. ``Q1`` is the least liquid."""
    return liquidity.liquidity_quartiles(traded_values(*load_universe(spark, data_dir)))


def sharpe_by_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crossover Sharpe ratios by liquidity quartile, to test whether illiquid markets trend better."""
    daily, calendar = load_daily_panel(spark, data_dir, trading_panel)
    mean_volumes = (
        daily.groupBy("symbol")
        .agg(F.expr("try_divide(sum(traded_value), sum(valued_count)) AS mean"))
        .dropna()
    )
    closes = calendar.pad(daily.select("symbol", "opentime", "close"), SLOW_SPAN)
    strategy = with_crossover_strategy(closes, series=calendar.series)
    sharpe_ratios = strategy.groupBy("symbol").agg(
        sharpe_ratio(F.col("pnl")).alias("sharpe")
    )
    return liquidity.sharpe_by_tier(with_quartile(mean_volumes, "mean"), sharpe_ratios)


def point_in_time_universe(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Build each day's universe from symbols with at least ``min_rows`` rows to date, tiered by liquidity to date."""
    return liquidity.point_in_time_universe(
        trading_panel(*load_universe(spark, data_dir)), min_rows
    )
