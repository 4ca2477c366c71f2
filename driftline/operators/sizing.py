"""Volatility-targeted position sizing. Risk is measured over the full history, which introduces look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import finite_or_null
from driftline.functions.signals import AVERAGE_FORECAST, forecast_pnl
from driftline.functions.stats import (
    ANNUAL_FACTOR,
    SQRT_DAYS_PER_YEAR,
    annualized_stddev,
    has_multiple_values,
)
from driftline.operators.segments import materialize_and_split
from driftline.operators.series import BY_SYMBOL, SeriesSpec

# Capital in the quote asset, and the target annualized volatility as a fraction of it.
CAPITAL = 100_000.0
VOLATILITY_TARGET = 0.2


def with_annual_risk(
    returns_df: DataFrame, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``annual_risk``, the annualized sample standard deviation of ``ret`` over the entire series."""
    return returns_df.withColumn(
        "annual_risk",
        finite_or_null(F.stddev_samp("ret").over(series.whole)) * SQRT_DAYS_PER_YEAR,
    )


def with_vol_target_position(
    returns_df: DataFrame,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add ``coins``, the long position sized to the volatility target, and ``position_ret``.

    ``position_ret`` is the position times the same row's return. It is not multiplied by price, so its unit is coins.
    """
    coins = F.try_divide(F.lit(capital * target), F.col("close") * F.col("annual_risk"))
    return with_annual_risk(returns_df, series).withColumns(
        {"coins": coins, "position_ret": coins * F.col("ret")}
    )


def with_forecast_position(
    df: DataFrame,
    capital: float = CAPITAL,
    target: float = VOLATILITY_TARGET,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add ``coins``, the signed position that meets the volatility target when the uncapped ``scaled`` forecast is 10.

    ``position_ret`` is the position times the next row's return, in coins.
    """
    risk_per_coin = (
        F.col("close")
        * finite_or_null(F.stddev_samp("ret").over(series.whole))
        * ANNUAL_FACTOR
    )
    positions_df = df.withColumn(
        "coins",
        F.try_divide(
            F.col("scaled") * (capital * target / AVERAGE_FORECAST), risk_per_coin
        ),
    )
    return positions_df.withColumn("position_ret", F.col("coins") * F.col("next_ret"))


def summarize_positions(
    positions_df: DataFrame, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Aggregate ``with_vol_target_position`` output per series: annual risk, mean position and volatility after sizing."""
    return positions_df.groupBy(*series.keys).agg(
        F.max("annual_risk").alias("annual_risk"),
        F.avg("coins").alias("mean_position"),
        annualized_stddev(F.col("position_ret")).alias("portfolio_volatility"),
    )


def compute_portfolio_returns(
    forecasts_df: DataFrame, target: float = VOLATILITY_TARGET
) -> DataFrame:
    """Compute the daily return and equity of a portfolio of all symbols, levered to the target volatility.

    Each symbol's ``forecast`` is sized by its own ``annual_risk``, and symbols are equally weighted each day.
    ``leverage`` then offsets the reduction in volatility from diversification.
    """
    contribution = F.try_divide(
        forecast_pnl(F.col("forecast"), F.col("next_ret")) * target,
        F.col("annual_risk"),
    )
    daily_df = (
        forecasts_df.groupBy("opentime")
        .agg(
            F.count(contribution).alias("symbol_count"),
            F.avg(contribution).alias("unscaled_ret"),
        )
        .filter("symbol_count > 0")
    )
    unscaled_ret = F.col("unscaled_ret")
    portfolio, _ = materialize_and_split(
        daily_df.withColumn("_all", F.lit(0)), SeriesSpec(("_all",))
    )
    volatility = portfolio.rows.agg(
        F.when(has_multiple_values(unscaled_ret), annualized_stddev(unscaled_ret))
    ).scalar()
    return (
        portfolio.with_running(unscaled_equity=("sum", unscaled_ret))
        .rows.withColumn("leverage", F.try_divide(F.lit(target), volatility))
        .selectExpr(
            "opentime",
            "symbol_count",
            "unscaled_ret",
            "leverage",
            "leverage * unscaled_ret AS portfolio_ret",
            "leverage * unscaled_equity AS equity",
        )
    )
