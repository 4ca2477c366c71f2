"""Estimate the transaction costs of trading a forecast, using only daily bars and no look-ahead.

Each trade incurs three costs, expressed as fractions of the traded value:

* the exchange fee;
* half the bid-ask spread, estimated from closes, highs and lows following Abdi and Ranaldo (2017),
  "A Simple Estimation of Bid-Ask Spreads from Daily Close, High, and Low Prices";
* market impact under the square-root law: daily volatility times the square root of the participation
  rate (the trade's fraction of daily traded value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import finite_or_null
from driftline.functions.signals import AVERAGE_FORECAST
from driftline.functions.stats import sharpe_ratio
from driftline.operators.series import BY_SYMBOL, SeriesSpec
from driftline.operators.sizing import CAPITAL


@dataclass(frozen=True)
class CostModel:
    """Cost parameters: the ``capital`` invested at a forecast of 10, the ``fee`` rate and the market impact multiplier."""

    capital: float = CAPITAL
    fee: float = 0.0005
    impact_factor: float = 1.0


def with_market_conditions(
    returns: DataFrame, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``half_spread``, daily ``volatility`` and mean ``traded_value``, each over an expanding window.

    Bars with inconsistent prices are excluded from the estimates; ``traded_value`` also excludes negative volumes.
    """
    has_valid_prices = "low > 0 AND close BETWEEN low AND high"
    log_mid = F.expr(f"if({has_valid_prices}, (ln(high) + ln(low)) / 2, NULL)")
    window = series.ordered
    expanding_window = series.so_far
    lagged = returns.withColumns(
        {
            "_mid": log_mid,
            "_last_mid": F.lag(log_mid).over(window),
            "_last_close": F.lag(F.ln("close")).over(window),
        }
    )
    # The close is half a spread from the efficient price, which is estimated by the mid-ranges before and after it.
    squared_half_spread = F.avg(
        F.expr("(_last_close - _last_mid) * (_last_close - _mid)")
    ).over(expanding_window)
    estimates = {
        "half_spread": F.sqrt(F.greatest(squared_half_spread, F.lit(0.0))),
        "volatility": finite_or_null(
            F.stddev_samp(F.expr(f"if({has_valid_prices}, ret, NULL)")).over(
                expanding_window
            )
        ),
        "traded_value": F.avg(
            F.expr(f"if({has_valid_prices} AND volume >= 0, close * volume, NULL)")
        ).over(expanding_window),
    }
    return lagged.withColumns(estimates).drop("_mid", "_last_mid", "_last_close")


def with_trading_costs(
    forecasts: DataFrame, model: CostModel, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add the ``trade`` size, its three costs, and the ``gross`` and ``net`` returns, as fractions of capital.

    A null forecast is treated as a flat position, so entries and exits incur costs. Market impact is null
    until there is enough volume and volatility history to estimate it.
    """
    position = F.coalesce(F.col("forecast") / AVERAGE_FORECAST, F.lit(0.0))
    trade = F.col("trade")
    participation_rate = F.try_divide(trade * model.capital, F.col("traded_value"))
    return (
        forecasts.withColumn(
            "trade", F.abs(position - F.lag(position, 1, 0.0).over(series.ordered))
        )
        .withColumns(
            {
                "gross": position * F.coalesce("next_ret", F.lit(0.0)),
                "fee_cost": trade * model.fee,
                "spread_cost": trade * F.col("half_spread"),
                "impact_cost": trade
                * F.col("volatility")
                * F.sqrt(participation_rate)
                * model.impact_factor,
            }
        )
        .withColumn(
            "net", F.expr("gross - fee_cost - spread_cost - coalesce(impact_cost, 0D)")
        )
    )


def summarize_costs(costs: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Aggregate turnover, costs, and gross and net performance per series, over days with a forecast or a trade.

    ``unpriced_trades`` counts the trades whose market impact could not be estimated.
    """
    return (
        costs.filter("forecast IS NOT NULL OR trade > 0")
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("day_count"),
            F.avg("trade").alias("turnover"),
            F.expr("count_if(trade > 0 AND impact_cost IS NULL) AS unpriced_trades"),
            F.sum("gross").alias("gross_return"),
            F.sum("fee_cost").alias("fee_cost"),
            F.sum("spread_cost").alias("spread_cost"),
            F.expr("coalesce(sum(impact_cost), 0D) AS impact_cost"),
            F.sum("net").alias("net_return"),
            sharpe_ratio(F.col("gross")).alias("gross_sharpe"),
            sharpe_ratio(F.col("net")).alias("net_sharpe"),
        )
    )
