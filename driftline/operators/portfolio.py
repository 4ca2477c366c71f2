"""Daily portfolio backtest across all symbols without look-ahead bias: membership, orders, P&L and risk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import finite_or_null
from driftline.functions.signals import AVERAGE_FORECAST
from driftline.functions.stats import ANNUAL_FACTOR, annualized_stddev, sharpe_ratio
from driftline.operators.forecasts import with_blend
from driftline.operators.indicators import with_returns
from driftline.operators.joins import join_dimension
from driftline.operators.panel import MIN_HISTORY_ROWS
from driftline.operators.segments import materialize_and_split
from driftline.operators.series import BY_SYMBOL, SeriesSpec


@dataclass(frozen=True)
class CostRates:
    """Transaction costs as fractions of notional. ``impact`` is the rate at 100% of average daily traded value."""

    fee: float = 0.0005
    half_spread: float = 0.0005
    impact: float = 0.05


def build_trading_days(
    padded_panel: DataFrame,
    capital: float,
    target_vol: float,
    min_rows: int = MIN_HISTORY_ROWS,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Compute point-in-time features for each symbol and day from a padded ``trading_panel``.

    A ``member`` has, as of that day, at least ``min_rows`` stored rows, a ``liquidity`` (mean traded value), a positive
    close, a blended ``forecast`` and non-zero return volatility. ``sole_exposure`` is the notional it would hold if it
    were the only member, and ``price`` is the latest positive close.
    """
    expanding_window = series.so_far
    features = with_returns(with_blend(padded_panel, series), series).withColumns(
        {
            "history_rows": F.sum("row_count").over(expanding_window),
            "liquidity": F.try_divide(
                F.sum("traded_value").over(expanding_window),
                F.sum("valued_count").over(expanding_window),
            ),
            "deviation": finite_or_null(F.stddev_samp("ret").over(expanding_window)),
            "price": F.last(
                F.expr("if(close > 0, close, NULL)"), ignorenulls=True
            ).over(expanding_window),
        }
    )
    is_eligible = f"history_rows >= {min_rows} AND liquidity IS NOT NULL AND close > 0 AND deviation > 0"
    exposure = (
        F.col("forecast")
        * (capital * target_vol / AVERAGE_FORECAST / ANNUAL_FACTOR)
        / F.col("deviation")
    )
    sized = features.withColumn("sole_exposure", F.when(F.expr(is_eligible), exposure))
    feature_cols = "forecast", "ret", "deviation", "liquidity", "price", "sole_exposure"
    return sized.selectExpr(
        "symbol", "opentime", "sole_exposure IS NOT NULL AS member", *feature_cols
    )


def generate_orders(trading_days: DataFrame) -> DataFrame:
    """Return member and exit days from ``build_trading_days``, with ``coins``, ``order_coins`` and ``gross_pnl``.

    Capital is split equally among each day's members only. ``trading_days`` is read twice, so materialize it first.
    """
    member_counts = (
        trading_days.filter("member")
        .groupBy("opentime")
        .agg(F.count("*").alias("_members"))
    )
    active_days = trading_days.withColumn(
        "_held", F.lag("member").over(BY_SYMBOL.ordered)
    ).filter("member OR _held")
    quantity = F.expr("if(member, sole_exposure / (price * _members), 0D)")
    positions = join_dimension(
        active_days, member_counts, ["opentime"], "left"
    ).withColumn("coins", quantity)
    prev_quantity = F.lag("coins", 1, 0.0).over(BY_SYMBOL.ordered)
    prev_price = F.lag("price").over(BY_SYMBOL.ordered)
    gross_pnl = F.coalesce(prev_quantity * (F.col("price") - prev_price), F.lit(0.0))
    return positions.withColumns(
        {"order_coins": F.col("coins") - prev_quantity, "gross_pnl": gross_pnl}
    ).drop("_held", "_members")


def with_order_costs(orders: DataFrame, rates: CostRates) -> DataFrame:
    """Add each order's ``traded_value`` and ``cost``. Participation defaults to 100% unless liquidity is positive."""
    notional = F.expr("abs(order_coins) * price")
    participation = F.when(
        F.col("liquidity") > 0, notional / F.col("liquidity")
    ).otherwise(1.0)
    cost_rate = rates.fee + rates.half_spread + rates.impact * F.sqrt(participation)
    return orders.withColumns({"traded_value": notional, "cost": notional * cost_rate})


def compute_daily_results(
    orders_with_costs: DataFrame, calendar: DataFrame, capital: float
) -> DataFrame:
    """Compute exposure, turnover, P&L, ``equity`` and ``drawdown`` for each ``calendar`` day from the first order on."""
    daily_totals = orders_with_costs.groupBy("opentime").agg(
        F.count_if("member").alias("member_count"),
        F.expr("sum(abs(coins) * price) AS gross_exposure"),
        *(F.sum(name).alias(name) for name in ("traded_value", "cost", "gross_pnl")),
    )
    backtest_days = calendar.filter(
        F.col("opentime") >= orders_with_costs.agg(F.min("opentime")).scalar()
    )
    daily_pnl = (
        backtest_days.join(daily_totals, "opentime", "left")
        .fillna(0)
        .selectExpr("*", "gross_pnl - cost AS net_pnl", "0 AS _all")
    )
    segmented, _ = materialize_and_split(daily_pnl, SeriesSpec(("_all",)))
    pnl_curve = (
        segmented.with_running(gain=("sum", F.col("net_pnl")))
        .with_running(peak=("max", F.col("gain")))
        .rows
    )
    equity = (F.col("gain") + capital).alias("equity")
    return pnl_curve.select(
        *daily_totals.columns,
        "net_pnl",
        equity,
        F.expr("greatest(peak, 0D) - gain AS drawdown"),
    )


def summarize_backtest(daily_results: DataFrame, capital: float) -> DataFrame:
    """Summarize daily results in one row. Return and volatility are fractions of capital; cost and drawdown are amounts."""
    daily_return = F.col("net_pnl") / capital
    return daily_results.agg(
        F.count("*").alias("day_count"),
        F.sum(daily_return).alias("total_return"),
        F.sum("cost").alias("total_cost"),
        annualized_stddev(daily_return).alias("annual_volatility"),
        sharpe_ratio(daily_return).alias("sharpe"),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_historical_risk(
    trading_days: DataFrame, lookback: int, capital: float, target_vol: float
) -> DataFrame:
    """Estimate daily risk by historical simulation, applying the last ``lookback`` returns to each day's positions.

    This captures correlations without a pairwise join. Each member's scenarios are aggregated map-side, so a task
    shuffles at most ``lookback`` rows per day. ``trading_days`` must be padded with a lead-in of ``lookback`` days.
    """
    trailing_returns = F.collect_list(F.coalesce("ret", F.lit(0.0))).over(
        BY_SYMBOL.ordered.rowsBetween(1 - lookback, 0)
    )
    members = trading_days.select(
        "opentime", "sole_exposure", trailing_returns.alias("past")
    ).filter("sole_exposure IS NOT NULL")
    scenarios = (
        members.selectExpr(
            "opentime", "sole_exposure", "posexplode(past) AS (scenario, ret)"
        )
        .groupBy("opentime", "scenario")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS members",
                    "avg(sole_exposure) AS net",
                    "avg(sole_exposure * ret) AS result",
                ),
            )
        )
    )
    annual_risk = annualized_stddev(F.col("result")) / capital
    return scenarios.groupBy("opentime").agg(
        F.max("members").alias("member_count"),
        F.max("net").alias("net_exposure"),
        F.count("*").cast("int").alias("scenario_count"),
        annual_risk.alias("annual_risk"),
        (annual_risk > target_vol).alias("over_target"),
        (-F.min("result")).alias("worst_loss"),
    )
