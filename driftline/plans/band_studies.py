"""Jobs that evaluate the breakout and Bollinger momentum signals on every USDT future."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.stats import pearson
from driftline.operators import evaluation
from driftline.operators.fitting import choose_lookbacks
from driftline.operators.forecasts import with_breakout
from driftline.operators.indicators import (
    BOLLINGER_LOOKBACK,
    BREAKOUT_LOOKBACK,
    with_bollinger_bands,
    with_returns,
)
from driftline.operators.panel import MIN_HISTORY_ROWS
from driftline.operators.segments import number_rows
from driftline.operators.series import is_inner_row, trim_rows
from driftline.operators.strategies import run_breakout_strategy, sweep_lookbacks
from driftline.plans.inputs import load_padded_closes
from driftline.sources.store import Store

# Number of leading and trailing complete rows excluded from the breakout correlation.
SKIPPED_FIRST, SKIPPED_LAST = 50, 60
LOOKBACKS = (20, 30, 40, 50, 60)


def breakout_sharpe_ranking(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Rank USDT futures with at least a year of history by the Sharpe ratio of the breakout strategy."""
    closes, _ = load_padded_closes(spark, data_dir, min_history=MIN_HISTORY_ROWS)
    daily_pnl = evaluation.with_pnl(with_breakout(with_returns(closes), lookback))
    metrics = (
        evaluation.summarize_performance(daily_pnl, ["symbol"])
        .filter("sharpe IS NOT NULL")
        .drop("total_return")
    )
    ranking, _ = number_rows(metrics, F.expr("struct(-sharpe, symbol)"), "sharpe_rank")
    return ranking.select("symbol", "day_count", "sharpe", "sharpe_rank")


def breakout_study(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    lookback: int = BREAKOUT_LOOKBACK,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Report the breakout's correlation with next-day returns and its total return for each symbol.

    Publishes ``breakout_days`` (bands, channels and forecasts), ``breakout_quantile_pairs``
    and ``breakout_equity``.
    """
    closes, _ = load_padded_closes(spark, data_dir, symbols=symbols)
    return report_breakouts(Store(spark, store_dir), closes, lookback)


def report_breakouts(
    store: Store, closes: DataFrame, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Run ``breakout_study`` on the given padded closes."""
    daily = with_bollinger_bands(with_breakout(with_returns(closes), lookback))
    results = [
        "band_low",
        "band_mid",
        "band_high",
        "rolling_low",
        "rolling_high",
        "unit_forecast",
    ]
    daily = store.publish(
        "breakout_days",
        daily.select("symbol", "opentime", "close", "ret", "next_ret", *results),
    )
    store.publish(
        "breakout_quantile_pairs",
        evaluation.quantile_pairs(daily, "unit_forecast", "next_ret"),
    )
    equity_curves = store.publish(
        "breakout_equity",
        evaluation.with_step_returns(evaluation.drop_incomplete(daily))
        .withColumn("tested", is_inner_row(SKIPPED_FIRST, SKIPPED_LAST))
        .select(
            "symbol", "opentime", "tested", "unit_forecast", "next_ret", "pnl", "equity"
        ),
    )
    results = evaluation.correlation_test(
        equity_curves,
        F.expr("if(tested, unit_forecast, NULL)"),
        F.col("next_ret"),
        F.count("*").alias("complete_rows"),
        F.sum("pnl").alias("total_return"),
    )
    report = (
        daily.select("symbol")
        .distinct()
        .join(results, "symbol", "left")
        .fillna(0, ["complete_rows", "pair_count"])
    )
    return report.select(
        "symbol", "complete_rows", "pair_count", "r", "p_value", "total_return"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows that have a breakout forecast, a return and a next-day return."""
    complete_rows = evaluation.drop_incomplete(_load_daily_breakouts(spark, data_dir))
    return complete_rows.select(
        "symbol", "opentime", "close", "ret", "next_ret", "unit_forecast"
    )


def pearson_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's correlation between breakout forecasts and next-day returns, with its p-value."""
    trimmed_rows = trim_rows(
        drop_incomplete(spark, data_dir), SKIPPED_FIRST, SKIPPED_LAST
    )
    return evaluation.correlation_test(
        trimmed_rows, F.col("unit_forecast"), F.col("next_ret")
    )


def breakout_returns(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    """Compute the unscaled breakout's returns between consecutive complete days, and its equity curve."""
    closes, _ = load_padded_closes(spark, data_dir)
    backtest = run_breakout_strategy(closes, lookback)
    return backtest.select(
        "symbol", "opentime", "unit_forecast", "step_ret", "pnl", "equity"
    )


def qq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's Q-Q plot points for breakout forecasts against next-day returns."""
    return evaluation.quantile_pairs(
        _load_daily_breakouts(spark, data_dir), "unit_forecast", "next_ret"
    )


def breakout_lookback_sweep(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Compute the breakout's Sharpe ratio and correlation with next-day returns per symbol and lookback."""
    closes, _ = load_padded_closes(spark, data_dir)
    sweep = sweep_lookbacks(closes, "breakout", lookbacks)
    correlation = pearson(F.col("forecast"), F.col("next_ret")).alias("r")
    return evaluation.summarize_performance(
        sweep, ["symbol", "lookback"], correlation
    ).drop("total_return")


def lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = LOOKBACKS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Pair Bollinger forecasts at each lookback with next-day returns, for symbols with at least a year of history."""
    sweep = _sweep_bollinger_lookbacks(spark, data_dir, lookbacks, symbols)
    return sweep.select(
        "symbol", "lookback", "opentime", "forecast", "next_ret"
    ).dropna()


def forecast_outcomes(
    spark: SparkSession, data_dir: str, lookback: int = BOLLINGER_LOOKBACK
) -> DataFrame:
    """Pair Bollinger forecasts at one lookback with next-day returns, for symbols with at least a year of history."""
    return lookback_sweep(spark, data_dir, [lookback]).drop("lookback")


def buy_and_hold_curve(
    spark: SparkSession,
    data_dir: str,
    lookback: int = BOLLINGER_LOOKBACK,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the buy-and-hold benchmark: the cumulative sum of next-day returns on days with a Bollinger forecast."""
    next_returns = lookback_sweep(spark, data_dir, [lookback], symbols).drop(
        "lookback", "forecast"
    )
    return evaluation.with_equity(next_returns, of="next_ret")


def walk_forward_lookback(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Select the best Bollinger lookback to date per symbol and quarter, and report its out-of-sample return."""
    return choose_lookbacks(_sweep_bollinger_lookbacks(spark, data_dir, lookbacks))


def _load_daily_breakouts(
    spark: SparkSession, data_dir: str, lookback: int = BREAKOUT_LOOKBACK
) -> DataFrame:
    closes, _ = load_padded_closes(spark, data_dir)
    return with_breakout(with_returns(closes), lookback)


def _sweep_bollinger_lookbacks(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int],
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    closes, _ = load_padded_closes(
        spark, data_dir, min_history=MIN_HISTORY_ROWS, symbols=symbols
    )
    return sweep_lookbacks(closes, "bollinger", lookbacks)
