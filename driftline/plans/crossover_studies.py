"""Jobs that evaluate the moving-average crossover on every USDT future. Forecast scaling has look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.stats import sharpe_ratio
from driftline.operators import evaluation, series
from driftline.operators.calendar import Calendar
from driftline.operators.fitting import fit_forecast_scalar
from driftline.operators.indicators import FAST_SPAN, SLOW_SPAN
from driftline.operators.quantiles import DECILES, with_bucket
from driftline.operators.strategies import sweep_spans, with_crossover_strategy
from driftline.plans.inputs import load_padded_closes
from driftline.plans.panels import align_calendar
from driftline.sources.store import Store

# Number of leading (EMA warm-up) and trailing calendar rows excluded from the correlation.
SKIPPED_FIRST, SKIPPED_LAST = 250, 1
SPAN_PAIRS = ((2, 16), (4, 32), (8, 64), (16, 128), (32, 256))


def ema_study(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Report the crossover's correlation with same-day returns, Sharpe ratios and total return for each symbol.

    Publishes ``crossover_days`` (forecasts, positions and equity curves) and ``crossover_deciles``.
    """
    closes, calendar = load_padded_closes(
        spark, data_dir, lead_in=max(fast, slow), symbols=symbols
    )
    return report_crossover(Store(spark, store_dir), closes, calendar, fast, slow)


def report_crossover(
    store: Store,
    closes: DataFrame,
    calendar: Calendar,
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
) -> DataFrame:
    """Run ``ema_study`` on the given padded closes."""
    daily = _build_flagged_crossovers(closes, calendar, fast, slow).filter(
        "has_bar OR raw IS NOT NULL"
    )
    columns = ["scaled", "forecast", "coins", "position_ret", "pnl", "equity"]
    daily = store.publish(
        "crossover_days",
        daily.select("symbol", "opentime", "settled", "ret", "next_ret", *columns),
    )
    store.publish(
        "crossover_deciles",
        evaluation.decile_returns(evaluation.with_decile(daily), ["symbol"]),
    )
    report = evaluation.correlation_test(
        daily,
        F.expr("if(settled, scaled, NULL)"),
        F.col("ret"),
        sharpe_ratio(F.col("position_ret")).alias("sharpe_position"),
        sharpe_ratio(F.col("pnl")).alias("sharpe_forecast"),
        F.sum("pnl").alias("total_return"),
    )
    return report.select(
        "symbol",
        "pair_count",
        "r",
        "p_value",
        "sharpe_position",
        "sharpe_forecast",
        "total_return",
    )


def trim_rows(
    spark: SparkSession,
    data_dir: str,
    first: int = SKIPPED_FIRST,
    last: int = SKIPPED_LAST,
) -> DataFrame:
    """Drop each symbol's leading and trailing rows from the aligned closes, to match the correlation sample."""
    return series.trim_rows(
        align_calendar(spark, data_dir).drop("has_bar"), first, last
    )


def pearson_same_day(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute each symbol's correlation between the uncapped crossover and same-day returns, with its p-value."""
    daily = _build_flagged_crossovers(
        *load_padded_closes(spark, data_dir, lead_in=max(fast, slow)), fast, slow
    )
    return evaluation.correlation_test(
        daily, F.expr("if(settled, scaled, NULL)"), F.col("ret")
    )


def equity_curve(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the daily returns of the capped crossover strategy and their cumulative sum."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    return calendar.complete(
        with_crossover_strategy(closes, fast, slow, series=calendar.series),
        ["pnl", "equity"],
    )


def forecast_returns(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the daily returns of the capped crossover strategy."""
    return equity_curve(spark, data_dir, fast, slow).drop("equity")


def sharpe_forecast(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the Sharpe ratio of the capped crossover strategy for each symbol."""
    daily = _load_daily_crossovers(spark, data_dir, fast, slow)
    return daily.groupBy("symbol").agg(sharpe_ratio(F.col("pnl")).alias("sharpe"))


def capped_forecasts(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Return the crossover forecasts before and after capping, flagging those that were capped."""
    daily = _load_daily_crossovers(spark, data_dir, fast, slow).filter(
        "scaled IS NOT NULL"
    )
    return daily.selectExpr(
        "symbol", "opentime", "scaled", "forecast", "scaled != forecast AS is_capped"
    )


def forecast_deciles(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Assign each capped forecast a decile within its symbol's history. Ties at the caps merge deciles."""
    daily = _load_daily_crossovers(spark, data_dir, fast, slow)
    return evaluation.with_decile(daily.select("symbol", "opentime", "forecast"))


def decile_returns(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the mean next-day return per symbol and forecast decile, to test whether stronger forecasts earn more."""
    deciles = evaluation.with_decile(
        _load_daily_crossovers(spark, data_dir, fast, slow)
    )
    return evaluation.decile_returns(deciles, ["symbol"]).drop(
        "min_forecast", "max_forecast"
    )


def pooled_decile_returns(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Compute the mean next-day return by exact forecast decile, pooled across all symbols and days."""
    daily = _load_daily_crossovers(spark, data_dir, fast, slow)
    pooled = daily.select("close", "forecast", "next_ret").dropna().drop("close")
    return evaluation.decile_returns(
        with_bucket(pooled, "forecast", [], DECILES), []
    ).drop("return_count")


def ema_span_sweep(
    spark: SparkSession, data_dir: str, spans: Sequence[tuple[int, int]] = SPAN_PAIRS
) -> DataFrame:
    """Compute each symbol's return and Sharpe ratio for every pair of fast and slow EMA spans."""
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(map(max, spans)))
    return evaluation.summarize_performance(
        sweep_spans(closes, spans, calendar.series),
        ["symbol", "fast_span", "slow_span"],
    )


def forecast_scalar_fit(
    spark: SparkSession, data_dir: str, fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> DataFrame:
    """Fit each symbol's forecast scalar so that the mean absolute forecast is 10 after capping rather than before."""
    return fit_forecast_scalar(_load_daily_crossovers(spark, data_dir, fast, slow))


def _load_daily_crossovers(
    spark: SparkSession, data_dir: str, fast: int, slow: int
) -> DataFrame:
    closes, calendar = load_padded_closes(spark, data_dir, lead_in=max(fast, slow))
    return with_crossover_strategy(closes, fast, slow, series=calendar.series)


def _build_flagged_crossovers(
    closes: DataFrame, calendar: Calendar, fast: int, slow: int
) -> DataFrame:
    """Run the crossover strategy and flag the rows in the correlation sample as ``settled``."""
    daily = with_crossover_strategy(closes, fast, slow, series=calendar.series)
    return calendar.with_inner_flag(daily, "settled", SKIPPED_FIRST, SKIPPED_LAST)
