"""Fit forecast parameters: scalars, linear regressions, signal weights and lookbacks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import finite_or_null
from driftline.functions.signals import AVERAGE_FORECAST, FORECAST_CAP
from driftline.functions.stats import (
    ANNUAL_FACTOR,
    MIN_CORRELATION_PAIRS,
    mean_offset,
    merge_moments,
    merge_comoments,
    moment_aggregates,
    pearson,
    sharpe_from_moments,
    has_multiple_values,
)
from driftline.functions.times import quarter_start
from driftline.operators.series import BY_SYMBOL, SeriesSpec

MIN_TRAINING_EXAMPLES = 100
MIN_TRAINING_DAYS = 60

# Relative variance below this threshold is treated as floating-point summation error.
_SINGULARITY_TOLERANCE = 1e-11


def fit_forecast_scalar(df: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Fit the per-series scalars that give ``raw`` a mean absolute value of 10, before and after capping.

    With rows sorted by magnitude, each row yields a candidate scalar that reaches the target mean assuming
    exactly the later values are capped. A wrong assumption overestimates the mean and therefore underestimates
    the scalar, so the largest candidate is the exact solution.
    """
    by_magnitude = SeriesSpec(series.keys, "size")
    magnitudes = df.filter("raw IS NOT NULL").select(
        *series.keys, F.abs("raw").alias("size")
    )
    ranked = magnitudes.withColumns(
        {
            "row_count": F.count("*").over(by_magnitude.whole),
            "uncapped_count": F.count("*").over(by_magnitude.so_far),
            "uncapped_sum": F.sum("size").over(by_magnitude.so_far),
        }
    )
    target_sum = f"{AVERAGE_FORECAST}D * row_count - {FORECAST_CAP}D * (row_count - uncapped_count)"
    is_feasible = (
        F.count_if(F.col("size") > 0) * FORECAST_CAP > F.count("*") * AVERAGE_FORECAST
    )
    plain_scalar = F.try_divide(F.lit(AVERAGE_FORECAST), F.avg("size"))
    fitted_scalar = F.greatest(
        F.expr(f"max(try_divide({target_sum}, uncapped_sum))"), plain_scalar
    )
    return ranked.groupBy(*series.keys).agg(
        F.count("*").alias("row_count"),
        plain_scalar.alias("plain_scalar"),
        F.when(is_feasible, fitted_scalar).alias("fitted_scalar"),
    )


def fit_linear_regressions(
    df: DataFrame, group_cols: Sequence[str], x: str = "forecast", y: str = "next_ret"
) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` for each group with at least three pairs and a non-constant ``x``."""
    feature, target = F.col(x), F.col(y)
    slope = F.try_divide(F.covar_pop(feature, target), F.var_pop(feature))
    models = (
        df.dropna(subset=[x, y])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("day_count"),
            (F.avg(target) - slope * F.avg(feature)).alias("intercept"),
            slope.alias("slope"),
            F.pow(pearson(feature, target), 2).alias("r_squared"),
            has_multiple_values(feature).alias("_varies"),
        )
    )
    return models.filter(f"_varies AND day_count >= {MIN_CORRELATION_PAIRS}").drop(
        "_varies"
    )


def choose_lookbacks(sweep: DataFrame, min_days: int = MIN_TRAINING_DAYS) -> DataFrame:
    """Select the ``lookback`` with the best prior Sharpe ratio per symbol and quarter, with its out-of-sample return.

    ``sweep`` has a row for every lookback at each timestamp, with a null ``pnl`` where it has no result.
    """
    quarter = quarter_start(F.col("opentime")).alias("quarter_start")
    quarterly_stats = sweep.groupBy("symbol", "lookback", quarter).agg(
        *moment_aggregates("pnl")
    )
    series = SeriesSpec(("symbol", "lookback"), "quarter_start")
    fold_stats = quarterly_stats.withColumn(
        "offset", mean_offset(F.try_divide("total", "count"), series.so_far)
    ).withColumns(
        {
            "test_days": F.col("count"),
            "test_return": F.col("total"),
            **merge_moments(series.earlier),
        }
    )
    scored = fold_stats.withColumn(
        "train_sharpe",
        F.when(F.col("count") >= min_days, sharpe_from_moments() * ANNUAL_FACTOR),
    )
    candidate = F.struct("lookback", "train_sharpe", "test_days", "test_return")
    sort_key = F.expr(
        "if(train_sharpe IS NOT NULL, struct(train_sharpe, -lookback), NULL)"
    )
    best_lookbacks = scored.groupBy("symbol", "quarter_start").agg(
        F.max_by(candidate, sort_key).alias("best"), F.sum("test_days").alias("days")
    )
    return best_lookbacks.filter("best IS NOT NULL AND days > 0").select(
        "symbol", "quarter_start", "best.*"
    )


def fit_walk_forward_weights(
    df: DataFrame,
    features: dict[str, str],
    target: str = "next_ret",
    min_examples: int = MIN_TRAINING_EXAMPLES,
) -> DataFrame:
    """Fit a linear model of ``target`` per quarter on all earlier rows, and compute its out-of-sample ``test_r``.

    ``features`` maps each weight name to its column. A single pass aggregates the rows into quarterly
    sufficient statistics for least squares, so later steps process only four rows per year. A model without a
    unique solution has null weights.
    """
    y = len(features)
    quarterly_stats = _quarterly_sums(df, [*features.values(), target]).filter(
        F.col("train_n") >= min_examples
    )
    fitted_sum = " + ".join(f"w_{i} * train_sum_{i}" for i in range(y))
    comoment = " + ".join(f"w_{i} * test_{i}_{y}" for i in range(y))
    centered_ss = " + ".join(
        f"{1 if i == j else 2} * w_{i} * w_{j} * test_{i}_{j}"
        for i, j in _upper_triangle_indices(y)
    )
    scale = " + ".join(f"w_{i} * w_{i} * test_squares_{i}" for i in range(y))
    can_test = f"test_n >= {MIN_CORRELATION_PAIRS} AND target_varies AND {centered_ss} > {_SINGULARITY_TOLERANCE} * ({scale})"
    models = _solve_normal_equations(quarterly_stats, y).selectExpr(
        "quarter_start",
        "train_n AS train_count",
        "test_n AS test_count",
        f"(train_sum_{y} - ({fitted_sum})) / train_n AS intercept",
        *(f"w_{i} AS `{name}`" for i, name in enumerate(features)),
        f"if({can_test}, try_divide({comoment}, sqrt(({centered_ss}) * test_{y}_{y})), NULL) AS test_r",
    )
    return models.withColumn("test_r", finite_or_null(F.col("test_r")))


def _quarterly_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the complete rows of each quarter (prefix ``test_``) and of all earlier quarters (prefix ``train_``).

    With columns indexed from 0, the statistics are the count ``n``, ``sum_i``, ``squares_i``, and the co-moment
    ``i_j`` (sum of centered products). ``target_varies`` is true if the last column is non-constant in the quarter.
    """
    index_pairs = _upper_triangle_indices(len(columns))
    series = SeriesSpec((), "quarter_start")
    agg_exprs = {"n": "count(*)"}
    agg_exprs |= {f"sum_{i}": f"sum(`{column}`)" for i, column in enumerate(columns)}
    agg_exprs |= {
        f"squares_{i}": f"sum(`{column}` * `{column}`)"
        for i, column in enumerate(columns)
    }
    by_quarter = df.dropna(subset=columns).groupBy(
        quarter_start(F.col("opentime")).alias("quarter_start")
    )
    quarterly_stats = by_quarter.agg(
        has_multiple_values(F.col(columns[-1])).alias("target_varies"),
        *(F.expr(f"{sql} AS test_{name}") for name, sql in agg_exprs.items()),
        *(
            (F.covar_pop(columns[i], columns[j]) * F.count("*")).alias(f"test_{i}_{j}")
            for i, j in index_pairs
        ),
    )

    def sum_prior_quarters(term: Column) -> Column:
        return F.sum(term).over(series.earlier)

    offsets = {
        f"off_{i}": mean_offset(F.expr(f"test_sum_{i} / test_n"), series.so_far)
        for i in range(len(columns))
    }
    train_cols = {
        f"train_{name}": sum_prior_quarters(F.col(f"test_{name}")) for name in agg_exprs
    }
    for i, j in index_pairs:
        comoment_cols = map(F.col, ("test_n", f"test_{i}_{j}", f"off_{i}", f"off_{j}"))
        train_cols[f"train_{i}_{j}"] = merge_comoments(
            *comoment_cols, sum_prior_quarters
        )
    return quarterly_stats.withColumns(offsets).withColumns(train_cols)


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _solve_normal_equations(df: DataFrame, n_features: int) -> DataFrame:
    """Solve the normal equations ``train_i_j`` for the weights ``w_i``; column ``n_features`` is the right-hand side.

    Uses Gaussian elimination on the upper triangle. Each pivot is a feature's residual sum of squares given
    the earlier features. If any pivot is near zero, the system is singular and all weights are null.
    """
    for k in range(n_features - 1):
        reduced_cols = {
            f"train_{i}_{j}": F.expr(
                f"train_{i}_{j} - try_divide(train_{k}_{i} * train_{k}_{j}, train_{k}_{k})"
            )
            for i in range(k + 1, n_features)
            for j in range(i, n_features + 1)
        }
        df = df.withColumns(reduced_cols)
    is_full_rank = " AND ".join(
        f"train_{k}_{k} > {_SINGULARITY_TOLERANCE} * train_squares_{k}"
        for k in range(n_features)
    )
    for k in reversed(range(n_features)):
        residual = " - ".join(
            [
                f"train_{k}_{n_features}",
                *(f"train_{k}_{j} * w_{j}" for j in range(k + 1, n_features)),
            ]
        )
        df = df.withColumn(
            f"w_{k}",
            F.expr(f"if({is_full_rank}, try_divide({residual}, train_{k}_{k}), NULL)"),
        )
    return df
