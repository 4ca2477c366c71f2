"""Aggregate statistics that return null for too few values, constant values, or values whose squares overflow."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.numbers import finite_or_null, nan_to_null

# Crypto trades every day, so volatility is annualized by sqrt(365). By convention, Sharpe
# ratios and forecast positions round this factor to the nearest integer.
SQRT_DAYS_PER_YEAR = math.sqrt(365)
ANNUAL_FACTOR = 19.0

MIN_CORRELATION_PAIRS = 3


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values.

    Standard deviation is unreliable here: merging partial aggregates of equal values adds floating-point error.
    """
    return F.min(value) < F.max(value)


def sharpe_ratio(pnl: Column, factor: float = ANNUAL_FACTOR) -> Column:
    """Return the mean divided by the sample standard deviation, scaled by ``factor``, with no risk-free rate."""
    return F.when(
        has_multiple_values(pnl),
        F.try_divide(F.avg(pnl), finite_or_null(F.stddev_samp(pnl))) * factor,
    )


def moment_aggregates(col_name: str) -> list[Column]:
    """Return partial aggregates that can be merged to compute the Sharpe ratio of any union of groups."""
    return [
        F.count(col_name).alias("count"),
        F.sum(col_name).alias("total"),
        (F.var_pop(col_name) * F.count(col_name)).alias("spread"),
        F.min(col_name).alias("least"),
        F.max(col_name).alias("greatest"),
    ]


def mean_offset(mean: Column, cumulative_window: WindowSpec) -> Column:
    """Return a group's ``mean`` minus the first group's mean, for use in ``merge_comoments``."""
    return mean - F.first(mean, ignorenulls=True).over(cumulative_window)


def merge_comoments(
    count: Column,
    comoment: Column,
    offset_x: Column,
    offset_y: Column,
    sum_fn: Callable[[Column], Column] = F.sum,
) -> Column:
    """Merge the co-moments (sums of products of deviations from the means) of the groups that ``sum_fn`` sums over.

    Each group supplies its own co-moment, and its means as offsets from a shared reference point close to them.
    Raw sums of squares would suffer catastrophic cancellation when the values are nearly constant.
    """
    correction = F.try_divide(
        sum_fn(count * offset_x) * sum_fn(count * offset_y), sum_fn(count)
    )
    return sum_fn(comoment + count * offset_x * offset_y) - correction


def merge_moments(window: WindowSpec | None = None) -> dict[str, Column]:
    """Return named aggregates that merge ``moment_aggregates`` rows having an ``offset``, over ``window`` if given."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    offset = F.col("offset")
    return {
        "count": apply_window(F.sum("count")),
        "total": apply_window(F.sum("total")),
        "spread": merge_comoments(
            F.col("count"),
            F.col("spread"),
            offset,
            offset,
            lambda term: apply_window(F.sum(term)),
        ),
        "least": apply_window(F.min("least")),
        "greatest": apply_window(F.max("greatest")),
    }


def sharpe_from_moments() -> Column:
    """Return the mean over the sample standard deviation of a ``moment_aggregates`` row; null for constant values."""
    stddev = finite_or_null(F.expr("sqrt(spread / (count - 1))"))
    return F.when(
        F.expr("least < greatest"), F.try_divide(F.expr("total / count"), stddev)
    )


def annualized_stddev(daily_values: Column) -> Column:
    """Return the annualized sample standard deviation of daily values."""
    return finite_or_null(F.stddev_samp(daily_values)) * SQRT_DAYS_PER_YEAR


def pearson(x: Column, y: Column) -> Column:
    """Return Pearson's r over complete pairs; null if there are fewer than three or either variable is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = nan_to_null(
        F.try_divide(
            F.covar_pop(x, y), finite_or_null(F.stddev_pop(x) * F.stddev_pop(y))
        )
    )
    clipped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return F.when(
        (F.count(x) >= MIN_CORRELATION_PAIRS)
        & has_multiple_values(x)
        & has_multiple_values(y),
        clipped_r,
    )


def pearson_p_value(r: Column, pair_count: Column) -> Column:
    """Return the two-sided t-test p-value for a correlation ``r`` over ``pair_count`` pairs."""
    half_dof, r_squared = (pair_count - 2) / 2, r * r
    # For very small r, 1 - r^2 loses precision, so evaluate the complementary tail instead.
    return F.when(
        r_squared < 1 / (F.abs(half_dof) + 2),
        1 - _regularized_beta(r_squared, F.lit(0.5), half_dof),
    ).when(r.isNotNull(), _regularized_beta(1 - r_squared, half_dof, F.lit(0.5)))


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Commons Math, which ships with Spark."""
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.java_method(*method, x, a, b).cast("double")
