"""Numeric parsing and arithmetic that return null for undefined results."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_double(col_name: str) -> Column:
    """Parse the named column as a double; null unless it is a finite decimal number in ASCII digits.

    A sign, an exponent and surrounding spaces are allowed. A plain cast is too permissive, and a regex
    would double the cost. Instead, require a first character that can start a number, reject ``x`` to rule out
    hexadecimal, and append the type suffix ``d``, which the cast only accepts directly after a number.
    """
    trimmed_sql = f"trim(`{col_name}`)"
    may_be_decimal = f"{trimmed_sql} >= '+' AND {trimmed_sql} < ':' AND NOT contains({trimmed_sql}, 'x') AND NOT contains({trimmed_sql}, 'X')"
    return finite_or_null(
        F.expr(f"if({may_be_decimal}, try_cast({trimmed_sql} || 'd' AS double), NULL)")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.nullif(F.nullif(nan_to_null(value), F.lit(math.inf)), F.lit(-math.inf))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def simple_return(price: Column, earlier_price: Column) -> Column:
    """Return the relative change from ``earlier_price`` to ``price``, or null if ``earlier_price`` is zero."""
    return finite_or_null(F.try_divide(price, earlier_price) - 1)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to the range ``[-limit, limit]``.

    Null and NaN return null, whereas ``least`` and ``greatest`` alone would turn them into one of the bounds.
    """
    return F.when(
        value <= math.inf, F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))
    )


def range_position(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``value``: 0 at ``low``, 1 at ``high``, null if they are equal."""
    return nan_to_null(F.try_divide(value - low, high - low))


def quote_volume(close: Column, volume: Column) -> Column:
    """Return the traded value in the quote asset. Uses doubles, since decimals would round small products away."""
    return close * volume
