"""Epoch millisecond conversions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000

# The first millisecond of year 1 and the last millisecond of year 9999.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999


def is_in_timestamp_range(millis: Column) -> Column:
    """Check whether ``millis`` is within the supported timestamp range, years 1 to 9999."""
    return millis.between(_FIRST_MILLIS, _LAST_MILLIS)


def epoch_to_timestamp(millis: Column) -> Column:
    """Convert ``millis`` to a timestamp, truncated toward zero to whole seconds; null outside the timestamp range."""
    return F.when(
        is_in_timestamp_range(millis), F.timestamp_millis(millis - millis % 1000)
    )


def millis_of_day(millis: Column) -> Column:
    """Return the milliseconds elapsed since midnight UTC."""
    return F.pmod(millis, F.lit(DAY_MILLIS))


def epoch_to_date(millis: Column) -> Column:
    """Convert ``millis`` to a UTC date."""
    return F.date_from_unix_date(F.floor(millis / DAY_MILLIS).try_cast("int"))


def year_month(millis: Column) -> Column:
    """Return the UTC month of ``millis`` as a YYYYMM integer such as 202407, or 0 outside the timestamp range."""
    date = epoch_to_date(millis)
    return F.when(
        is_in_timestamp_range(millis), F.year(date) * 100 + F.month(date)
    ).otherwise(0)


def quarter_start(timestamp: Column) -> Column:
    """Return the first day of the UTC calendar quarter containing ``timestamp``."""
    return F.trunc(epoch_to_date(F.unix_millis(timestamp)), "quarter")
