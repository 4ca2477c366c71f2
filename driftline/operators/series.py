"""Partitioning, ordering and window specs for the series in a long-format table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys that identify a series and the column that orders it.

    All windows of one ``SeriesSpec`` share a single shuffle and sort, and each series is processed by
    one task. If series lengths may be heavily skewed, use ``segments.split``.
    ``tasks`` is the number of partitions that ``distribute`` creates.
    """

    keys: tuple[str, ...]
    order: str = "opentime"
    tasks: int | None = None

    def by(self, *keys: str) -> SeriesSpec:
        """Return a copy with ``keys`` appended to the partition keys."""
        return SeriesSpec((*self.keys, *keys), self.order, self.tasks)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by series into ``tasks`` partitions before windowing. If unset, leave partitioning to Spark."""
        return df.repartition(self.tasks, *self.keys) if self.tasks else df

    @cached_property
    def ordered(self) -> WindowSpec:
        """The ascending window for ranking functions, ``lag`` and ``lead``."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @cached_property
    def over(self) -> str:
        """The ``ordered`` window as a SQL ``OVER`` clause."""
        return f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in self.keys)} ORDER BY `{self.order}`)"

    @cached_property
    def newest_first(self) -> WindowSpec:
        """The descending window for ranking from the latest row."""
        return Window.partitionBy(*self.keys).orderBy(F.desc(self.order))

    @cached_property
    def earlier(self) -> WindowSpec:
        """The window over all rows before the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def so_far(self) -> WindowSpec:
        """The cumulative window, up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def whole(self) -> WindowSpec:
        """The unbounded window over the entire series, including later rows."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


BY_SYMBOL = SeriesSpec(("symbol",))
BY_PAIR_AND_INTERVAL = SeriesSpec(("symbol", "bar_interval"))


def is_inner_row(
    leading_rows: int, trailing_rows: int, series: SeriesSpec = BY_SYMBOL
) -> Column:
    """Return whether a row is outside the first ``leading_rows`` and last ``trailing_rows`` rows of its series."""
    row_number = F.row_number().over(series.ordered)
    return (row_number > leading_rows) & (
        row_number <= F.count("*").over(series.whole) - trailing_rows
    )


def trim_rows(
    df: DataFrame, leading_rows: int, trailing_rows: int, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Drop the first ``leading_rows`` and last ``trailing_rows`` rows of each series."""
    return (
        df.withColumn("_inner", is_inner_row(leading_rows, trailing_rows, series))
        .filter("_inner")
        .drop("_inner")
    )


def get_latest_rows(
    df: DataFrame, limit: int, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return the latest ``limit`` rows of each series, with a ``recency`` rank starting at 1.

    For limits up to 1000, Spark also applies the limit before the shuffle, so long series are cheap.
    """
    return df.withColumn("recency", F.row_number().over(series.newest_first)).filter(
        F.col("recency") <= limit
    )
