"""Pad each symbol's time series to a common calendar.

Daily research uses row-based windows, so missing days need rows too. After padding, no symbol
has more rows than the calendar, even if its bars were stored more than once, so the daily
operators can process each symbol in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import collect_metrics, store_with_metrics
from driftline.functions.times import DAY_MILLIS
from driftline.operators.segments import number_rows
from driftline.operators.series import BY_SYMBOL, SeriesSpec
from driftline.session import segment_rows

# At 24 bytes per timestamp, a calendar of this length is 12 MB. Longer calendars use a shuffle join.
MAX_BROADCAST_TIMES = 500_000
# Distinct days are counted modulo this value to bound memory. Longer spans fall back to a row number lookup table.
_MAX_DAILY_SPAN = 65_536
# Target padded rows per task, in segments. The row count is skipped for panels too small to fill several tasks.
_SEGMENTS_PER_TASK = 5
_MAX_TASKS_WITHOUT_COUNT = 4
# Lookback rows assumed before each symbol's first bar when estimating the padded row count.
_TYPICAL_LOOKBACK = 64


class Calendar:
    """The distinct ``opentime`` values of a panel. Days on which no symbol has a row are excluded.

    A market that never closes has one timestamp per day, so timestamps and row numbers are converted
    arithmetically. Other calendars are numbered once and joined as a lookup table.

    ``series`` tells downstream operators how to repartition the padded symbols; see ``sized_for``.
    """

    def __init__(
        self, panel: DataFrame, metrics: Mapping[str, Any] | None = None
    ) -> None:
        metrics = metrics or collect_metrics(
            panel.select("opentime").distinct(), **_shape()
        )
        self.length: int = metrics["days"]
        self.series: SeriesSpec = BY_SYMBOL
        self._first_millis: int | None = metrics["first"]
        self._numbered: DataFrame | None = None
        if (
            not metrics["same_time_of_day"]
            or metrics["last"] - metrics["first"] != (self.length - 1) * DAY_MILLIS
        ):
            numbered, self.length = number_rows(
                panel.select("opentime").distinct(), F.col("opentime"), "_row"
            )
            self._numbered = (
                F.broadcast(numbered)
                if self.length <= MAX_BROADCAST_TIMES
                else numbered
            )

    @classmethod
    def storing(cls, panel: DataFrame) -> tuple[DataFrame, Calendar]:
        """Materialize ``panel`` to shared storage and derive its calendar in the same pass."""
        panel, metrics = store_with_metrics(
            panel, symbols=F.approx_count_distinct("symbol", 0.1), **_shape()
        )
        return panel, cls(panel, metrics).sized_for(panel, metrics["symbols"])

    def sized_for(self, panel: DataFrame, symbol_count: int) -> Calendar:
        """Return this calendar with enough ``series`` tasks to pad a ``panel`` of about ``symbol_count`` symbols.

        Spark sizes tasks by compressed input bytes, but padding, windows and stacked signals expand the data within a
        task, and each sort holds all of the task's rows. The task count is therefore based on the padded row count.
        """
        spark = panel.sparkSession
        rows_per_task = _SEGMENTS_PER_TASK * segment_rows(spark)
        cores = spark.sparkContext.defaultParallelism
        if symbol_count * self.length <= _MAX_TASKS_WITHOUT_COUNT * rows_per_task:
            return self
        first_bars = self._with_row(
            panel.groupBy("symbol").agg(F.min("opentime").alias("opentime"))
        )
        padded_count = F.expr(
            f"sum({self.length + 1} - greatest(_row - {_TYPICAL_LOOKBACK}, 1))"
        )
        task_waves = math.ceil(
            (collect_metrics(first_bars, rows=padded_count)["rows"] or 0)
            / (rows_per_task * cores)
        )
        resized = copy(self)
        resized.series = replace(self.series, tasks=task_waves * cores)
        return resized

    def align(self, panel: DataFrame) -> DataFrame:
        """Return one row per symbol and calendar timestamp. Padding rows have null values and ``has_bar`` false."""
        return self.pad(panel, lead_in=self.length).drop("_is_first")

    def pad(self, panel: DataFrame, lead_in: int = 0) -> DataFrame:
        """Pad like ``align``, but add at most ``lead_in`` rows before each symbol's first bar.

        Most padding precedes a symbol's listing. An operator that counts no more than ``lead_in``
        rows from the start of a series gives the same result without the earlier padding.
        Each bar is exploded into its own row and the padding rows up to the next bar.
        """
        value_columns = [
            f"`{name}`" for name in panel.columns if name not in ("symbol", "opentime")
        ]
        spans = self.series.distribute(self._with_row(panel)).selectExpr(
            "symbol",
            *value_columns,
            "_row AS _bar_row",
            f"if(lag(_row) {BY_SYMBOL.over} IS NULL, greatest(_row - {lead_in}, 1), NULL) AS _start_row",
            f"lead(_row, 1, {self.length + 1}) {BY_SYMBOL.over} AS _next_bar_row",
        )
        exploded = spans.selectExpr(
            "*",
            "explode(sequence(coalesce(_start_row, _bar_row), _next_bar_row - 1)) AS _row",
        )
        return self._with_time(exploded).selectExpr(
            "symbol",
            "opentime",
            *(
                f"if(_row = _bar_row, {column}, NULL) AS {column}"
                for column in value_columns
            ),
            "_row = _bar_row AS has_bar",
            "_row <=> _start_row AS _is_first",
        )

    def complete(
        self, padded: DataFrame, columns: Sequence[str], per_symbol: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``columns`` from a ``pad`` result and restore the leading rows that it omitted.

        Columns are null in the restored rows, except those in ``per_symbol``, which are backfilled.
        """
        exploded = self._with_row(padded).selectExpr(
            "symbol",
            *(f"`{name}`" for name in columns),
            "_row AS _own_row",
            "explode(sequence(if(_is_first, 1, _row), _row)) AS _row",
        )
        value_exprs = (
            f"if(_row = _own_row OR {name in per_symbol}, `{name}`, NULL) AS `{name}`"
            for name in columns
        )
        return self._with_time(exploded).selectExpr("symbol", "opentime", *value_exprs)

    def with_inner_flag(
        self, df: DataFrame, name: str, first: int, last: int
    ) -> DataFrame:
        """Add boolean column ``name``, false for the calendar's leading ``first`` and trailing ``last`` timestamps."""
        is_inner = F.col("_row").between(first + 1, self.length - last)
        return self._with_row(df).withColumn(name, is_inner).drop("_row")

    def _with_row(self, df: DataFrame) -> DataFrame:
        """Add ``_row``, the one-based position of ``opentime`` in the calendar."""
        if self._numbered is not None:
            return df.join(self._numbered, "opentime")
        return df.selectExpr(
            "*",
            f"(unix_millis(opentime) - {self._first_millis}) DIV {DAY_MILLIS} + 1 AS _row",
        )

    def _with_time(self, df: DataFrame) -> DataFrame:
        """Add the ``opentime`` for calendar position ``_row``."""
        if self._numbered is not None:
            return df.join(self._numbered, "_row")
        return df.selectExpr(
            "*",
            f"timestamp_millis({self._first_millis} + (_row - 1) * {DAY_MILLIS}) AS opentime",
        )


def _shape() -> dict[str, Column]:
    """Return the aggregates used to check whether a panel has exactly one timestamp per day, with no gaps."""
    millis = "unix_millis(opentime)"
    return {
        "first": F.expr(f"min({millis})"),
        "last": F.expr(f"max({millis})"),
        "same_time_of_day": F.expr(
            f"min(pmod({millis}, {DAY_MILLIS})) = max(pmod({millis}, {DAY_MILLIS}))"
        ),
        "days": F.expr(
            f"size(collect_set(pmod(floor({millis} / {DAY_MILLIS}), {_MAX_DAILY_SPAN})))"
        ),
    }
