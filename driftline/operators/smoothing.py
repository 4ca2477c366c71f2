"""Exponential moving averages (EMAs).

For span ``n`` the smoothing factor is ``a = 2 / (n + 1)``. The EMA is null for the first ``n - 1`` rows. At row
``n`` it is seeded with the mean of the non-null values so far; if there are none, the next non-null value seeds it.
A null row repeats the previous EMA; a value ``g`` rows after the previous one has weight ``a / ((1 - a)^g + a)``.

The EMA is recursive and cannot be expressed as a window function, so this is the only place
where market research runs Python on executors. Sorted rows are streamed one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import materialize
from driftline.operators.segments import SEGMENT, SegmentedFrame
from driftline.operators.series import BY_SYMBOL, SeriesSpec


def with_emas(
    df: DataFrame,
    spans: Mapping[str, int],
    series: SeriesSpec = BY_SYMBOL,
    column: str = "close",
    starts: Mapping[str, Column] | None = None,
    seed_with_mean: bool = True,
) -> DataFrame:
    """Add an EMA of ``column`` for each output name and span in ``spans``.

    To resume an earlier computation, ``starts`` maps each name to the EMA just before a series' first row.
    Where that seed is null the EMA restarts, beginning at the first value if ``seed_with_mean`` is false.
    """
    if any(span < 1 for span in spans.values()):
        raise ValueError("A span needs at least one row.")
    # The window forces Spark to keep each series in one partition; a repartition alone does not guarantee it.
    numbered_df = df.withColumns(
        {
            "_place": F.row_number().over(series.ordered),
            **(starts or _null_ema_seeds(spans)),
        }
    )
    sorted_df = numbered_df.sortWithinPartitions(*series.keys, series.order)
    compute_emas = _make_ema_function(column, dict(spans), seed_with_mean)
    return sorted_df.mapInArrow(compute_emas, sorted_df.schema.toNullable()).drop(
        "_place"
    )


def with_segmented_emas(
    segmented: SegmentedFrame,
    spans: Mapping[str, int],
    column: str = "close",
    starts: Mapping[str, Column] | None = None,
) -> SegmentedFrame:
    """Apply ``with_emas``, distributing each long series across tasks. ``column`` must have no nulls."""
    starts = starts or _null_ema_seeds(spans)

    def with_seeded_emas(df: DataFrame) -> DataFrame:
        segmented.require_segment_rows(max(spans.values()))
        seeds_df = materialize(_compute_segment_seeds(segmented, spans, column, starts))
        segment_seeds = {name: F.coalesce(name, starts[name]) for name in spans}
        df = segmented.join_segments(segmented.distribute(df), seeds_df)
        return with_emas(df, spans, segmented.within_segments, column, segment_seeds)

    return segmented.map(
        lambda df: with_emas(df, spans, segmented.series, column, starts),
        with_seeded_emas,
    )


def _null_ema_seeds(spans: Mapping[str, int]) -> dict[str, Column]:
    return dict.fromkeys(spans, F.expr("double(NULL)"))


def _compute_segment_seeds(
    segmented: SegmentedFrame,
    spans: Mapping[str, int],
    column: str,
    starts: Mapping[str, Column],
) -> DataFrame:
    """Compute each segment's seeds: the final EMA values of the previous segment.

    A first pass provisionally seeds every segment after the first with its own first value. The few per-segment
    summaries are then corrected in order: each final EMA shifts by the seed error times the seed's remaining weight,
    which is usually zero. A constant segment is recomputed instead, because there the recursion reaches a fixed
    point a few ULPs from the value, on the side it approached from, and that point has no closed form.
    """
    segment_spec = segmented.within_segments
    is_first_segment = F.col(SEGMENT) == 0
    first_value = F.first(column).over(segment_spec.so_far)
    provisional_seeds = {
        name: F.when(is_first_segment, starts[name]).otherwise(first_value)
        for name in spans
    }
    df = (
        segmented.distribute(segmented.long)
        .withColumns(provisional_seeds)
        .select(*segment_spec.keys, segment_spec.order, column, *spans)
    )
    provisional_df = with_emas(
        df, spans, segment_spec, column, {name: F.col(name) for name in spans}
    )
    summaries_df = provisional_df.groupBy(*segment_spec.keys).agg(
        F.count("*").alias("_length"),
        F.min_by(column, segment_spec.order).alias("_opening"),
        (F.min(column) == F.max(column)).alias("_is_flat"),
        *(F.max_by(name, segment_spec.order).alias(name) for name in spans),
    )
    schema = summaries_df.select(*segment_spec.keys, *spans).schema.toNullable()
    return summaries_df.groupBy(*segmented.series.keys).applyInArrow(
        _make_seed_propagator(segment_spec.keys, dict(spans)), schema
    )


def _make_seed_propagator(keys: tuple[str, ...], spans: Mapping[str, int]) -> Callable:
    """Build the executor closure that derives a series' seeds from provisional final EMAs. See ``_make_ema_function``."""

    def propagate_seeds(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SEGMENT)
        seed_table = summaries.select(keys)
        segments = summaries.to_pylist()
        for name, span in spans.items():
            seeds = [None, segments[0][name]]
            fixed_point = None
            for segment in segments[1:-1]:
                seed = seeds[-1]
                first_value = segment["_opening"]
                length = segment["_length"]
                if not segment["_is_flat"]:
                    final_ema = segment[name] + (1 - 2 / (span + 1)) ** length * (
                        seed - first_value
                    )
                elif fixed_point == (seed, first_value):
                    final_ema = seed
                else:
                    final_ema = (
                        pd.Series(np.r_[seed, np.full(length, first_value)])
                        .ewm(span=span, adjust=False)
                        .mean()
                        .iat[-1]
                    )
                    fixed_point = (seed, first_value) if final_ema == seed else None
                seeds.append(final_ema)
            seed_table = seed_table.append_column(
                name, pa.array(seeds[: len(segments)], pa.float64())
            )
        return seed_table

    return propagate_seeds


def _make_ema_function(
    column: str, spans: Mapping[str, int], seed_with_mean: bool
) -> Callable:
    """Build the ``mapInArrow`` function that replaces the seed in each ``spans`` column with the EMA.

    It is a closure so that executors do not need this package installed.
    """

    class EmaState:
        """The state of one EMA for one series, whose rows may span several batches."""

        def __init__(self, span: int, seed: float | None) -> None:
            self.span = span
            self.rows_to_seed = span if seed_with_mean and seed is None else 0
            self.seed_values = np.empty(0)
            # The latest EMA, followed by a NaN for every row since its last update.
            self.history = np.array([] if seed is None else [seed])

        def feed(self, values: np.ndarray) -> np.ndarray:
            sequence = np.concatenate(
                (self.history, self.seeded(values) if self.rows_to_seed else values)
            )
            emas = (
                pd.Series(sequence).ewm(span=self.span, adjust=False).mean().to_numpy()
            )
            if len(valid_indices := np.flatnonzero(~np.isnan(sequence))):
                self.history = np.concatenate(
                    (emas[-1:], sequence[valid_indices[-1] + 1 :])
                )
            return emas[-len(values) :]

        def seeded(self, values: np.ndarray) -> np.ndarray:
            warmup_values, remaining_values = np.split(values, [self.rows_to_seed])
            self.rows_to_seed -= len(warmup_values)
            seed_values = self.seed_values = np.concatenate(
                (self.seed_values, warmup_values[~np.isnan(warmup_values)])
            )
            warmup_output = np.full(len(warmup_values), np.nan)
            if not self.rows_to_seed and len(seed_values):
                warmup_output[-1] = seed_values[0] + np.mean(
                    seed_values - seed_values[0]
                )
            return np.concatenate((warmup_output, remaining_values))

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            row_numbers, values = batch["_place"].to_numpy(), batch[column].to_numpy(
                zero_copy_only=False
            )
            results = {name: np.empty(len(values)) for name in spans}
            for start, end in pairwise(
                sorted({0, *np.flatnonzero(row_numbers == 1), len(values)})
            ):
                if row_numbers[start] == 1:
                    states = {
                        name: EmaState(span, batch[name][start].as_py())
                        for name, span in spans.items()
                    }
                for name, state in states.items():
                    results[name][start:end] = state.feed(values[start:end])
            for name, result in results.items():
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    name,
                    pa.array(result, from_pandas=True),
                )
            yield batch

    return compute_emas
