"""Test that segmenting a long series changes only the partitioning, not the results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.operators import evaluation, segments
from driftline.operators.forecasts import (
    with_band_forecasts,
    with_crossover,
    with_segmented_crossover,
)
from driftline.operators.indicators import with_returns
from driftline.operators.segments import SEGMENT, SegmentedFrame, number_rows, split
from driftline.operators.series import BY_SYMBOL
from driftline.plans import spot_studies
from driftline.session import SEGMENT_ROWS_SETTING, session_settings
from tests.market import random_walk
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows


@pytest.fixture
def closes(spark):
    """A long series with widely spaced dense bursts and an outlier, plus a constant series and a short one."""
    times = [
        burst * 10**9 + step for burst in range(7) for step in range(burst * 70 + 1)
    ]
    rows = [
        ("long", time, close) for time, close in zip(times, random_walk(1, len(times)))
    ]
    rows[300] = (*rows[300][:2], 1e9)
    rows += [("constant", time, 0.1) for time in range(401)] + [
        ("short", time, time + 1.0) for time in range(3)
    ]
    return make_df(spark, rows, "symbol string, opentime bigint, close double")


@pytest.fixture
def segmented(closes, short_segments) -> SegmentedFrame:
    result = split(closes, BY_SYMBOL)
    assert result.long is not None
    return result


def get_segment_sizes(spark, num_rows: int) -> list[int]:
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS symbol", "id * id AS opentime"
    )
    sizes_df = split(df, BY_SYMBOL).long.groupBy(SEGMENT).count().orderBy(SEGMENT)
    return [size for _, size in collect_rows(sizes_df)]


def test_short_series_are_not_split(closes):
    assert split(closes, BY_SYMBOL).long is None


def test_hot_key_is_split_evenly_regardless_of_density(spark):
    with session_settings(spark, {SEGMENT_ROWS_SETTING: "4000"}):
        sizes = get_segment_sizes(spark, 300_000)
    assert sum(sizes) == 100_000
    assert all(2000 < size < 6000 for size in sizes[:-1])


def test_segment_size_grows_to_respect_max_marks_per_series(
    spark, short_segments, monkeypatch
):
    monkeypatch.setattr(
        segments, "MAX_MARKS_PER_SERIES", 10 * segments.MIN_SEGMENT_ROWS
    )
    sizes = get_segment_sizes(spark, 60_000)
    assert sum(sizes) == 20_000
    assert 8 <= len(sizes) <= 12


def test_bounded_windows_span_segment_boundaries(closes, segmented):
    def compute_forecasts(df, series):
        return with_band_forecasts(
            with_returns(df, series), {"breakout": 60}, {"bollinger": 30}, series
        )

    expected = compute_forecasts(closes, BY_SYMBOL)
    assert_same_rows(
        segmented.with_overlap(compute_forecasts, before=59, after=1).rows.select(
            *expected.columns
        ),
        expected,
    )


def test_window_longer_than_segment_raises(segmented):
    with pytest.raises(ValueError, match="min_segment_rows"):
        segmented.with_overlap(with_returns, before=500)


def test_running_aggregates_span_segment_boundaries(closes, segmented):
    value = F.expr("if(opentime % 7 = 0 AND opentime > 3e9, close, NULL)")
    agg_funcs = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
    expected = closes.withColumns(
        {
            name: agg_func(value).over(BY_SYMBOL.so_far)
            for name, agg_func in agg_funcs.items()
        }
    )
    actual = segmented.with_running(**{name: (name, value) for name in agg_funcs}).rows
    assert_same_rows(actual.select(*expected.columns), expected)


def test_emas_span_segment_boundaries(closes, segmented):
    columns = ["symbol", "opentime", "ema_fast", "ema_slow", "forecast"]
    expected = with_crossover(closes, look_ahead=False).select(*columns)
    assert_same_rows(
        with_segmented_crossover(segmented).rows.select(*columns), expected
    )


def test_segments_are_not_broadcast_above_limit(
    spark, closes, short_segments, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_BROADCAST_SEGMENTS", 3)
    monkeypatch.setattr(segments, "CUTS_PER_PAGE", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = (
            split(closes, BY_SYMBOL, is_stored=True)
            .with_running(place=("count", F.col("close")))
            .rows
        )
        assert_same_rows(
            actual, closes.withColumn("place", F.row_number().over(BY_SYMBOL.ordered))
        )
        # The left joins may broadcast: they look up the hot keys, a list with at most one row per task.
        assert all(
            "LeftOuter" in line
            for line in get_physical_plan(actual).splitlines()
            if "BroadcastHashJoin" in line
        )


def test_drawdown_spans_multiple_segments(spark, short_segments):
    pnl = [1.0] * 200 + [-0.5, 0.25] * 600 + [2.0] * 300
    df = make_df(
        spark,
        [("A", *row) for row in enumerate(pnl)],
        "symbol string, opentime int, pnl double",
    )
    summary_df = evaluation.segmented_performance(split(df, BY_SYMBOL))
    equity = np.cumsum(pnl)
    sharpe = np.mean(pnl) / np.std(pnl, ddof=1)
    max_drawdown = np.max(np.maximum.accumulate(equity) - equity)
    assert_same_rows(summary_df, [("A", len(pnl), equity[-1], sharpe, max_drawdown)])


@pytest.mark.parametrize(
    ("job", "parameters"),
    [
        (spot_studies.spot_breakout_summary, {"lookback": 130}),
        (spot_studies.spot_decile_returns, {"slow": 150}),
    ],
)
def test_jobs_use_larger_segments_for_longer_lookbacks(
    spark, awkward_dir, job, parameters
):
    unsegmented_rows = collect_rows(job(spark, awkward_dir, **parameters))
    with session_settings(spark, {SEGMENT_ROWS_SETTING: "100"}):
        assert_same_rows(job(spark, awkward_dir, **parameters), unsegmented_rows)


def test_row_numbers_are_consecutive(spark, short_segments):
    names = [f"name {number}" for number in random.Random(1).sample(range(10**6), 1000)]
    numbered_df, row_count = number_rows(
        make_df(spark, zip(names), "name string"), F.col("name"), "position"
    )
    assert row_count == 1000
    assert_same_rows(
        numbered_df,
        [(name, position) for position, name in enumerate(sorted(names), 1)],
    )
