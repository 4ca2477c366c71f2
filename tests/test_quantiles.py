from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from driftline.operators.quantiles import (
    BucketSpec,
    compute_quantile_edges,
    with_bucket,
    with_bucket_by_rank,
)
from tests.support import assert_same_rows, make_df

_rng = random.Random(3)
GROUPS = {
    "capped": [max(-20.0, min(20.0, _rng.gauss(0, 30))) for _ in range(901)],
    "few values": [float(_rng.randrange(4)) for _ in range(57)],
    "whole ranks": [float(value) for value in range(31)],
    "two": [1.0, 2.0],
    "lone": [5.0],
    "constant": [0.0, -0.0] * 150,
    "mostly tied": [1.0] * 95 + [2.0, 3.0],
}


@pytest.fixture
def grouped(spark):
    rows = [(group, value) for group, values in GROUPS.items() for value in values]
    return make_df(spark, rows, "g string, x double")


def reference_edges(values: list[float], num_buckets: int) -> list[Fraction]:
    sorted_values = [Fraction(value) for value in sorted(values)]
    ranks = [
        Fraction(j * (len(values) - 1), num_buckets) for j in range(num_buckets + 1)
    ]
    return [
        sorted_values[int(rank)]
        + (sorted_values[math.ceil(rank)] - sorted_values[int(rank)]) * (rank % 1)
        for rank in ranks
    ]


def reference_buckets(
    values: list[float], num_buckets: int, merge_equal_edges: bool
) -> list[int | None]:
    edges = (
        set(reference_edges(values, num_buckets))
        if merge_equal_edges
        else reference_edges(values, num_buckets)
    )
    return [
        max(sum(edge < value for edge in edges) - 1, 0) if len(edges) > 1 else None
        for value in values
    ]


@pytest.mark.parametrize("bucket", [with_bucket, with_bucket_by_rank])
@pytest.mark.parametrize(("parts", "merge"), [(10, True), (4, False)])
def test_bucket_assignments_match_reference(
    grouped, short_segments, bucket, parts, merge
):
    expected = [
        (group, *pair)
        for group, values in GROUPS.items()
        for pair in zip(values, reference_buckets(values, parts, merge))
    ]
    assert_same_rows(
        bucket(grouped, "x", ["g"], BucketSpec("bucket", parts, merge)), expected
    )


def test_quantile_edges_are_exact_across_segments(grouped, short_segments):
    expected = [
        (group, [float(edge) for edge in reference_edges(values, 7)])
        for group, values in GROUPS.items()
    ]
    assert_same_rows(compute_quantile_edges(grouped, "x", ["g"], 7), expected, 1e-14)


def test_ties_at_forecast_caps_reduce_bucket_count(spark):
    forecasts = make_df(spark, zip([-20] * 4 + [0, 5] + [20] * 4), "x double")
    buckets = with_bucket(
        forecasts, "x", [], BucketSpec("bucket", 4, merge_equal_edges=True)
    )
    assert_same_rows(buckets.groupBy("bucket").count(), [(0, 5), (1, 5)])
