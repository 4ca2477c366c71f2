from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftline.llm.bloom import BloomFilter


def hashes(spark, start: int, stop: int):
    return spark.range(start, stop).select("id", F.xxhash64("id").alias("hash"))


@pytest.mark.parametrize(
    ("max_bytes", "false_share"), [(1 << 20, 0.001), (48_000, 0.01)]
)
def test_no_false_negatives_and_low_false_positive_rate(spark, max_bytes, false_share):
    bloom = BloomFilter.of(hashes(spark, 0, 20_000), 20_000, max_bytes)
    candidates = bloom.probe(hashes(spark, 0, 220_000)).filter("suspect")
    true_positives, false_positives = candidates.select(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and false_positives < false_share * 200_000
    assert bloom.table.select(F.sum(8 * F.size("cells"))).first()[0] <= max_bytes


def test_empty_filter_matches_nothing(spark):
    probed = BloomFilter.of(hashes(spark, 0, 0), 0, 0).probe(hashes(spark, 0, 10))
    assert [row.suspect for row in probed.collect()] == [False] * 10
