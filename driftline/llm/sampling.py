"""Deterministic, size-bounded stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.texts import TextBatch


@dataclass(frozen=True)
class LabelledSample:
    """Distinct labelled texts. ``weights`` have mean 1 and correct for the sample's class balancing."""

    texts: TextBatch
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame | None, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample up to ``max_rows`` untruncated texts totalling at most ``max_bytes``, with an equal budget per label.

    ``docs`` must have a ``text`` column. ``label`` is joined from ``labels`` on ``doc_id``, or read from ``docs`` if
    ``labels`` is None. Rows with a null in any of these columns are excluded, and texts are deduplicated. Sampling is
    deterministic by text hash. Only hashes and sizes are shuffled; the sampled texts are fetched in a second scan.
    """
    text_hash = F.xxhash64("text").alias("draw")
    size = F.octet_length("text").alias("size")
    if labels is None:
        candidates = docs.select(text_hash, size, "label")
    else:
        candidates = docs.select("doc_id", text_hash, size).join(
            labels.select("doc_id", "label").distinct(), "doc_id"
        )
    candidates = stored(
        candidates.filter(f"label IS NOT NULL AND size <= {max_bytes}")
        .select("draw", "size", "label")
        .distinct()
    )

    totals = candidates.groupBy("label").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    totals = totals.limit(max_rows + 1).toArrow()
    if len(totals) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold one of each label.")
    budget_ratios = np.maximum(
        totals["rows"].to_numpy() / max_rows, totals["bytes"].to_numpy() / max_bytes
    ) * len(totals)
    sampling_rates = pa.table(
        {"label": totals["label"], "rate": 1 / np.maximum(budget_ratios, 1)}
    )

    # Sample texts whose key is at most 1. This can slightly exceed the budget, in which case the largest keys are dropped.
    sampling_key = (F.col("draw") / 2.0**64 + 0.5) / F.col("rate")
    spark = docs.sparkSession
    keyed_candidates = candidates.join(
        F.broadcast(spark.createDataFrame(sampling_rates)), "label"
    ).withColumn("place", sampling_key)
    sampled_hashes = (
        keyed_candidates.filter("place <= 1")
        .orderBy("place", "label")
        .limit(max_rows)
        .toArrow()
    )
    sampled_hashes = sampled_hashes.filter(
        np.cumsum(sampled_hashes["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )

    sampled_docs = docs.select(text_hash, "text").join(
        F.broadcast(spark.createDataFrame(sampled_hashes)), "draw"
    )
    sample = sampled_docs.select("draw", "label", "rate", "text").distinct().toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    weights = 1 / sample["rate"].to_numpy()
    return LabelledSample(
        TextBatch.of(sample["text"]),
        sample["label"].to_numpy(),
        weights * len(weights) / max(weights.sum(), 1),
    )
