"""URL filtering with allow/block rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files

import numpy as np
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.arrays import mix64
from driftline.llm.columns import apply_text_kernel, lower_ascii
from driftline.llm.linear import LinearModel, SparseRows, fit_logistic, sigmoid
from driftline.llm.sampling import labelled_sample
from driftline.llm.texts import TextBatch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HASH_BITS = 18
_NGRAM_BYTES = (3, 4, 5)
# These characters cannot appear in a host or path, so they are safe to use as delimiters.
_HOST_EDGE, _PATH_EDGE = "?", "#"


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the matching ``rule`` and ``verdict`` (null if no rule matches).

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. ``rules`` maps patterns like ``example.com/en/`` to ``allow`` or
    ``block``. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by the longer host.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    ranked = sorted(rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0])))
    null_str = F.lit(None).cast("string")
    return (
        pages.withColumns({"host": lower_ascii(host), "path": path})
        .withColumn(
            "rule",
            F.coalesce(
                *(F.when(_matches_rule(rule), rule) for rule in ranked), null_str
            ),
        )
        .withColumn(
            "verdict",
            F.coalesce(
                *(F.when(F.col("rule") == rule, rules[rule]) for rule in ranked),
                null_str,
            ),
        )
    )


def load_seed_labels(spark: SparkSession) -> DataFrame:
    """Load a small seed training set of ``url`` and ``verdict``, for use until a curated one is available.

    The URLs are handwritten and use the reserved example domains. Gambling, pharmacy and loan spam, adult sites,
    piracy and phishing are labelled ``block``; ordinary sites are labelled ``allow``.
    """
    with (files("driftline.llm") / "labelled_urls.csv").open("rb") as csv_file:
        return spark.createDataFrame(csv.read_csv(csv_file))


def fit_url_filter(
    labelled: DataFrame, max_rows: int = 5000, max_bytes: int = 1 << 20
) -> LinearModel:
    """Train a logistic regression URL classifier on a table of ``url`` and ``verdict``.

    Training uses a ``labelled_sample`` limited by ``max_rows`` and ``max_bytes``. Rows whose verdict is neither
    ``allow`` nor ``block`` are ignored. If no rows remain, the model allows every URL.
    """
    valid = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", F.col("verdict").alias("label")
    )
    sample = labelled_sample(
        apply_rules(valid, {}).withColumn("text", _delimited_host_and_path()),
        None,
        max_rows,
        max_bytes,
    )
    return fit_logistic(
        _extract_features(sample.texts), sample.labels == BLOCK, 1 << _HASH_BITS
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: LinearModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``apply_rules`` columns and ``block_score``, the predicted probability that the URL should be blocked.

    If no rule matches, the verdict is ``block`` for a score above ``threshold`` and ``allow`` otherwise. Null and
    unparseable URLs are scored as an empty host and path. Duplicate rows are preserved, existing columns with these
    names are overwritten, and empty input yields empty output.
    """

    def score_batch(texts: TextBatch) -> list[np.ndarray]:
        return [sigmoid(model.margins(_extract_features(texts))[:, 0])]

    scored = apply_text_kernel(
        apply_rules(pages, rules),
        score_batch,
        "block_score double",
        _delimited_host_and_path(),
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(
        slash + path
    )


def _delimited_host_and_path() -> Column:
    return F.concat(
        F.lit(_HOST_EDGE),
        "host",
        F.lit(_HOST_EDGE + _PATH_EDGE),
        "path",
        F.lit(_PATH_EDGE),
    )


def _extract_features(urls: TextBatch) -> SparseRows:
    """Extract hashed n-grams from delimited hosts and paths, treating host and path n-grams as separate features."""
    path_starts = np.flatnonzero(urls.data == ord(_PATH_EDGE))[::2]
    parts = TextBatch(
        urls.data, np.sort(np.concatenate([urls.offsets, path_starts]))
    ).lower()
    features = (
        (part >> 1, mix64(ngrams) + (part & 1).view(np.uint64))
        for part, ngrams in map(parts.ngrams, _NGRAM_BYTES)
    )
    return SparseRows.indicators(len(urls), features, _HASH_BITS).normalized()
