"""Document quality classification with NBSVM, an SVM on Naive Bayes features (Wang and Manning, 2012).

Each document is represented by binary word and word-shape n-gram features. Shape features detect low-quality text
regardless of vocabulary. Each feature is scaled by its log-count ratio between good and bad documents, and a linear
model is fitted with hinge loss. Long texts are scored per passage, so the score reflects the bulk of the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.arrays import mix64
from driftline.llm.columns import apply_text_kernel
from driftline.llm.linear import (
    LinearModel,
    SparseRows,
    fit_linear_svm,
    fit_platt_scaling,
    sigmoid,
)
from driftline.llm.sampling import labelled_sample
from driftline.llm.texts import TextBatch, WordSpans

_HASH_BITS = 20
_WORD_ORDER, _SHAPE_ORDER = 2, 4
# Minimum document frequency. Rarer n-grams only memorize training documents and do not generalize.
_MIN_DOCUMENTS = 3
_FOLDS = 3
# Binary features do not capture how much of a text is bad, so long texts use the mean margin over passages of this size.
_PASSAGE_BYTES = 4096

_CHAR_CLASSES = {
    string.ascii_lowercase: "a",
    string.ascii_uppercase: "A",
    string.digits: "0",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                ord(symbol)
                for chars, symbol in _CHAR_CLASSES.items()
                if chr(code) in chars
            ),
            code,
        )
        for code in range(128)
    ]
    + [ord("a")] * 128,
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: log-count ratios, a linear SVM, and Platt scaling parameters that map margins to probabilities."""

    ratios: np.ndarray
    machine: LinearModel
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: SparseRows) -> np.ndarray:
        return self.machine.margins(features.scaled(self.ratios).normalized())

    def scores(self, texts: TextBatch) -> np.ndarray:
        margins = texts.mean_over_passages(
            lambda passages: self.margins(ngram_indicators(passages)), _PASSAGE_BYTES
        )
        return sigmoid(self.slope * margins[:, 0] + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a quality classifier on the documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad).

    Training uses a ``labelled_sample`` capped at ``max_rows`` and ``max_bytes``. Scores are calibrated on out-of-fold
    margins. With no labelled text, every score is 0.5; with only one class, every score is biased towards that
    class.
    """
    sample = labelled_sample(
        docs, labels.filter(F.col("label").isin(0, 1)), max_rows, max_bytes
    )
    features = SparseRows.stack(map(ngram_indicators, sample.texts.chunks()))
    is_good = sample.labels == 1
    model = _fit_nbsvm(features, is_good, cost)
    margins = model.margins(features) * (is_good.any() and not is_good.all())
    if min(is_good.sum(), (~is_good).sum()) >= _FOLDS * _MIN_DOCUMENTS:
        folds = np.where(is_good, is_good.cumsum(), (~is_good).cumsum()) % _FOLDS
        for held_out in (folds == fold for fold in range(_FOLDS)):
            margins[held_out] = _fit_nbsvm(
                features[~held_out], is_good[~held_out], cost
            ).margins(features[held_out])
    return QualityModel(
        model.ratios,
        model.machine,
        *fit_platt_scaling(margins[:, 0], is_good, sample.weights),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is good, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, so duplicates get the same score. Null text is treated as empty and scored by the
    model's bias. Existing columns with these names are replaced. Empty input returns an empty DataFrame.
    """
    scored = apply_text_kernel(
        docs, lambda texts: [model.scores(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all input columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("whole"))
    return (
        score_quality(packed, model, threshold)
        .filter("predicted = 1")
        .select("whole.*")
    )


def ngram_indicators(texts: TextBatch) -> SparseRows:
    """Return binary features for the hashed word and word-shape n-grams of each text."""
    words = texts.words()
    text_indices = words.owners
    hashes = words.hashes()
    features = [
        *_hash_ngrams(text_indices, hashes, _WORD_ORDER),
        *_hash_ngrams(text_indices, _word_shapes(words, hashes), _SHAPE_ORDER),
    ]
    return SparseRows.indicators(len(texts), features, _HASH_BITS)


def log_count_ratios(features: SparseRows, is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative frequency in good versus bad documents."""
    counts = np.stack(
        [
            features.column_totals(class_mask, 1 << _HASH_BITS)
            for class_mask in (is_good, ~is_good)
        ]
    )
    is_frequent = counts.sum(axis=0) >= min(
        _MIN_DOCUMENTS, max(min(is_good.sum(), (~is_good).sum()) // _MIN_DOCUMENTS, 1)
    )
    frequencies = (counts[:, is_frequent] + 1) / (counts[:, is_frequent] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(len(is_frequent), np.float32)
    ratios[is_frequent] = np.log(frequencies[0] / frequencies[1])
    return ratios


def _fit_nbsvm(features: SparseRows, is_good: np.ndarray, cost: float) -> QualityModel:
    ratios = log_count_ratios(features, is_good)
    signs = np.where(is_good, 1.0, -1.0)[:, None]
    return QualityModel(
        ratios,
        fit_linear_svm(features.scaled(ratios).normalized(), signs, len(ratios), cost),
    )


def _hash_ngrams(
    text_indices: np.ndarray, tokens: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ngrams = tokens
    for offset in range(max_order):
        within_text = text_indices[offset:] == text_indices[: len(ngrams)]
        yield text_indices[offset:][within_text], ngrams[within_text]
        ngrams = mix64(ngrams[:-1]) + tokens[offset + 1 :]


def _word_shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its first and last byte classes, whether it is short, and whether it repeats the previous word."""
    first, last = (
        _BYTE_TO_CHAR_CLASS[words.texts.data[positions]]
        for positions in (words.starts, words.starts + words.lengths - 1)
    )
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    return mix64(first << 10 | last << 2 | is_repeat[:-1] << 1 | (words.lengths <= 3))
