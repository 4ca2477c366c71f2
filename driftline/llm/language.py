"""Language identification using error-correcting output codes with loss-weighted decoding (Escalera et al., 2010).

Each language has a codeword, and each bit is predicted by a linear SVM over byte n-grams. The distance from a text to
a codeword is the exponential loss of the SVM margins against its bits, weighted by each classifier's accuracy on that
language. The redundancy in the code corrects a few misclassified bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.columns import apply_text_kernel
from driftline.llm.linear import LinearModel, SparseRows, fit_linear_svm
from driftline.llm.sampling import labelled_sample
from driftline.llm.texts import TextBatch

UNDETERMINED = "und"

_HASH_BITS = 17
_NGRAM_BYTES = (1, 2, 3, 4)
# N-gram features are binary per passage. Margins are averaged over passages, so long texts get their dominant language.
_PASSAGE_BYTES = 1024
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 50
# Short texts are the hardest to classify, so training is augmented with one excerpt of each size per document.
_TRAINING_EXCERPT_BYTES = (16, 64)
_TUNING_EXCERPT_BYTES = 24
_INVERSE_TEMPERATURES = 2.0 ** np.arange(0, 5.25, 0.25)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one SVM per bit, and one row of ``codewords`` (1 or -1) and ``trust`` weights per language."""

    languages: np.ndarray
    codewords: np.ndarray
    machines: LinearModel
    trust: np.ndarray
    sharpness: float = 1.0

    def margins(self, texts: TextBatch) -> np.ndarray:
        return texts.mean_over_passages(
            lambda passages: self.machines.margins(_extract_features(passages)),
            _PASSAGE_BYTES,
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted loss of each text's margins against each language's codeword."""
        pos_weights, neg_weights = (
            self.trust * (self.codewords == bit) for bit in (1, -1)
        )
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def fit_language_model(
    docs: DataFrame, max_rows: int = 1600, max_bytes: int = 4 << 20, cost: float = 4.0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a ``labelled_sample`` capped at ``max_rows`` and ``max_bytes``.

    Rows with a null language or no letters are ignored. If no rows remain, the model always predicts ``und``.
    """
    labelled_docs = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = labelled_sample(
        labelled_docs.select("text", F.col("lang").alias("label")),
        None,
        max_rows,
        max_bytes,
    )
    languages, label_ids = np.unique(sample.labels, return_inverse=True)
    if not len(languages):
        languages = np.array([UNDETERMINED], object)
    codebook = codewords(len(languages))
    rng = np.random.default_rng(0)

    training_sets = [
        sample.texts,
        *(
            _sample_excerpts(sample.texts, size, rng)
            for size in _TRAINING_EXCERPT_BYTES
        ),
    ]
    features = SparseRows.stack(
        _extract_features(chunk) for texts in training_sets for chunk in texts.chunks()
    )
    classifiers = fit_linear_svm(
        features,
        np.tile(codebook[label_ids], (len(training_sets), 1)),
        1 << _HASH_BITS,
        cost,
    )

    margins = classifiers.margins(
        _extract_features(_sample_excerpts(sample.texts, _TUNING_EXCERPT_BYTES, rng))
    )
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, label_ids, margins * codebook[label_ids] > 0)
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    distances = LanguageModel(languages, codebook, classifiers, bit_weights).distances(
        margins
    )
    brier_scores = [
        (
            (
                _distances_to_probabilities(distances, value)
                - np.eye(len(codebook))[label_ids]
            )
            ** 2
        ).sum()
        for value in _INVERSE_TEMPERATURES
    ]
    return LanguageModel(
        languages,
        codebook,
        classifiers,
        bit_weights,
        float(_INVERSE_TEMPERATURES[np.argmin(brier_scores)]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_relative_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred`` (the language with the nearest codeword), ``score`` (its probability) and ``ambiguous``.

    A text is ambiguous if the second-smallest distance is within a factor of ``1 + min_relative_gap`` of the smallest.
    Text that is null or has no letters is labelled ``und`` with score 0 and marked ambiguous. Ties go to the language
    that sorts first. Predictions depend only on the full text, so duplicate texts get the same result. Existing
    columns with these names are overwritten, and empty input returns no rows.
    """

    def decode(texts: TextBatch) -> list[np.ndarray]:
        distances = model.distances(model.margins(texts))
        predictions = np.where(
            texts.lengths > 0, model.languages[distances.argmin(axis=1)], UNDETERMINED
        )
        is_known = predictions != UNDETERMINED
        num_candidates = (
            distances <= (1 + min_relative_gap) * distances.min(axis=1, keepdims=True)
        ).sum(axis=1)
        return [
            predictions,
            is_known
            * _distances_to_probabilities(distances, model.sharpness).max(axis=1),
            ~is_known | (num_candidates > 1),
        ]

    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return apply_text_kernel(
        docs,
        decode,
        "lang_pred string, score double, ambiguous boolean",
        text_with_letters,
    )


def codewords(num_classes: int) -> np.ndarray:
    """Build a codeword of 1 and -1 per class, using an exhaustive code for few classes or else the best random trial."""
    if num_classes <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, max(1 << num_classes - 1, 2))
        return np.where(splits >> np.arange(num_classes)[:, None] & 1, 1.0, -1.0)
    balanced_splits = np.where(np.arange(num_classes) % 2, 1.0, -1.0)[:, None].repeat(
        math.ceil(10 * math.log2(num_classes)), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_classes, 1)
        ].max(),
    )


def _extract_features(texts: TextBatch) -> SparseRows:
    return SparseRows.indicators(
        len(texts), map(texts.lower().ngrams, _NGRAM_BYTES), _HASH_BITS
    ).normalized()


def _sample_excerpts(
    texts: TextBatch, max_bytes: int, rng: np.random.Generator
) -> TextBatch:
    lengths = np.minimum(texts.lengths, max_bytes)
    return texts.excerpts(
        texts.offsets[:-1] + rng.integers(texts.lengths - lengths + 1), lengths
    )


def _distances_to_probabilities(
    distances: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    similarities = (
        distances.min(axis=1, keepdims=True) / distances
    ) ** inverse_temperature
    return similarities / similarities.sum(axis=1, keepdims=True)
