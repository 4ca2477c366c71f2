"""Tests for linear model fitting, training data sampling and the byte-level helpers used for feature extraction."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.linear import (
    SparseRows,
    fit_linear_svm,
    fit_logistic,
    fit_platt_scaling,
    sigmoid,
)
from driftline.llm.sampling import labelled_sample
from tests.llm.corpus import make_documents_df, labels, generate_prose, make_texts


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    num_rows, num_features = dense.shape
    return SparseRows(
        np.arange(num_rows + 1) * num_features,
        np.tile(np.arange(num_features), num_rows),
        dense.ravel().astype(np.float32),
    )


@pytest.fixture
def noisy() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.normal(size=(120, 4))
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    return features, features @ [2, -1, 0, 1] + rng.normal(size=120) > 0.3


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("aB é\n\0", max_size=30)))
def test_words_respect_text_boundaries_and_hash_by_content(values):
    words = make_texts(values).lower().words()
    expected = [
        (row, word)
        for row, text in enumerate(values)
        for word in (text or "").encode().lower().split()
    ]
    word_bytes = words.to_arrow().to_pylist()
    assert list(zip(words.owners.tolist(), word_bytes)) == expected
    assert (
        len(set(zip(word_bytes, words.hashes())))
        == len(set(word_bytes))
        == len(set(words.hashes()))
    )


def test_passages_split_texts_evenly_and_ngrams_respect_boundaries():
    passages, counts = make_texts([b"abcdefg", None, b"hi"]).passages(3)
    assert (passages.to_arrow().to_pylist(), counts.tolist()) == (
        [b"ab", b"cd", b"efg", b"", b"hi"],
        [3, 1, 1],
    )
    rows, ngrams = passages.ngrams(2)
    assert rows.tolist() == [0, 1, 2, 2, 4] and len(set(ngrams)) == 5


def test_dual_coordinate_descent_minimizes_hinge_objective(noisy):
    features, targets = noisy
    signs = np.where(targets, 1.0, -1.0)
    model = fit_linear_svm(
        to_sparse_rows(features),
        np.stack([signs, -signs], axis=1),
        4,
        cost=0.5,
        tolerance=1e-6,
        max_sweeps=500,
    )
    fitted_params = np.append(model.weights[:, 0], model.biases[0])
    assert np.allclose(model.weights[:, 0], -model.weights[:, 1])

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - signs * (features @ params[:-1] + params[-1]), 0).sum()
        )

    assert all(
        objective(fitted_params) < objective(fitted_params + perturbation)
        for perturbation in np.random.default_rng(1).normal(0, 0.02, (200, 5))
    )


def test_logistic_regression_converges_to_zero_gradient(noisy):
    features, targets = noisy
    model = fit_logistic(to_sparse_rows(features), targets, 4, ridge=0.01, steps=500)
    errors = sigmoid(model.margins(to_sparse_rows(features))[:, 0]) - targets
    assert np.allclose(
        errors @ features / len(features) + 0.01 * model.weights[:, 0], 0, atol=1e-5
    )


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    outcomes = rng.random(len(margins)) < sigmoid(3 * margins - 1)
    assert fit_platt_scaling(margins, outcomes, np.ones(len(margins))) == pytest.approx(
        (3, -1), abs=0.1
    )


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(60, 10**6), (10**4, 4000)])
def test_sample_is_bounded_stratified_and_deterministic(spark, max_rows, max_bytes):
    docs = make_documents_df(
        spark, [(doc_id, generate_prose(min(doc_id, 600), 10)) for doc_id in range(900)]
    )
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < 12)) for doc_id in range(900)]
        + [(None, 1), (20, None), (1, 1)],
    )
    sample, repartitioned_sample = (
        labelled_sample(df, labels_df, max_rows, max_bytes)
        for df in (docs, docs.repartition(3))
    )
    texts = sample.texts.to_arrow().to_pylist()
    assert texts == repartitioned_sample.texts.to_arrow().to_pylist() and len(
        set(texts)
    ) == len(texts)
    assert len(texts) <= max_rows and len(sample.texts.data) <= max_bytes
    assert Counter(sample.labels.tolist()) == {1: 12, 0: pytest.approx(32, abs=15)}
    assert sample.weights[
        sample.labels == 1
    ].sum() / sample.weights.sum() == pytest.approx(12 / 601, rel=0.6)
