from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftline.llm.class_lm import fit_class_model, score_documents
from driftline.llm.exchange import count_class_bigrams, exchange_classes
from driftline.llm.queries import class_model_scores
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

GRAMMAR = [
    "the a one some".split(),
    "cat dog bird fox cow".split(),
    "runs sleeps eats sings".split(),
]


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words[:-1] * 3 + words[-1:]) for _ in range(6) for words in GRAMMAR
    )


def tokenize(text: str | None) -> list[bytes]:
    return [*split_words(text), b""]


def reference_unigram_columns(
    text: str | None, counts: Counter
) -> tuple[int, int, float]:
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    n_known = sum(token in counts for token in tokens)
    return (
        len(tokens),
        n_known,
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
    )


def reference_log_likelihood(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> float:
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)
    return sum(n * math.log(n) for n in class_bigrams.ravel() if n) - 2 * sum(
        n * math.log(n) for n in class_bigrams.sum(axis=1) if n
    )


def test_exchange_converges_to_local_optimum():
    word_ids = np.random.default_rng(0).geometric(0.15, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    assignments = exchange_classes(bigrams, 4, max_sweeps=50)
    assert assignments[0] == 0 and assignments[1:].all()
    for word_id, target_class in itertools.product(range(1, 14), range(1, 4)):
        reassigned = np.where(np.arange(14) == word_id, target_class, assignments)
        assert (
            reference_log_likelihood(bigrams, reassigned, 4)
            <= reference_log_likelihood(bigrams, assignments, 4) + 1e-6
        )


@pytest.mark.parametrize(
    "first_words", [100, 9], ids=["all one by one", "some in parallel"]
)
def test_model_learns_parts_of_speech_and_word_order(spark, first_words):
    docs = make_documents_df(
        spark, [(seed, generate_sentences(seed)) for seed in range(60)]
    )
    model = fit_class_model(
        docs, classes=4, first_words=first_words, ending_bits=1, min_exchange_count=5
    )
    entries_by_pos = [
        model.lexicon.entry_of(pa.array(words, pa.binary())) for words in GRAMMAR
    ]
    assert sorted(
        sorted(set(model.classes.of_entry[entries].tolist()))
        for entries in entries_by_pos
    ) == [[1], [2], [3]]
    texts = [
        generate_sentences(99),
        " ".join(reversed(generate_sentences(99).split())),
        generate_prose(1, 18),
    ]
    scored = score_documents(make_documents_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    fluent_perplexity, reversed_perplexity, oov_perplexity = (
        value for (value,) in collect_rows(scored.select("perplexity"))
    )
    assert fluent_perplexity < 6 and reversed_perplexity > 100 and oov_perplexity > 100


@pytest.mark.parametrize("head_words", [40, 10**6])
def test_scores_match_reference_for_any_head_vocabulary_size(spark, head_words):
    train_rows = [
        (seed, generate_prose(seed, 80)) for seed in range(30)
    ] + make_edge_case_rows()[:5] * 2
    model = fit_class_model(
        make_documents_df(spark, train_rows), 6, 9, 4, head_words, min_exchange_count=3
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert dict(collect_rows(model.vocabulary.table)) == counts

    def get_class_ids(tokens: list[bytes]) -> np.ndarray:
        return model.classes.of_entry[
            model.lexicon.entry_of(pa.array(tokens, pa.binary()))
        ]

    assert np.allclose(model.classes.transitions.sum(axis=1), 1)
    adjusted_counts = [count + (count == 1) for count in counts.values()]
    assert (
        np.bincount(get_class_ids(list(counts)), adjusted_counts, 6) + 1
        == model.classes.mass
    ).all()
    expected = []
    for doc_id, text in train_rows + make_edge_case_rows():
        tokens = tokenize(text)
        class_ids = get_class_ids(tokens)
        emissions = [
            counts[token] or model.unknown_count for token in tokens
        ] / model.classes.mass[class_ids]
        score = float(
            np.log10(
                model.classes.transitions[[0, *class_ids[:-1]], class_ids] * emissions
            ).sum()
        )
        expected.append(
            (
                doc_id,
                *reference_unigram_columns(text, counts),
                score,
                10 ** (-score / len(tokens)),
            )
        )
    assert_same_rows(
        score_documents(
            make_documents_df(spark, train_rows + make_edge_case_rows()), model
        ),
        expected,
    )


def test_empty_tables(spark):
    model = fit_class_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    ((_, n_tokens, n_known, base_score, score, _),) = collect_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), model)
    )
    assert (n_tokens, n_known, base_score) == (3, 0, 0) and -math.inf < score < 0


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_root
):
    rows = collect_rows(
        run_sql("SELECT doc_id, text FROM documents", data_root / "sf0.01")
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    counts = Counter(
        token
        for doc_id, text in rows
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    result = class_model_scores(spark, str(data_root / "sf0.01")).toArrow()
    assert_same_rows(
        result.select(
            ["doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"]
        ),
        [
            (
                doc_id,
                held_out[doc_id],
                counts.total(),
                *reference_unigram_columns(text, counts),
            )
            for doc_id, text in rows
        ],
    )
    held_out_scores = result.filter(result["held_out"])
    assert (
        held_out_scores["score"].to_numpy() > held_out_scores["base_score"].to_numpy()
    ).mean() > 0.9
