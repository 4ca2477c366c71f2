from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from driftline.llm.crf import LinearChainCRF
from driftline.llm.queries import toxicity_scores
from driftline.llm.toxicity import fit_toxic_spans, fit_toxicity_model, tag_toxicity
from tests.llm.corpus import (
    make_documents_df,
    labels,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

SPANS_SCHEMA = "text string, spans array<struct<start: long, end: long>>"

# Nonsense words used as placeholders for insults.
INSULTS = ["blorg", "snarfle", "quibzak"]


def insert_insults(seed: int, text: str) -> str:
    words, rng = text.split(), random.Random(seed)
    words.insert(rng.randrange(len(words) + 1), INSULTS[seed % len(INSULTS)])
    return " ".join(words)


def predict_toxic_substrings(
    spark, model: LinearChainCRF, texts: list
) -> list[list[str]]:
    rows = collect_rows(
        tag_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .select("text", "spans")
    )
    return [
        [text[span["start"] : span["end"]] for span in spans] for text, spans in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_prose(doc_id, 50)) for doc_id in range(200)]
    rows += [
        (doc_id, insert_insults(doc_id, generate_prose(doc_id, 50)))
        for doc_id in range(200, 245)
    ]
    rows += [
        (doc_id, insert_insults(doc_id, generate_prose(0, 50, "north")))
        for doc_id in range(245, 260)
    ]
    label_rows = [(doc_id, int(doc_id >= 200)) for doc_id, _ in rows] + [
        (9001, 1),
        (9002, 1),
        (9007, 0),
        (9008, None),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, rows + make_edge_case_rows()),
        labels(spark, label_rows),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 6, 2, 1, 7]
    crf = LinearChainCRF(rng.normal(size=9), rng.normal(size=(2, 2)) * 2)
    features = rng.integers(9, size=(2, sum(lengths)))
    expected = []
    for scores in np.split(crf.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [
                scores @ tags + crf.transitions[[0, *tags[:-1]], tags].sum()
                for tags in tag_sequences
            ]
        )
        expected.extend(weights @ tag_sequences / weights.sum())
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert np.allclose(crf.marginals(features, is_sequence_start), expected)


def test_spans_use_character_offsets_and_long_text_is_not_truncated(spark, model):
    texts = [
        f"{generate_prose(1, 30, 'east')} Snarfle, {generate_prose(2, 9)} BLORG!",
        f"{generate_prose(3, 30_000)} quibzak",
        generate_prose(3, 30_000),
    ]
    assert predict_toxic_substrings(spark, model, texts) == [
        ["Snarfle", "BLORG"],
        ["quibzak"],
        [],
    ]


def test_benign_words_cooccurring_with_insults_are_not_flagged(spark, model):
    assert predict_toxic_substrings(spark, model, [generate_prose(0, 50, "north")]) == [
        []
    ]


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    examples = [
        (f"{generate_prose(seed, 9)} wombat {generate_prose(-seed, 9)}", [])
        for seed in range(40)
    ]
    for seed in range(40, 60):
        prefix = generate_prose(seed, 9, "east")
        examples.append(
            (
                f"{prefix} blorg wombat {generate_prose(seed, 5)}",
                [(len(prefix) + 1, len(prefix) + 13)],
            )
        )
    texts = [
        f"{generate_prose(70, 5)} blorg wombat {generate_prose(71, 5)}",
        f"{generate_prose(70, 5)} wombat",
    ]
    edge_cases = [
        (None, [(0, 3)]),
        ("", []),
        ("blorg wombat", None),
        ("wombat", [None, (None, 4), (5, 2), (9, 2**40)]),
    ]
    labelled_df = with_conflicting_columns(
        make_df(spark, examples * 2 + edge_cases, SPANS_SCHEMA)
    )
    assert predict_toxic_substrings(spark, fit_toxic_spans(labelled_df), texts) == [
        ["blorg wombat"],
        [],
    ]
    assert predict_toxic_substrings(
        spark, fit_toxic_spans(make_df(spark, [], SPANS_SCHEMA)), texts
    ) == [[], []]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    rows = collect_rows(
        tag_toxicity(make_documents_df(spark, make_edge_case_rows()), model).select(
            "text", "score", "predicted", "spans"
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= score < 0.5 and (predicted, spans) == (0, [])
        for _, score, predicted, spans in rows
    )
    assert {score for text, score, *_ in rows if not text} == {0}


def test_insufficient_training_data_or_empty_input_yields_no_spans(spark, model):
    for rows, label_rows in [([], []), ([(1, "blorg")], [(1, 0)])]:
        assert predict_toxic_substrings(
            spark,
            fit_toxicity_model(
                make_documents_df(spark, rows), labels(spark, label_rows)
            ),
            ["blorg"],
        ) == [[]]
    assert predict_toxic_substrings(spark, model, []) == []


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, data_root):
    true_labels = dict(
        collect_rows(run_sql("SELECT doc_id, toxic FROM labels", data_root / "sf0.1"))
    )
    rows = collect_rows(
        toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    y_true, y_pred = np.array(
        [
            (true_labels[doc_id], prediction)
            for doc_id, prediction in rows
            if doc_id in true_labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.02
