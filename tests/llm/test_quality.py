from __future__ import annotations

import math

import numpy as np
import pytest

from driftline.llm.linear import SparseRows
from driftline.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from driftline.llm.queries import quality_scores
from tests.llm.corpus import (
    make_documents_df,
    generate_junk_text,
    labels,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    make_texts,
)
from tests.support import assert_same_rows, collect_rows


def generate_text(seed: int, language: str = "west") -> str:
    return (
        generate_prose(seed, 30 + seed % 90, language)
        if seed % 4
        else generate_junk_text(seed // 4, 30 + seed % 90)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
        + make_edge_case_rows(),
    )
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    return fit_quality_model(
        docs,
        labels(
            spark,
            [
                *label_rows,
                (9001, 1),
                (9002, 0),
                (9003, None),
                (9004, 7),
                (None, 0),
                (1, 1),
            ],
        ),
    )


def test_log_count_ratios_use_smoothed_frequencies():
    rows = SparseRows(
        np.array([0, 2, 3, 4]), np.array([0, 1, 0, 1]), np.ones(4, np.float32)
    )
    ratios = log_count_ratios(rows, np.array([True, True, False]))
    assert ratios[:3] == pytest.approx(
        [math.log(3 / 5 / (1 / 3)), math.log(2 / 5 / (2 / 3)), 0]
    )


def test_drops_unseen_low_quality_documents_and_preserves_others(spark, model):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(1000, 1100)]
    )
    assert_same_rows(
        drop_low_quality(docs, model), [row for row in collect_rows(docs) if row[0] % 4]
    )


def test_long_text_score_reflects_majority_of_content(model):
    mixed_texts = [
        f"{generate_prose(1, num_clean_words)} {generate_junk_text(variant, 6000 - num_clean_words)}"
        for num_clean_words in (500, 5500)
        for variant in range(3)
    ]
    assert (model.scores(make_texts(mixed_texts)) >= 0.3).tolist() == [False] * 3 + [
        True
    ] * 3


def test_batch_scores_match_individual_scores_for_edge_cases(spark, model):
    scored = score_quality(
        make_documents_df(spark, make_edge_case_rows()), model
    ).select("doc_id", "score", "predicted")
    individual_scores = [
        (doc_id, float(model.scores(make_texts([text or ""]))[0]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert all(0 <= score <= 1 for _, score in individual_scores)
    assert_same_rows(
        scored,
        [(doc_id, score, int(score >= 0.3)) for doc_id, score in individual_scores],
    )


def test_handles_minimal_training_data_and_empty_input(spark, model):
    docs = make_documents_df(
        spark,
        [
            (1, generate_prose(1, 50)),
            (2, generate_prose(2, 50)),
            (3, generate_junk_text(0, 50)),
        ],
    )
    junk_batch = make_texts([generate_junk_text(0, 50)])
    assert (
        fit_quality_model(make_documents_df(spark, []), labels(spark, [])).scores(
            junk_batch
        )
        == 0.5
    )
    assert (
        fit_quality_model(docs, labels(spark, [(1, 1), (2, 1)])).scores(junk_batch)
        > 0.5
    )
    assert (
        fit_quality_model(docs, labels(spark, [(1, 1), (3, 0)])).scores(junk_batch)
        < 0.5
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    expected = dict(
        collect_rows(
            run_sql("SELECT doc_id, quality FROM labels", data_root / "sf0.01")
        )
    )
    rows = collect_rows(quality_scores(spark, str(data_root / "sf0.01")))
    is_correct = [
        predicted == expected[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in expected
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
