from __future__ import annotations

import itertools
import random
import string

import numpy as np
import pytest

from driftline.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_language,
)
from driftline.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def fit_model(spark, rows: list) -> LanguageModel:
    return fit_language_model(
        with_conflicting_columns(make_df(spark, rows, "text string, lang string"))
    )


def predict_languages(spark, model: LanguageModel, texts: list) -> list[tuple]:
    predictions = identify_language(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return collect_rows(predictions.select("lang_pred", "score", "ambiguous"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 40, language), language)
        for seed in range(30)
        for language in SYLLABLES
    ]
    return fit_model(
        spark,
        [
            *rows,
            *rows[:9],
            (None, "north"),
            ("123", "digits"),
            (generate_prose(1, 9), None),
        ],
    )


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 15)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    assert (
        min(
            (left != right).sum()
            for left, right in itertools.combinations(codewords(count), 2)
        )
        >= distance
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    for language_index, codeword in enumerate(model.codewords):
        assert (
            model.distances(codeword * (1 - 2 * np.eye(len(codeword)))).argmin(axis=1)
            == language_index
        ).all()
    code_matrix = np.array([[1.0, 1, 1], [-1, -1, -1]])
    weighted_model = LanguageModel(
        model.languages[:2],
        code_matrix,
        model.machines,
        np.array([[0.9, 0.05, 0.05]] * 2),
    )
    assert weighted_model.distances(np.array([[1.0, -1, -1]])).argmin() == 0


def test_identifies_language_of_unseen_short_texts(spark, model):
    expected = list(SYLLABLES) * 10
    predictions = predict_languages(
        spark,
        model,
        [
            generate_prose(100 + seed, 8, language)
            for seed, language in enumerate(expected)
        ],
    )
    assert [language for language, *_ in predictions] == expected
    assert all(score > 0.8 and not ambiguous for _, score, ambiguous in predictions)


def test_flags_mixed_language_text_as_ambiguous(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            f"{generate_prose(1, 40 - n, 'north')} {generate_prose(1, n, 'south')}"
            for n in range(41)
        ],
    )
    assert (predictions[0][::2], predictions[-1][::2]) == (
        ("north", False),
        ("south", False),
    )
    assert any(ambiguous for *_, ambiguous in predictions)


def test_predicts_majority_language_for_long_texts(spark, model):
    pairs = list(itertools.permutations(["north", "south", "west"], 2))
    predictions = predict_languages(
        spark,
        model,
        [
            f"{generate_prose(1, 2000, minority)} {generate_prose(1, 4000, majority)}"
            for minority, majority in pairs
        ],
    )
    assert [language for language, *_ in predictions] == [
        majority for _, majority in pairs
    ]


def test_identifies_many_languages_with_random_codewords(spark):
    def generate_text(language: int, seed: int) -> str:
        letters = random.Random(language).sample(string.ascii_lowercase, 6)
        return "".join(random.Random(seed).choices([*letters, " "], k=150))

    multilingual_model = fit_model(
        spark,
        [
            (generate_text(language, seed), str(language))
            for language in range(12)
            for seed in range(8)
        ],
    )
    predictions = predict_languages(
        spark,
        multilingual_model,
        [generate_text(language, 99) for language in range(12)],
    )
    assert [int(language) for language, *_ in predictions] == list(range(12))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_rows(
        identify_language(
            make_documents_df(spark, make_edge_case_rows()), model
        ).select("doc_id", "lang_pred", "score")
    )
    assert len(rows) == len(make_edge_case_rows())
    assert {row for row in rows if row[1] not in SYLLABLES} == {
        (doc_id, "und", 0) for doc_id in range(9001, 9005)
    }
    assert all(0 < score <= 1 for _, language, score in rows if language in SYLLABLES)


def test_handles_minimal_training_data_and_empty_input(spark, model):
    assert predict_languages(spark, fit_model(spark, []), ["some text"]) == [
        ("und", 0, True)
    ]
    assert predict_languages(
        spark, fit_model(spark, [("a text", "only")]), ["other"]
    ) == [("only", 1, False)]
    assert predict_languages(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    expected = dict(
        collect_rows(
            run_sql("SELECT doc_id, lang FROM documents", data_root / "sf0.01")
        )
    )
    rows = collect_rows(document_languages(spark, str(data_root / "sf0.01")))
    assert len(rows) == len(expected)
    assert (
        np.mean(
            [
                language == expected[doc_id]
                for doc_id, held_out, language, *_ in rows
                if held_out
            ]
        )
        > 0.98
    )
