from __future__ import annotations

import random
import re

import pytest

from driftline.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    index_benchmark,
    remove_benchmark_spans,
)
from driftline.llm.definitions import BENCHMARK_OVERLAP_SQL
from driftline.llm.queries import benchmark_overlap
from driftline.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = generate_prose(1, 30, "south")
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:18])),
    (3, "Purple_Élan, 42!"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (None, "nameless item"),
]
ROWS = [
    (1, f"{generate_prose(2, 20)} {QUESTION} {generate_prose(3, 5)} {QUESTION}"),
    (2, " ".join(QUESTION.split()[:12])),
    (3, "PURPLE\nÉlan -- 42"),
    (4, "purple élan 42"),
    (5, "one " + "word " * 19),
    (6, "one " + "word " * 20),
    (7, "a nameless item"),
    *make_edge_case_rows(),
]


def build_index(spark, items: list, **options):
    return index_benchmark(
        with_conflicting_columns(make_df(spark, items, "item_id bigint, text string")),
        **options,
    )


def reference_contamination(
    doc_id: int | None, text: str | None, items: list = ITEMS
) -> tuple:
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(matched_item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("limit", "joins"),
    [(1 << 20, ["BroadcastHash"] * 2), (10, ["SortMerge"] + ["BroadcastHash"] * 2)],
    ids=[
        "n-grams and openings are broadcast",
        "suspects are shuffled and their hot keys broadcast",
    ],
)
def test_hits_match_brute_force_for_each_join_strategy(spark, limit, joins):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = detect_contamination(
            make_documents_df(spark, ROWS),
            build_index(spark, ITEMS, max_broadcast_bytes=limit),
        )
        assert re.findall(r"(\w+)Join", get_physical_plan(result)) == joins
        assert_same_rows(result, [reference_contamination(*row) for row in ROWS])


@pytest.mark.parametrize("widths", [range(1, 16), (4, 9, 14), (3, 5), (6,)])
def test_detects_items_of_any_length_including_at_document_end(spark, widths):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abc", k=width)))
        for item_id, width in enumerate([*widths] * 2)
    ]
    rows = [(doc_id, " ".join(rng.choices("abcd", k=doc_id))) for doc_id in range(60)]
    rows += [
        (100 + item_id, f"{'d ' * (item_id % 3)}{item_text}")
        for item_id, item_text in items
    ]
    result = detect_contamination(
        make_documents_df(spark, rows), build_index(spark, items)
    )
    assert_same_rows(result, [reference_contamination(*row, items) for row in rows])


def test_large_benchmark_shuffles_only_candidate_windows(spark, short_segments):
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 200) + (f" {QUESTION}" if doc_id % 3 == 0 else ""),
        )
        for doc_id in range(450)
    ]
    result = detect_contamination(
        make_documents_df(spark, rows),
        build_index(spark, ITEMS, max_broadcast_bytes=10),
    )
    assert_same_rows(result, [reference_contamination(*row) for row in rows])
    num_first_windows, num_hits = len(rows), 150 * 18
    assert (
        num_first_windows + num_hits
        <= spark.read.parquet(*result.inputFiles()).count()
        < num_first_windows + num_hits + 100
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = make_documents_df(spark, ROWS)
    clean_docs = drop_contaminated(docs, build_index(spark, ITEMS))
    assert_same_rows(
        clean_docs,
        [row for row in collect_rows(docs) if row[0] not in (1, 3, 5, 7, 9011)],
    )


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "  Keep; PURPLE Élan 42, this.\nOne"),
            (2, "All, clean!"),
            (3, None),
            (4, "one"),
        ],
    )
    clean_docs = remove_benchmark_spans(docs, build_index(spark, ITEMS))
    assert clean_docs.columns == docs.columns
    assert dict(collect_rows(clean_docs.select("doc_id", "text"))) == {
        1: "  Keep; this.\n",
        2: "All, clean!",
        3: None,
        4: "",
    }


def test_empty_tables(spark):
    assert (
        detect_contamination(
            make_documents_df(spark, []), build_index(spark, ITEMS)
        ).count()
        == 0
    )
    assert (
        detect_contamination(
            make_documents_df(spark, []),
            build_index(spark, ITEMS, max_broadcast_bytes=10),
        ).count()
        == 0
    )
    assert collect_rows(
        detect_contamination(
            make_documents_df(spark, [(1, "a b")]), build_index(spark, [])
        )
    ) == [(1, 2, [], [], False)]


def test_query_matches_reference_sql_with_one_scan_and_no_python_udfs(spark, data_root):
    result = benchmark_overlap(spark, str(data_root / "sf0.01"))
    plan = get_physical_plan(result)
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow|Pandas", plan)
    expected = run_sql(BENCHMARK_OVERLAP_SQL, data_root / "sf0.01")
    assert result.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(result, expected)
