from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.queries import repeated_passages
from driftline.llm.repeats import remove_duplicate_substrings
from driftline.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    make_texts,
)
from tests.support import assert_same_rows, collect_rows


def reference_repeat_removal(rows: list, min_bytes: int) -> list[tuple]:
    """Return each row's ID, byte length, removed spans and remaining bytes by checking every sliding window."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id] = (
            len(data),
            removed_spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def assert_exact(spark, rows: list, min_bytes: int = 100, **tuning_params) -> None:
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), min_bytes, **tuning_params
    )
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "removed", "kept"),
        reference_repeat_removal(rows, min_bytes),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])).map(
            b"".join
        )
        | st.binary()
    )
)
def test_suffix_arrays_match_naive_sort(values):
    texts = make_texts(values)
    expected = [
        offset + start
        for offset, text in zip(texts.offsets, values)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(texts).tolist() == expected


def test_removes_duplicate_substrings_and_keeps_first_occurrence(spark):
    rows = [(2, "xxabcdeyy"), (1, "abcde"), (3, "abc"), (4, "de"), (5, "zzzzzz")]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), min_bytes=4
    ).select("doc_id", "text")
    assert dict(collect_rows(result_df)) == {
        1: "abcde",
        2: "xxyy",
        3: "abc",
        4: "de",
        5: "z",
    }


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    line = generate_prose(1, 13)
    passage = generate_prose(2, 60, "south")
    rows = [
        (doc_id, f"{generate_prose(doc_id, 20)} {line} {generate_prose(-doc_id, 20)}")
        for doc_id in range(10, 130)
    ]
    rows += [
        (doc_id, f"{generate_prose(doc_id, 9)} {passage}") for doc_id in range(200, 260)
    ]
    rows += [(doc_id, generate_prose(3, 80, "east")) for doc_id in range(300, 500)]
    rows += [
        (600, "be " * 35),
        (601, "ab" * 50),
        (602, "q" + "0123456789" * 11 + "r"),
        (603, generate_prose(4, 99)[:99]),
    ]
    rows += [(604, generate_prose(4, 99)[:100]), (605, generate_prose(4, 99))]
    assert_exact(spark, rows + make_edge_case_rows())


@pytest.mark.parametrize(
    ("min_bytes", "gram_bytes", "shard_fragments"),
    [(12, 3, 1000), (14, 9, 2), (1, 24, 1)],
)
def test_tuning_parameters_do_not_change_result(
    spark, monkeypatch, min_bytes, gram_bytes, shard_fragments
):
    monkeypatch.setattr("driftline.llm.repeats._PIECE_WINDOWS", 37)
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", [5, 5, 1], k=rng.randrange(120))))
        for doc_id in range(80)
    ]
    assert_exact(
        spark, rows, min_bytes, gram_bytes=gram_bytes, shard_fragments=shard_fragments
    )


def test_split_multibyte_character_yields_valid_text_and_preserves_other_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "abcdé"), (2, "xabcdèy"), (3, None), (4, "1wxyz"), (4, "2wxyz")]
    )
    result_df = remove_duplicate_substrings(docs_df, min_bytes=4)
    assert result_df.columns == docs_df.columns
    actual = collect_rows(result_df.orderBy("doc_id").select("text", "kept", "row"))
    assert actual[1:3] == [("xy", b"x\xa8y", "extra"), (None, b"", "extra")]
    assert sorted(len(text) for text, *_ in actual[3:]) == [1, 5]


def test_empty_input_returns_no_rows(spark):
    assert_exact(spark, [])


def test_repeated_passages_matches_brute_force(spark, data_root):
    rows = collect_rows(
        run_sql("SELECT doc_id, text FROM documents", data_root / "sf0.001")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(removed_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, remaining_bytes in reference_repeat_removal(
            rows, 100
        )
    ]
    assert_same_rows(repeated_passages(spark, str(data_root / "sf0.001")), expected)
