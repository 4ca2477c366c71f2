from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftline.execution import stored
from driftline.llm import packing
from driftline.llm.packing import assemble_sequences, plan_best_fit, pack_sequences
from driftline.llm.queries import TOKENIZER_FILE, packed_sequences
from driftline.llm.tokens import tokenize_and_split
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows: list, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    return pieces


def reference_fill_sizes(lengths: list[int], capacity: int) -> list[int]:
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in fill_sizes if size + length <= capacity]:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def assert_best_fit(placements: list[tuple[int, int, int]], capacity: int) -> None:
    """Assert that (sequence, offset, length) placements are contiguous and match the best-fit decreasing fill sizes."""
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    assert sorted(fill_sizes.values()) == reference_fill_sizes(
        [length for *_, length in placements], capacity
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda max_length: st.tuples(
            st.just(max_length), st.lists(st.integers(1, max_length), max_size=60)
        )
    )
)
def test_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case
    placements = [
        (first_sequence_id + sequence_index, offset + slot * length, length)
        for length, first_sequence_id, num_sequences, pieces_per_sequence, offset in plan_best_fit(
            Counter(lengths * 3), capacity
        ).tolist()
        for sequence_index in range(num_sequences)
        for slot in range(pieces_per_sequence)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths * 3)
    assert_best_fit(placements, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 4097)}, 4096)
        )
        < 50_000
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, word_by_word):
    rows = [
        (1, "It's  ΟΔΟΣ <|endoftext|>x \u0301a\u2003b\x85c 12,5"),
        (2, "a " * 63),
        (3, "a " * 64),
        *make_edge_case_rows(),
    ]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_file(name), 64, 1, word_by_word
    )
    assert_same_rows(pieces, reference_pieces(rows, tokenizer_file(name), 64))


def test_unicode_normalization_preserves_word_boundaries(spark):
    # Deliberately garbled text: marks that compose, reorder or decompose, and letters that expand when lowercased.
    rng = random.Random(0)
    edge_case_chars = "aJİΣ's1. \n\x1c\x85\u2000\u0301\u0323\u030c\u0344\u0958\u1100\u1161\u11a8\ufb2c🙂"
    rows = [
        (doc_id, "".join(rng.choices(edge_case_chars, k=40))) for doc_id in range(3000)
    ]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_file(), 4096, 1, word_by_word=True
    )
    assert_same_rows(pieces, reference_pieces(rows, tokenizer_file(), 4096))


def test_packs_skewed_lengths_and_duplicate_rows(spark):
    rows = [(doc_id, 0, 1 + doc_id * doc_id % 50) for doc_id in range(400)] + [
        (None, 0, 7)
    ] * 300
    packed = pack_sequences(
        with_conflicting_columns(make_df(spark, rows, PIECES_SCHEMA)), 50
    )
    assert_same_rows(
        packed.select("doc_id", "piece", "length", "rank"),
        [(*row, "extra") for row in rows],
    )
    assert_best_fit(collect_rows(packed.select("sequence_id", "offset", "length")), 50)


def test_placement_of_null_id_pieces_is_independent_of_row_order(spark, monkeypatch):
    def materialize_and_reverse(df):
        return stored(df).sortWithinPartitions(F.desc(F.monotonically_increasing_id()))

    pieces = make_df(
        spark, [(None, 0, 7, i) for i in range(200)], f"{PIECES_SCHEMA}, content int"
    )
    expected = collect_rows(pack_sequences(pieces, 50))
    monkeypatch.setattr(packing, "stored", materialize_and_reverse)
    assert_same_rows(pack_sequences(pieces, 50), expected)


def test_assembled_sequences_preserve_all_pieces(spark):
    rows = [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(40)]
    sequences = assemble_sequences(
        pack_sequences(
            tokenize_and_split(
                make_documents_df(spark, rows), tokenizer_file(), 32, 1, True
            ),
            32,
        )
    )
    actual = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in collect_rows(sequences)
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 32])
    ]
    assert_same_rows(
        actual,
        [
            (piece[0], piece[-1])
            for piece in reference_pieces(rows, tokenizer_file(), 32)
        ],
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_sequences(
            tokenize_and_split(make_documents_df(spark, []), tokenizer_file(), 8, 1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_sequences(make_df(spark, [(1, 0, 9)], PIECES_SCHEMA), 8)


def test_query_matches_reference_packing(spark, data_root):
    rows = collect_rows(
        run_sql("SELECT doc_id, text FROM documents", data_root / "sf0.001")
    )
    actual = collect_rows(packed_sequences(spark, str(data_root / "sf0.001")))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, tokenizer_file(), 4096)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert_best_fit([(row[5], row[6], row[3]) for row in actual], 4096)
