"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftline.llm.arrays import chunks, lengths_to_offsets, concat_ranges
from driftline.llm.texts import CHUNK_BYTES, TextBatch

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256
_WORDS_PER_CHUNK = 1 << 16

# (row slice within the batch, concatenated token ids, per-row offsets into the ids)
_EncodedChunk = tuple[slice, np.ndarray, np.ndarray]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's last piece may be shorter than ``max_length``. ``tokenizer_file`` is read
    only on the driver. ``word_by_word`` tokenizes each distinct word once per batch, which is several times faster and
    is correct for any tokenizer that splits on whitespace and discards it.

    Null or empty text produces only ``eos_id``. Duplicate rows and rows with a null id each get their own pieces.
    Other columns are ignored, and empty input yields empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = _encode_by_word if word_by_word else _encode_whole

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for rows, ids, offsets in encode(tokenizer, batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
            # The worker outlives the task and would otherwise retain the memory allocated for its largest batch.
            pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text).mapInArrow(tokenize_partition, schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(counts)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[rows] - piece_indices * max_length, max_length)
    packed_ids = TextBatch(
        ids.view(np.uint8), lengths_to_offsets(lengths * _TOKEN_ID_DTYPE.itemsize)
    ).to_arrow()
    columns = [
        doc_ids.take(rows),
        piece_indices.astype(np.int32),
        piece_indices * max_length,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_EncodedChunk]:
    for rows in chunks(pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES):
        encoded = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[rows].to_pylist()
        ]
        yield rows, np.fromiter(
            itertools.chain.from_iterable(encoded), _TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, encoded)))


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_EncodedChunk]:
    word_lists = pc.ascii_split_whitespace(texts)
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    words = word_lists.flatten().dictionary_encode()
    del word_lists
    pa.default_memory_pool().release_unused()

    ids = [np.empty(0, _TOKEN_ID_DTYPE)]
    counts = [np.empty(0, np.int64)]
    for batch_start in range(0, len(words.dictionary), _WORDS_PER_CALL):
        word_batch = words.dictionary[
            batch_start : batch_start + _WORDS_PER_CALL
        ].to_numpy(zero_copy_only=False)
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in word_batch])
        ids.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
        counts.append(
            np.diff(
                np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            )
        )
    ids = np.concatenate(ids)
    counts = np.concatenate(counts)

    starts = lengths_to_offsets(counts)
    word_indices = words.indices.to_numpy()
    for rows in chunks(np.diff(offsets) + 1, _WORDS_PER_CHUNK):
        bounds = offsets[rows.start : rows.stop + 1]
        indices = word_indices[bounds[0] : bounds[-1]]
        yield rows, ids[
            concat_ranges(starts[indices], counts[indices])
        ], lengths_to_offsets(counts[indices])[bounds - bounds[0]]
