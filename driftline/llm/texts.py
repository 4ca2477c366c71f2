"""Text batches stored as flat UTF-8 buffers, for vectorized word splitting and hashing within tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from driftline.llm.arrays import (
    chunks,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays take tens of bytes per byte of text. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def chunks(self, target_bytes: int = CHUNK_BYTES) -> Iterator[TextBatch]:
        """Yield chunks of about ``target_bytes`` without splitting texts. An empty batch yields one empty chunk."""
        return (
            (self[rows] for rows in chunks(self.lengths + 1, target_bytes))
            if len(self)
            else iter([self])
        )

    def passages(self, max_bytes: int) -> tuple[TextBatch, np.ndarray]:
        """Split texts evenly into passages of at most ``max_bytes``; also return the count per text (at least one)."""
        counts = np.maximum(-(-self.lengths // max_bytes), 1)
        rel_starts = (
            concat_ranges(np.zeros_like(counts), counts)
            * self.lengths.repeat(counts)
            // counts.repeat(counts)
        )
        return (
            TextBatch(
                self.data,
                np.append(
                    self.offsets[:-1].repeat(counts) + rel_starts, len(self.data)
                ),
            ),
            counts,
        )

    def mean_over_passages(
        self, score_fn: Callable[[TextBatch], np.ndarray], max_bytes: int
    ) -> np.ndarray:
        """Apply ``score_fn`` to the ``passages`` and return the mean score vector for each text."""
        passages, counts = self.passages(max_bytes)
        scores = np.concatenate([score_fn(chunk) for chunk in passages.chunks()])
        return (
            reduce_segments(np.add, scores, lengths_to_offsets(counts))
            / counts[:, None]
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> TextBatch:
        """Return a new batch with one text for each byte range of ``data``."""
        return TextBatch(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def packed(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack each range of up to eight bytes into a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return (
            np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))[starts]
            & _LOW_BYTE_MASKS[lengths]
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram of ``size`` bytes. ``size`` must be at most seven."""
        counts = np.maximum(self.lengths - size + 1, 0)
        hashes = self.packed(
            concat_ranges(self.offsets[:-1], counts), size
        ) | np.uint64(size << 56)
        return np.repeat(np.arange(len(self)), counts), hashes

    def words(self, separators: bytes = WHITESPACE) -> WordSpans:
        """Split each text into words, the maximal runs of non-separator bytes."""
        table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
        return WordSpans(self, starts, lengths, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``texts.data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    def to_arrow(self) -> pa.Array:
        return self.texts.excerpts(self.starts, self.lengths).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        block_counts = (self.lengths + 7) // 8
        block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
        remaining = np.repeat(self.lengths, block_counts) - block_offsets
        values = self.texts.packed(
            np.repeat(self.starts, block_counts) + block_offsets,
            np.minimum(remaining, 8),
        )
        return reduce_segments(
            np.add,
            mix64(mix64(values) + remaining.view(np.uint64)),
            lengths_to_offsets(block_counts),
        )

    def prefixes(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes (at most eight) of each word into an integer."""
        return self.texts.packed(self.starts, np.minimum(self.lengths, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Pack the last ``size`` bytes (at most eight) of each word into an integer."""
        lengths = np.minimum(self.lengths, size)
        return self.texts.packed(self.starts + self.lengths - lengths, lengths)
