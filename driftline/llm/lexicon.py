"""Tokenization and word counts. Each text is ASCII-lowercased, split on ASCII whitespace and given an end-of-text token.

Exact counts for the full vocabulary stay in a table that grows with the corpus. Tasks hold only the most frequent
words (the *head*) in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.arrays import hash_to_buckets, lengths_to_offsets
from driftline.llm.texts import TextBatch, WordSpans

# Large chunks amortize the work that is done once per distinct word in a chunk.
TOKENIZE_CHUNK_BYTES = 1 << 22

_SUFFIX_BYTES = 2
# Longer words are treated as rare, which bounds the head in bytes as well as in word count.
_MAX_HEAD_WORD_BYTES = 128


@dataclass(frozen=True)
class Vocabulary:
    """Corpus word counts. ``table`` holds the ``count`` of each binary ``word``; the empty word is the end-of-text token.

    In the frequency spectrum, ``words[i]`` distinct words occur ``times[i]`` times each, sorted by descending frequency.
    """

    table: DataFrame
    times: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> Vocabulary:
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word binary, count long"
        )
        word_counts = stored(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
        spectrum = (
            word_counts.groupBy(F.col("count").alias("times"))
            .count()
            .toArrow()
            .sort_by([("times", "descending")])
        )
        return cls(
            word_counts, spectrum["times"].to_numpy(), spectrum["count"].to_numpy()
        )

    @property
    def tokens(self) -> int:
        return int(self.times @ self.words)

    @property
    def size(self) -> int:
        return int(self.words.sum())

    def seen(self, frequency: int) -> int:
        """Return the number of distinct words that occur exactly ``frequency`` times."""
        return int(self.words[self.times == frequency].sum())

    def lexicon(self, max_words: int, suffix_bits: int) -> Lexicon:
        """Build a lexicon from the end-of-text token and at most ``max_words`` of the most frequent words."""
        count_cutoff = int(self.times[self.words.cumsum() > max_words].max(initial=0))
        length = F.length("word")
        head = self.table.filter(
            (length == 0)
            | ((F.col("count") > count_cutoff) & (length <= _MAX_HEAD_WORD_BYTES))
        )
        head = head.withColumn("is_word", length > 0).toArrow()
        head = head.sort_by(
            [("is_word", "ascending"), ("count", "descending"), ("word", "ascending")]
        )
        if not len(head):
            return Lexicon(pa.array([b""]), np.zeros(1, np.int64), suffix_bits)
        return Lexicon(
            head["word"].combine_chunks(), head["count"].to_numpy(), suffix_bits
        )


@dataclass(frozen=True)
class Lexicon:
    """Maps each token to an *entry* ID: 0 for end-of-text, the rank for a head word, or else a suffix hash bucket."""

    words: pa.Array
    counts: np.ndarray
    ending_bits: int

    @property
    def endings(self) -> int:
        return 1 << self.ending_bits

    def ending_of(self, words: pa.Array) -> np.ndarray:
        word_batch = TextBatch.of(words)
        spans = WordSpans(
            word_batch,
            word_batch.offsets[:-1],
            word_batch.lengths,
            np.arange(len(words) + 1),
        )
        return hash_to_buckets(spans.suffixes(_SUFFIX_BYTES), self.ending_bits)

    def entry_of(self, words: pa.Array) -> np.ndarray:
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(ranks >= 0, ranks, len(self.words) + self.ending_of(words))

    def bigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the entry IDs of all tokens and of their successors, one chunk of texts at a time."""
        for words, token_ids, _ in _tokenize_batches(batches):
            entries = self.entry_of(words)[token_ids]
            # Each end-of-text token also marks the start of the next text; the last one wraps around to the first text.
            yield entries, np.roll(entries, -1)


def tokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's index in it, and the token offsets of each text."""
    token_arrays, token_counts = [], []
    for chunk in texts.chunks():
        words = chunk.lower().words()
        starts, lengths = (
            np.insert(values, words.offsets[1:], 0)
            for values in (words.starts, words.lengths)
        )
        token_arrays.append(words.texts.excerpts(starts, lengths).to_arrow())
        token_counts.append(np.diff(words.offsets) + 1)
    encoded = pa.concat_arrays(token_arrays).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        lengths_to_offsets(np.concatenate(token_counts)),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    return (
        tokenize(chunk)
        for batch in batches
        for chunk in TextBatch.of(batch["text"]).chunks(TOKENIZE_CHUNK_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, token_ids, _ in _tokenize_batches(batches):
        yield pa.record_batch([words, np.bincount(token_ids)], ["word", "count"])
