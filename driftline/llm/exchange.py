"""Word clustering with the exchange algorithm (Kneser and Ney, 1993)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.arrays import lengths_to_offsets, find_runs
from driftline.llm.lexicon import Lexicon

_WORDS_PER_BLOCK = 256


def exchange_classes(
    bigrams: np.ndarray, num_classes: int, max_sweeps: int = 8
) -> np.ndarray:
    """Assign a class to each word, where ``bigrams[i, j]`` counts how often word j follows word i.

    Word 0 is the text boundary and the only member of class 0. Each sweep visits the other words by descending
    frequency and moves each to the class that maximizes the class bigram likelihood. Stops early if no word moves.
    """
    word_counts = bigrams.sum(axis=1)
    sorted_words = 1 + np.argsort(-word_counts[1:], kind="stable")
    assignments = np.zeros(len(word_counts), np.int64)
    assignments[sorted_words] = 1 + np.arange(len(sorted_words)) % (num_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)

    for _ in range(max_sweeps):
        prev_assignments = assignments.copy()
        for word in sorted_words[word_counts[sorted_words] > 0]:
            right_counts, left_counts = (
                np.bincount(assignments, counts, num_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            assignments[word] = move_to_best_class(
                class_bigrams,
                assignments[word],
                right_counts,
                left_counts,
                bigrams[word, word],
            )
        if np.array_equal(assignments, prev_assignments):
            break
    return assignments


def move_to_best_class(
    class_bigrams: np.ndarray,
    current_class: int,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_loops: float,
) -> int:
    """Move a word to its maximum-likelihood class, update ``class_bigrams`` in place, and return that class.

    ``right_counts`` and ``left_counts`` count the word's successors and predecessors by class, including the
    ``self_loops`` times it follows itself. The log-likelihood is the sum of n log n over class bigram counts, minus
    twice the same sum over class counts.
    """
    self_counts = self_loops * (np.arange(len(class_bigrams)) == current_class)
    right_counts, left_counts, word_count = (
        right_counts - self_counts,
        left_counts - self_counts,
        right_counts.sum(),
    )
    _add_word_counts(
        class_bigrams, current_class, -right_counts, -left_counts, -self_loops
    )

    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_counts = class_bigrams.sum(axis=1) + left_counts
    deltas = (
        _x_log_x(class_bigrams + right_counts)
        - baseline
        + _x_log_x(class_bigrams.T + left_counts)
        - baseline.T
    )
    np.fill_diagonal(
        deltas,
        _x_log_x(diagonal + right_counts + left_counts + self_loops)
        - _x_log_x(diagonal),
    )
    gains = deltas.sum(axis=1) - 2 * (
        _x_log_x(class_counts + word_count) - _x_log_x(class_counts)
    )
    best_class = 1 + int(gains[1:].argmax())
    _add_word_counts(class_bigrams, best_class, right_counts, left_counts, self_loops)
    return best_class


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[assignments]
    return membership.T @ bigrams @ membership


@dataclass(frozen=True)
class ParallelExchange:
    """Reassigns each lexicon entry in ``movers`` to its best class, holding all other assignments fixed.

    For each word, tasks count successors by class, predecessors by class and self-loops, laid out in that order.
    Counts are shuffled as one row per block of words, and every block mixes frequent and rare words.
    """

    lexicon: Lexicon
    of_entry: np.ndarray
    pairs: np.ndarray
    movers: range

    def run(self, texts: DataFrame, tasks: int) -> np.ndarray:
        """Run one exchange step across ``tasks`` partitions and return the updated class of every entry."""
        schema = "block long, cells array<int>, counts array<long>"
        # The number of blocks is fixed, so pre-aggregate on a salted key, with more salt values on larger clusters.
        salt = (F.spark_partition_id() % (4 * tasks // self._blocks + 1)).alias("lane")
        counts = texts.mapInArrow(self._count, schema).select("*", salt)
        partial_sums = counts.groupBy("block", "lane").applyInArrow(
            self._on_totals(self._pass_on), schema
        )
        blocks = partial_sums.repartition(tasks, "block").groupBy("block")
        best_classes = blocks.applyInArrow(
            self._on_totals(self._choose), "entry long, best long"
        ).toArrow()
        assignments = self.of_entry.copy()
        assignments[best_classes["entry"].to_numpy()] = best_classes["best"].to_numpy()
        return assignments

    @property
    def _blocks(self) -> int:
        return self.movers.stop // _WORDS_PER_BLOCK + 1

    @property
    def _shape(self) -> tuple[int, int]:
        return _WORDS_PER_BLOCK, 2 * len(self.pairs) + 1

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_classes, (height, width) = len(self.pairs), self._shape
        rows, blocks = np.divmod(np.array(self.movers), self._blocks)
        row_offsets = np.full(len(self.of_entry), -width)
        row_offsets[self.movers] = (blocks * height + rows) * width
        for left, right in self.lexicon.bigrams(batches):
            context_indices = (
                row_offsets[left] + self.of_entry[right],
                row_offsets[right] + num_classes + self.of_entry[left],
            )
            indices = np.concatenate(
                [*context_indices, row_offsets[left[left == right]] + 2 * num_classes]
            )
            yield self._as_rows(*np.unique(indices[indices >= 0], return_counts=True))

    def _on_totals(
        self, finalize: Callable[[int, np.ndarray], pa.RecordBatch]
    ) -> Callable:
        """Build an ``applyInArrow`` function that sums one block's counts incrementally, then calls ``finalize``."""

        def sum_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self._shape, np.int64)
            for batch in batches:
                np.add.at(
                    totals.ravel(),
                    *(batch[name].flatten().to_numpy() for name in ("cells", "counts")),
                )
            yield finalize(key[0].as_py(), totals)

        return sum_counts

    def _pass_on(self, block: int, totals: np.ndarray) -> pa.RecordBatch:
        indices = np.flatnonzero(totals)
        return self._as_rows(block * totals.size + indices, totals.ravel()[indices])

    def _choose(self, block: int, totals: np.ndarray) -> pa.RecordBatch:
        num_classes = len(self.pairs)
        rows = np.flatnonzero(totals.any(axis=1))
        entries = rows * self._blocks + block
        best_classes = [
            move_to_best_class(
                self.pairs.copy(),
                current_class,
                counts[:num_classes],
                counts[num_classes:-1],
                counts[-1],
            )
            for current_class, counts in zip(
                self.of_entry[entries], totals[rows].astype(float)
            )
        ]
        return pa.record_batch([entries, best_classes], ["entry", "best"])

    def _as_rows(self, indices: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        blocks, indices = np.divmod(indices, np.prod(self._shape))
        starts, lengths = find_runs(blocks)
        list_arrays = (
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
            for values in (indices.astype(np.int32), counts)
        )
        return pa.record_batch(
            [blocks[starts], *list_arrays], ["block", "cells", "counts"]
        )


def _add_word_counts(
    class_bigrams: np.ndarray,
    target_class: int,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[target_class] += right_counts
    class_bigrams[:, target_class] += left_counts
    class_bigrams[target_class, target_class] += self_loops


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
