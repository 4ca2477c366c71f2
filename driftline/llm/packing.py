"""Pack pieces into training sequences with best-fit decreasing bin packing (Ding et al., "Fewer truncations", 2024).

Best fit depends only on piece lengths, and the number of distinct lengths is at most the sequence capacity. The whole
corpus is therefore planned from a length histogram, with identically filled sequences handled as one batch. The plan's
size depends only on the capacity. Tasks then look up each piece's position by its rank among pieces of the same
length. The result matches sequential packing on a single machine, so partitioning costs no packing efficiency.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.arrays import lengths_to_offsets
from driftline.llm.columns import unpack_row
from driftline.session import get_shuffle_partitions

# Salted keys are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, overwriting columns with those names.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_and_split``; any other length raises ``ValueError``. Sequences are filled contiguously from offset 0.
    Pieces of equal length are ordered by a hash of their IDs. Duplicate rows and rows with a null ID each get their
    own position, and empty input returns no rows.
    """
    sort_key = F.xxhash64("doc_id", "piece").alias("mark")
    # The partition ID spreads out otherwise identical rows. Once materialized, the salt is stable across retries.
    salt = F.xxhash64("doc_id", "piece", F.spark_partition_id()).alias("salt")
    # Break ties between pieces with the same ID, which a task retry could otherwise reorder.
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    rows = stored(
        pieces.select(
            F.col("length").cast("int"),
            sort_key,
            salt,
            tiebreaker,
            F.struct("*").alias("row"),
        )
    )
    length_counts = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    lengths, first_sequence_ids, num_sequences, pieces_per_sequence, offsets = (
        plan_best_fit(length_counts, capacity).T
    )
    first_ranks = lengths_to_offsets(num_sequences * pieces_per_sequence)

    def lookup_positions(ranks: pa.Array) -> pa.Array:
        steps = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_index, piece_index = np.divmod(
            ranks.to_numpy() - first_ranks[steps], pieces_per_sequence[steps]
        )
        columns = [
            first_sequence_ids[steps] + sequence_index,
            offsets[steps] + piece_index * lengths[steps],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    position = F.arrow_udf(lookup_positions, "sequence_id long, offset long")("rank")
    with_position = _rank_by_length(rows, length_counts, capacity).withColumn(
        "at", position
    )
    return unpack_row(
        with_position, sequence_id=F.col("at.sequence_id"), offset=F.col("at.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    output_cols = (
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *output_cols)


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Compute a best-fit decreasing plan from the number of pieces of each length.

    Each step is a row ``(length, first, num_sequences, pieces_per_sequence, offset)``: ``num_sequences`` consecutive
    sequences, numbered from ``first``, each receive ``pieces_per_sequence`` pieces of that length from ``offset`` on.
    """
    open_sequences = _OpenSequences(capacity)
    open_sequences.add(capacity, 0, sum(length_counts.values()))
    steps = []
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            free_space, first, num_available = open_sequences.take_tightest(length)
            # The best-fit sequence remains the best fit as it fills, so add pieces of this length until no more fit.
            pieces_per_sequence = min(free_space // length, remaining)
            num_sequences = min(remaining // pieces_per_sequence, num_available)
            steps.append(
                (
                    length,
                    first,
                    num_sequences,
                    pieces_per_sequence,
                    capacity - free_space,
                )
            )
            open_sequences.add(
                free_space, first + num_sequences, num_available - num_sequences
            )
            open_sequences.add(
                free_space - pieces_per_sequence * length, first, num_sequences
            )
            remaining -= num_sequences * pieces_per_sequence
    return np.array(steps, np.int64).reshape(-1, 5)


class _OpenSequences:
    """Batches of sequences indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.batches: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, first: int, count: int) -> None:
        if free_space and count:
            self.batches[free_space].append((first, count))
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int]:
        """Pop the best-fit batch for ``length`` and return its free space, first sequence ID and sequence count."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        first, count = self.batches[free_space].pop()
        self._update(free_space)
        return free_space, first, count

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if self.batches[free_space] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def _rank_by_length(
    rows: DataFrame, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign zero-based ranks by descending length. Frequent lengths are salted into multiple buckets to avoid skew."""
    rows_per_bucket = (
        sum(length_counts.values())
        // (_SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession))
        + 1
    )
    buckets_per_length = ",".join(
        str(length_counts.get(length, 0) // rows_per_bucket + 1)
        for length in range(capacity + 1)
    )
    salted = rows.withColumn(
        "lane",
        F.pmod(
            "salt",
            F.get(
                F.split(F.lit(buckets_per_length), ",").cast("array<long>"), "length"
            ),
        ),
    )
    # Safe to collect: there is one row per bucket, bounded by the capacity plus a few per task.
    bucket_sizes = (
        salted.groupBy("length", "lane")
        .count()
        .toArrow()
        .sort_by([("length", "descending"), ("lane", "ascending")])
    )
    bucket_offsets = bucket_sizes.select(["length", "lane"]).append_column(
        "before", [lengths_to_offsets(bucket_sizes["count"].to_numpy())[:-1]]
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("mark", "serial")
        )
        - 1
    )
    broadcast_offsets = F.broadcast(rows.sparkSession.createDataFrame(bucket_offsets))
    ranked = salted.withColumn("turn", local_rank).join(
        broadcast_offsets, ["length", "lane"]
    )
    return ranked.select("row", (F.col("before") + F.col("turn")).alias("rank"))
