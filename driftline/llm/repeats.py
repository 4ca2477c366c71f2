"""Exact substring deduplication using suffix arrays sharded by content.

A *window* is ``min_bytes`` consecutive bytes of a document. Its *anchor* (minimizer) is the smallest hash of its byte
n-grams, so identical windows share an anchor. A *fragment* is the text covered by consecutive windows with one anchor.
Fragments with the same anchor form a shard, whose suffix array groups identical windows and identifies the first
occurrence of each. Hashes are only used for partitioning; duplicates are confirmed by comparing bytes.

Three optimizations reduce the number and size of shards without changing the result:

* An anchor that occurs once in the corpus has no duplicates, so its fragment is never shuffled.
* Identical fragments are deduplicated before the shuffle, so a million copies of a document count as one.
* A skewed anchor with many distinct fragments, such as one in a common line, is split by hashing whole windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from driftline.execution import stored
from driftline.llm.arrays import (
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from driftline.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    with_document_key,
    unpack_row,
)
from driftline.llm.suffix_array import build_suffix_arrays
from driftline.llm.texts import TextBatch
from driftline.operators.joins import join_dimension
from driftline.session import session_settings

# A piece is a slice of a document (``data``) that starts at byte offset ``origin``.
_PIECE_KEY = [*DOCUMENT_KEY, "origin"]
_PIECE_KEY_SCHEMA = "doc long, variant int, origin int"
# A range of a piece's windows, whose starting byte offsets in the document lie in [``start``, ``stop``).
_WINDOW_SCHEMA = f"{_PIECE_KEY_SCHEMA}, start int, stop int"

_PIECE_WINDOWS = 1 << 18
_FRAGMENT_WINDOWS = 128
_HASH_CHUNK_BYTES = 1 << 16
_SORT_CHUNK_BYTES = 1 << 19
_FRAGMENTS_PER_BATCH = 4096

# Each step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    gram_bytes: int = 24,
    shard_fragments: int = 48,
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. They may overlap but never cross document boundaries, and
    all are matched against the original input. ``gram_bytes`` and ``shard_fragments`` only affect performance.

    Returns every row with ``text`` deduplicated and these columns added or replaced: ``n_bytes``, the original UTF-8
    length; ``removed``, the maximal removed spans as byte offsets ``start`` and ``end``; and ``kept``, the exact
    remaining bytes. Partial UTF-8 characters left at a span boundary are also dropped from ``text``.

    Null text is treated as empty and stays null. Null ids sort last. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by checksum. Texts are searched
    in full regardless of length. Empty input returns an empty DataFrame.
    """
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        unique_windows, fragments = _split_unique_and_candidates(
            _split_documents(docs, min_bytes),
            _MinimizerSplitter(min_bytes, min(gram_bytes, min_bytes)),
        )
        skewed_anchors = stored(
            fragments.groupBy("anchor")
            .count()
            .where(F.col("count") > shard_fragments)
            .select("anchor")
        )
        skewed_fragments = join_dimension(
            fragments, skewed_anchors, ["anchor"], "left_semi"
        ).select(*_PIECE_KEY, "data")
        skewed_unique_windows, rehashed_fragments = _split_unique_and_candidates(
            skewed_fragments, _MinimizerSplitter(min_bytes, min_bytes)
        )
        balanced_fragments = join_dimension(
            fragments, skewed_anchors, ["anchor"], "left_anti"
        ).unionByName(rehashed_fragments)
        first_occurrences = (
            _find_first_occurrences(balanced_fragments, min_bytes)
            .unionByName(unique_windows)
            .unionByName(skewed_unique_windows)
        )
        first_occurrences_by_doc = stored(
            _collect_windows(first_occurrences, DOCUMENT_KEY)
        )
    return _remove_duplicate_windows(
        with_document_key(docs).join(first_occurrences_by_doc, DOCUMENT_KEY, "left"),
        min_bytes,
    )


def _split_documents(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split documents into pieces of bounded size that overlap so each window lies in exactly one piece."""
    binary_docs = docs.select(
        *document_key(), F.col("text").cast("binary").alias("data")
    )
    origins = F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(_PIECE_WINDOWS))
    exploded = binary_docs.where(F.length("data") >= min_bytes).withColumn(
        "origin", F.explode(origins)
    )
    return exploded.withColumn(
        "data", F.substring("data", F.col("origin") + 1, _PIECE_WINDOWS + min_bytes - 1)
    )


def _split_unique_and_candidates(
    pieces: DataFrame, splitter: _MinimizerSplitter
) -> tuple[DataFrame, DataFrame]:
    """Return the windows whose anchor occurs only once, and the earliest copy of each remaining fragment."""
    window_cols = [*_PIECE_KEY, "start", "stop"]
    anchors = pieces.mapInArrow(
        splitter.list_anchors, f"{_WINDOW_SCHEMA}, anchor long, occurrences long"
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), *(F.min(c).alias(c) for c in window_cols)
    )
    singletons = (
        anchor_counts.where("total = 1")
        .select(*window_cols)
        .repartition(*_PIECE_KEY)
        .sortWithinPartitions(*window_cols)
    )
    unique_windows = stored(
        singletons.mapInArrow(_merge_adjacent_windows, _WINDOW_SCHEMA)
    )

    pieces_with_windows = pieces.join(
        _collect_windows(unique_windows, _PIECE_KEY), _PIECE_KEY, "left"
    )
    candidates = pieces_with_windows.mapInArrow(
        splitter.list_fragments, f"{_PIECE_KEY_SCHEMA}, anchor long, data binary"
    )
    deduplicated = candidates.groupBy("anchor", "data").agg(
        F.min(F.struct(*_PIECE_KEY)).alias("first")
    )
    return unique_windows, stored(deduplicated.select("first.*", "anchor", "data"))


def _collect_windows(windows: DataFrame, key_cols: list[str]) -> DataFrame:
    return windows.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("windows")
    )


def _find_first_occurrences(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the first occurrence of each distinct window in ``fragments``."""
    ordered_fragments = F.sort_array(F.collect_list(F.struct(*_PIECE_KEY, "data")))
    shards = (
        fragments.repartition("anchor")
        .groupBy("anchor")
        .agg(ordered_fragments.alias("fragments"))
    )
    # The suffix arrays in a batch are built in lockstep, so batch shards of similar size together.
    shards_by_size = shards.select("fragments").sortWithinPartitions(
        F.size("fragments")
    )
    return shards_by_size.mapInArrow(partial(_search_shards, min_bytes), _WINDOW_SCHEMA)


def _search_shards(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fragments = pa.RecordBatch.from_struct_array(batch["fragments"].flatten())
        shard_offsets = lengths_to_offsets(
            batch["fragments"].value_lengths().to_numpy()
        )
        all_texts = TextBatch.of(fragments["data"])
        for shards in chunks(
            np.diff(all_texts.offsets[shard_offsets]), _SORT_CHUNK_BYTES
        ):
            bounds = shard_offsets[shards.start : shards.stop + 1]
            texts = all_texts[bounds[0] : bounds[-1]]
            suffixes = build_suffix_arrays(
                TextBatch(texts.data, texts.offsets[bounds - bounds[0]])
            )
            remaining_bytes = (
                np.repeat(texts.offsets[1:], texts.lengths)[suffixes] - suffixes
            )
            window_starts = suffixes[remaining_bytes >= min_bytes]
            contents = np.ndarray(
                len(texts.data) - min_bytes + 1,
                f"S{min_bytes}",
                texts.data,
                strides=(1,),
            )
            first_offsets = np.sort(
                np.minimum.reduceat(
                    window_starts, find_runs(contents[window_starts])[0]
                )
            )
            rows = np.searchsorted(texts.offsets, first_offsets, "right") - 1
            run_starts, counts = find_runs(
                first_offsets - np.arange(len(first_offsets)), rows
            )
            yield _build_window_batch(
                fragments,
                bounds[0] + rows[run_starts],
                first_offsets[run_starts] - texts.offsets[rows[run_starts]],
                counts,
            )


@dataclass(frozen=True)
class _MinimizerSplitter:
    """Splits pieces into fragments by minimizer: the smallest hash of ``gram`` bytes within each ``window`` bytes."""

    window: int
    gram: int

    def list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each fragment's window range, its anchor, and the number of times the anchor occurs in it."""
        for pieces in batches:
            rows, starts, counts, anchors, occurrences = self._fragments(
                TextBatch.of(pieces["data"])
            )
            windows = _build_window_batch(pieces, rows, starts, counts)
            yield windows.append_column("anchor", pa.array(anchors)).append_column(
                "occurrences", pa.array(occurrences)
            )

    def list_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the fragments not covered by their piece's ``windows``, each as a new piece."""
        for pieces in batches:
            texts = TextBatch.of(pieces["data"])
            rows, starts, counts, anchors, _ = self._fragments(texts)
            origins = pieces["origin"].to_numpy()[rows] + starts
            excluded_ranges = pieces["windows"].flatten()
            piece_indices = np.repeat(
                np.arange(len(texts)),
                pieces["windows"].value_lengths().fill_null(0).to_numpy(),
            )
            num_started, num_ended = (
                np.searchsorted(
                    piece_indices << 32 | excluded_ranges.field(bound).to_numpy(),
                    rows << 32 | origins,
                    "right",
                )
                for bound in ("start", "stop")
            )
            uncovered = np.flatnonzero(num_started == num_ended)
            for indices in np.array_split(
                uncovered, len(uncovered) // _FRAGMENTS_PER_BATCH + 1
            ):
                data = texts.excerpts(
                    texts.offsets[rows[indices]] + starts[indices],
                    counts[indices] + self.window - 1,
                )
                keys = pieces.select(DOCUMENT_KEY).take(rows[indices]).columns
                columns = [
                    *keys,
                    origins[indices].astype(np.int32),
                    anchors[indices],
                    data.to_arrow(),
                ]
                yield pa.record_batch(columns, [*_PIECE_KEY, "anchor", "data"])

    def _fragments(self, texts: TextBatch) -> np.ndarray:
        """Return a 5 x n array of each fragment's text index, start offset, window count, anchor and anchor count."""
        results = [
            self._chunk_fragments(texts[rows], rows.start)
            for rows in chunks(texts.lengths, _HASH_CHUNK_BYTES)
        ]
        return np.concatenate(results, axis=1)

    def _chunk_fragments(self, texts: TextBatch, first_row: int) -> np.ndarray:
        packed_bytes = min(self.gram, 8)
        ngrams = texts.packed(slice(len(texts.data) - packed_bytes + 1), packed_bytes)
        ngrams = mix64(
            _widen_rolling_aggregate(
                ngrams, packed_bytes, self.gram, lambda left, right: mix64(left) + right
            )
        )
        anchors = _widen_rolling_aggregate(
            ngrams, 1, self.window - self.gram + 1, np.minimum
        )

        limits = np.maximum(texts.offsets[1:] - self.window + 1, texts.offsets[:-1])
        bounds = np.sort(np.concatenate([find_runs(anchors)[0], texts.offsets, limits]))
        starts, counts = bounds[:-1], np.diff(bounds)
        num_parts = -(-counts // _FRAGMENT_WINDOWS)
        part_offsets = _FRAGMENT_WINDOWS * concat_ranges(
            np.zeros_like(num_parts), num_parts
        )
        starts = starts.repeat(num_parts) + part_offsets
        counts = np.minimum(counts.repeat(num_parts) - part_offsets, _FRAGMENT_WINDOWS)
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        within_text = starts < limits[rows]
        rows = rows[within_text]
        starts = starts[within_text]
        counts = counts[within_text]

        # In periodic text the anchor recurs before it leaves the window, so one fragment can contain duplicate windows.
        anchor_hits = np.flatnonzero(ngrams[self.window - self.gram :] == anchors)
        occurrences = (
            1
            + np.searchsorted(anchor_hits, starts + counts)
            - np.searchsorted(anchor_hits, starts, "right")
        )
        anchors = anchors[starts].view(np.int64)
        return np.stack(
            [
                first_row + rows,
                starts - texts.offsets[rows],
                counts,
                anchors,
                occurrences,
            ]
        )


def _widen_rolling_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _build_window_batch(
    pieces: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    keys = pieces.select(_PIECE_KEY).take(rows)
    starts = keys["origin"].to_numpy() + starts
    bounds = [starts.astype(np.int32), (starts + counts).astype(np.int32)]
    return pa.record_batch([*keys.columns, *bounds], [*_PIECE_KEY, "start", "stop"])


def _merge_adjacent_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge contiguous window ranges into single rows. The input must be sorted."""
    for batch in batches:
        *keys, starts, stops = (column.to_numpy() for column in batch.columns)
        run_starts, counts = find_runs(
            *keys, starts - lengths_to_offsets(stops - starts)[:-1]
        )
        yield batch.take(run_starts).drop_columns("stop").append_column(
            "stop", pa.array(stops[run_starts + counts - 1])
        )


def _remove_duplicate_windows(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Remove the bytes covered by any window that is not in the document's first-occurrence ``windows``."""
    result_schema = StructType.fromDDL(
        "removed array<struct<start: long, end: long>>, kept binary, text string"
    )
    arrow_type = to_arrow_type(result_schema)

    def deduplicate_batch(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        documents = zip(texts, starts.to_pylist(), stops.to_pylist())
        return pa.array(
            [
                _remove_text_spans(
                    text.as_py(), doc_starts or [], doc_stops or [], min_bytes
                )
                for text, doc_starts, doc_stops in documents
            ],
            arrow_type,
        )

    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    deduplicated = F.arrow_udf(deduplicate_batch, result_schema).asNondeterministic()(
        data, F.col("windows.start"), F.col("windows.stop")
    )
    return unpack_row(
        docs.select("row", deduplicated.alias("cut")),
        text=F.coalesce("cut.text", "row.text"),
        n_bytes=F.octet_length(data).cast("long"),
        removed=F.col("cut.removed"),
        kept=F.coalesce("cut.kept", data),
    )


def _remove_text_spans(
    data: bytes, starts: list[int], stops: list[int], min_bytes: int
) -> tuple:
    """Return the removed spans, remaining bytes and remaining text. The last two are None if nothing is removed."""
    bounds = [0]
    for gap_start, gap_stop in zip([0, *stops], [*starts, len(data) - min_bytes + 1]):
        if gap_start >= gap_stop:
            continue
        if len(bounds) > 1 and gap_start <= bounds[-1]:
            bounds.pop()
        else:
            bounds.append(gap_start)
        bounds.append(gap_stop - 1 + min_bytes)
    if len(bounds) == 1:
        return [], None, None
    remaining_parts = [
        data[start:end] for start, end in zip(bounds[::2], [*bounds[1::2], len(data)])
    ]
    return (
        list(zip(bounds[1::2], bounds[2::2])),
        b"".join(remaining_parts),
        "".join(part.decode(errors="ignore") for part in remaining_parts),
    )
