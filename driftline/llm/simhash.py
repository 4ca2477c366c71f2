"""Near-duplicate document detection using SimHash and exact, tiled Hamming distance comparisons.

A tile holds distinct fingerprints with the same popcount. Tile pairs whose popcounts differ by more than the radius
cannot contain a match and are skipped; all other pairs are compared exhaustively using XOR and popcount.

Comparing tiles across the whole corpus would take quadratic time, so fingerprints are first partitioned into cells.
With the bits split into ``radius + 2`` blocks, matching fingerprints agree on at least two blocks. Hash-partitioning
on each pair of blocks therefore puts every match in at least one cell. The number of cells scales with the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.arrays import lengths_to_offsets, concat_ranges
from driftline.llm.columns import (
    DOCUMENT_KEY,
    apply_text_kernel,
    document_key,
    with_document_key,
)
from driftline.llm.components import to_star_edges, connected_components
from driftline.llm.texts import TextBatch
from driftline.operators.joins import join_dimension

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BUCKET_KEY = ["mask", "cell", "ones"]


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank text has fingerprint zero.
    """
    return apply_text_kernel(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    cell_size: int = 4096,
    tile_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``cell_size`` and ``tile_size`` affect
    only performance. Exact duplicates share a fingerprint and count as one node. Null and blank texts form one group.
    Duplicate rows are preserved, and long texts are not truncated. The minimum ignores null ids, so ``component_id``
    is null only if every id in the group is null. Other columns are ignored, and empty input yields empty output.
    """
    fingerprints, groups = _cluster_fingerprints(
        docs, shingle_words, radius, cell_size, tile_size
    )
    min_ids = groups.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    labels = join_dimension(
        groups.select("fingerprint", "root"), min_ids, ["root"]
    ).drop("root")
    return join_dimension(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    cell_size: int = 4096,
    tile_size: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each group of ``find_near_duplicate_groups``.

    Duplicate rows are reduced to one. Ties between different texts with equal or null ids are broken by checksum.
    """
    _, groups = _cluster_fingerprints(docs, shingle_words, radius, cell_size, tile_size)
    keep_keys = (
        groups.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.doc", "first.variant")
    )
    return (
        with_document_key(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(stored(keep_keys), DOCUMENT_KEY)
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, cell_size: int, tile_size: int
) -> DataFrame:
    """Return enough ``(high, low)`` edges to connect all distinct fingerprints within Hamming distance ``radius``."""
    masks = _block_masks(radius)
    num_cells = fingerprints.count() // cell_size + 1
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).withColumns(
        {
            "cell": F.pmod(
                F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))),
                F.lit(num_cells),
            ),
            "ones": F.bit_count("fingerprint"),
        }
    )
    # Large clusters of near duplicates skew some buckets. Split those into tiles to spread them across tasks.
    tile_counts = bucketed.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / tile_size).alias("height")
    )
    skewed = stored(tile_counts.filter("height > 1"))
    num_tiles = F.coalesce("height", F.lit(1))
    tiled = join_dimension(bucketed, skewed, _BUCKET_KEY, "left").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), num_tiles)
    )
    tiles = stored(
        tiled.groupBy(*_BUCKET_KEY, "tile").agg(
            F.collect_list("fingerprint").alias("members")
        )
    )

    target_popcount = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "ones"
    )
    source_tile = F.struct("ones", "tile").alias("home")
    probes = tiles.select(
        "mask", "cell", source_tile, F.col("members").alias("visitors"), target_popcount
    )
    probes = join_dimension(probes, skewed, _BUCKET_KEY, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    pairs = probes.filter(F.col("home") <= F.struct("ones", "tile")).join(
        tiles, [*_BUCKET_KEY, "tile"]
    )
    compare = partial(_compare_fingerprints, masks, radius)
    return pairs.select("mask", "visitors", "members").mapInArrow(
        compare, "high long, low long"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, cell_size: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their ``first`` document and component ``root``."""
    fingerprints = stored(
        with_fingerprint(
            docs.select(*document_key(), "doc_id", "text"), shingle_words
        ).drop("text")
    )
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, radius, cell_size, tile_size)
    )
    groups = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints, groups.withColumn("root", F.coalesce("root", "fingerprint"))


def _block_masks(radius: int) -> np.ndarray:
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    return np.array(
        [a | b for a, b in itertools.combinations(blocks, 2)], np.uint64
    ).view(np.int64)


def _compare_fingerprints(
    masks: np.ndarray, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for mask, *tiles in zip(
            batch["mask"].to_pylist(), batch["visitors"], batch["members"]
        ):
            left, right = (tile.values.to_numpy() for tile in tiles)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            left, right = left[rows], right[columns]
            # To avoid duplicates, emit an edge only for the first mask on which its endpoints agree.
            mask_matches = (left ^ right)[:, None] & masks == 0
            should_emit = (masks[mask_matches.argmax(axis=1)] == mask) & (left != right)
            if should_emit.any():
                edges.append(
                    np.stack(to_star_edges(left[should_emit], right[should_emit]))
                )
        yield pa.record_batch(
            list(to_star_edges(*np.concatenate(edges, axis=1))), ["high", "low"]
        )


def _compute_fingerprints(shingle_words: int, texts: TextBatch) -> list[np.ndarray]:
    words = texts.lower().words()
    word_offsets = lengths_to_offsets(words.lengths + 1)
    normalized = words.texts.data.take(
        concat_ranges(words.starts, words.lengths + 1), mode="clip"
    )
    normalized[word_offsets[1:] - 1] = ord(" ")

    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    buffer = normalized.tobytes()
    ends = word_offsets[first_words + widths.repeat(shingle_counts)] - 1
    shingles = map(
        buffer.__getitem__,
        map(slice, word_offsets[first_words].tolist(), ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)),
        "<u8",
        len(first_words),
    )

    bin_offsets = 256 * np.repeat(np.arange(len(texts)), shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    ]
