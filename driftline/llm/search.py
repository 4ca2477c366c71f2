"""Exact top-k inner-product search with norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

Each query is first scored against a few seed candidates with the largest norms. Its k-th best seed score is a lower
bound (``floor``) on its results, which gives a minimum candidate norm. Candidates are partitioned into shards by norm,
and queries into blocks by that minimum. Both are bounded in size, and a shard is only sent to blocks that need it.

Each task splits its shard into buckets of similar norm and scans them in descending order. A query's current k-th best
score, divided by its own norm and the bucket's, is the minimum cosine similarity for a candidate: its *local threshold*.
Above 1, the search for that query stops early. High thresholds use coordinate-based pruning, and low thresholds use
only norm-based pruning. Inner products are computed exactly for the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.arrays import concat_ranges, find_runs

# Squared-norm limits below which every inner product is exact as a signed 64-bit integer and as a double, respectively.
_LONG_LIMIT, _DOUBLE_LIMIT = 2.0**62, 2.0**52
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max

_QUERY_BATCH_SIZE = 1024
_BUCKET_LENGTH_RATIO = 0.9
_MIN_BUCKET = 32
_MAX_BUCKET = 512
# Norms are binned into bands that decrease geometrically by the bucket ratio. The last band holds the zero vectors.
_LONGEST, _SHORTEST = math.sqrt(_LONG_LIMIT), 0.5
_NUM_NORM_BANDS = math.ceil(math.log(_SHORTEST / _LONGEST, _BUCKET_LENGTH_RATIO))
# Above this local threshold, the bound from a query's largest coordinates prunes enough to justify its cost.
_COORDINATE_COSINE, _FOCUS_COORDINATES = 0.75, 4
# Relative tolerance applied to bounds so that rounding errors never prune a tie.
_TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Null, non-finite and out-of-range components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _LONG_LIMIT, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    seed_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with the query's own
    id are excluded, and ties go to the smaller id. Vectors with fewer dimensions are zero-padded. Rows are dropped if
    their id, vector or any component is null, or if their norm is 2**31 or more, since scores could overflow.
    Duplicate candidates are preserved, duplicate queries are deduplicated, and different queries with the same id are
    ranked separately. If either input is empty, the result is empty.

    The three size parameters only affect performance. The driver collects the top ``k + seed_rows`` candidates by norm.
    """
    blocks, shards = assign_blocks_and_shards(
        queries, candidates, k, shard_rows, block_rows, seed_rows
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(
        search, "query_id long, mark long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def assign_blocks_and_shards(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int,
    block_rows: int,
    seed_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate queries and candidates, and replicate each to every (``block``, ``shard``) pair that needs it."""
    candidates = (
        _filter_valid_vectors(candidates).groupBy("vec_id", "vector", "length").count()
    )
    candidates = stored(candidates.withColumn("band", _norm_band(F.col("length"))))
    seeds = (
        candidates.orderBy(F.desc("length"), "vec_id")
        .limit(k + seed_rows)
        .select("vec_id", "vector")
        .toArrow()
    )

    def get_kth_seed_score(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        block = pa.table(
            {"vec_id": ids, "vector": vectors, "floor": np.full(len(ids), _LOWEST)}
        )
        return pa.array(_top_k_in_shard(block, seeds, k)[0][:, -1])

    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn(
            "floor", F.arrow_udf(get_kth_seed_score, "long")("vec_id", "vector")
        )
    )
    queries = stored(
        queries.withColumn(
            "band", _norm_band(F.try_divide("floor", "length") * (1 - _TOLERANCE))
        )
    )

    # A query needs every band up to its own. With candidates ordered by descending norm and the least selective
    # queries first, each row only has to be paired with a prefix of the other side.
    query_counts = _count_rows_per_band(queries)
    candidate_counts = _count_rows_per_band(candidates)
    query_ends = query_counts[::-1].cumsum()[::-1]
    candidate_ends = candidate_counts.cumsum()
    return (
        _partition_and_replicate(
            queries,
            "block",
            block_rows,
            query_counts,
            query_ends,
            "shard",
            -(-candidate_ends // shard_rows),
        ),
        _partition_and_replicate(
            candidates,
            "shard",
            shard_rows,
            candidate_counts,
            candidate_ends,
            "block",
            -(-query_ends // block_rows),
        ),
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    valid_rows = typed_rows.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _LONG_LIMIT)
    )
    return valid_rows.withColumn("length", F.sqrt(squared_norm))


def _norm_band(length: Column) -> Column:
    relative_norm = F.least(F.greatest(length, F.lit(_SHORTEST)) / _LONGEST, F.lit(1.0))
    return F.floor(F.log(_BUCKET_LENGTH_RATIO, relative_norm))


def _count_rows_per_band(rows: DataFrame) -> np.ndarray:
    band_counts = rows.groupBy("band").count().toArrow()
    sizes = np.zeros(_NUM_NORM_BANDS, np.int64)
    sizes[band_counts["band"].to_numpy()] = band_counts["count"].to_numpy()
    return sizes


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    partition_rows: int,
    sizes: np.ndarray,
    ends: np.ndarray,
    replica_col: str,
    others: np.ndarray,
) -> DataFrame:
    """Assign rows to ``partition_col`` groups of about ``partition_rows``, and replicate them across ``replica_col``.

    A band's rows hash to the ``sizes[band]`` positions before ``ends[band]`` and are copied to the first ``others[band]`` groups.
    """
    bands = pa.table(
        {
            "band": np.arange(_NUM_NORM_BANDS),
            "size": sizes,
            "before": ends - sizes,
            "others": others,
        }
    )
    joined = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(bands).filter("others > 0")),
        "band",
    )
    return (
        joined.withColumn("mark", F.xxhash64("vec_id", "vector"))
        .withColumn(
            partition_col, F.expr(f"(before + pmod(mark, size)) DIV {partition_rows}")
        )
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .drop("length", *bands.column_names)
    )


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    vector_type = block["vector"].type
    matrix = _to_matrix(
        pa.chunked_array(
            [*block["vector"].chunks, *shard["vector"].cast(vector_type).chunks],
            vector_type,
        )
    )
    query_ids = block["vec_id"].to_numpy()
    min_scores = block["floor"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    batches = np.array_split(np.arange(len(block)), len(block) // _QUERY_BATCH_SIZE + 1)
    results = (
        local_top_k(
            matrix[batch],
            query_ids[batch],
            matrix[len(block) :],
            ids,
            k,
            min_scores[batch],
        )
        for batch in batches
    )
    return tuple(map(np.concatenate, zip(*results)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    scores, indices = _top_k_in_shard(block, shard, k)
    rows, ranks = np.nonzero(scores > _LOWEST)
    num_copies = np.minimum(shard["count"].to_numpy()[indices[rows, ranks]], k - ranks)
    rows = rows.repeat(num_copies)
    ranks = ranks.repeat(num_copies)
    columns = [
        query_ids[rows],
        block["mark"].to_numpy()[rows],
        ids[indices[rows, ranks]],
        scores[rows, ranks],
    ]
    return pa.table(columns, ["query_id", "mark", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def local_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
    min_scores: np.ndarray | int = _LOWEST,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and their row indices in ``vectors``, breaking ties by lowest index.

    If fewer than ``k`` candidates reach the query's minimum score, its scores are padded with the minimum int64 value.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    if query_norms.max(initial=0) * norms.max(initial=0) < _DOUBLE_LIMIT:
        queries = queries.astype(float)
        vectors = vectors.astype(float)
    scores = np.full((len(queries), k), np.reshape(min_scores, (-1, 1)))
    indices = np.full((len(queries), k), _HIGHEST)
    for bucket in _bucket_by_norm(norms):
        thresholds = scores[:, -1]
        norm_bounds = query_norms * (1 + _TOLERANCE)
        (rows,) = np.nonzero(norm_bounds * norms[bucket[0]] >= thresholds)
        if not len(rows):
            break
        candidate_mask = (
            norm_bounds[rows, None] * norms[bucket] >= thresholds[rows, None]
        )
        use_coordinates = (
            thresholds[rows] > _COORDINATE_COSINE * norm_bounds[rows] * norms[bucket[0]]
        )
        if use_coordinates.any():
            candidate_mask[use_coordinates] = (
                _coordinate_bounds(queries[rows[use_coordinates]], vectors[bucket])
                >= thresholds[rows[use_coordinates], None]
            )

        rows = rows[candidate_mask.any(axis=1)]
        bucket = bucket[candidate_mask.any(axis=0)]
        products = (queries[rows] @ vectors[bucket].T).astype(np.int64)
        products[query_ids[rows, None] == ids[bucket]] = _LOWEST
        _admit(scores, indices, rows, bucket, products)
    return np.where(indices < _HIGHEST, scores, _LOWEST), indices


def _bucket_by_norm(norms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield buckets of row indices with similar norms, in descending order of norm."""
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_LENGTH_RATIO, "right"
            )
            - start
        )
        size = min(max(num_similar, _MIN_BUCKET), _MAX_BUCKET)
        yield order[start : start + size]
        start += size


def _coordinate_bounds(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner-product upper bounds: exact over each query's largest coordinates, Cauchy-Schwarz over the rest."""
    queries = queries.astype(float)
    transposed = vectors.T.astype(float, order="C")
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    query_coords = np.take_along_axis(queries, focus_dims, axis=1)[:, :, None]
    vector_coords = transposed[focus_dims]
    query_sq_norms = (queries**2).sum(axis=1, keepdims=True)
    sq_norms = (transposed**2).sum(axis=0)
    residual_sq = np.abs(
        (query_sq_norms - (query_coords**2).sum(axis=1))
        * (sq_norms - (vector_coords**2).sum(axis=1))
    )
    return (
        (query_coords * vector_coords).sum(axis=1)
        + np.sqrt(residual_sq)
        + _TOLERANCE * np.sqrt(query_sq_norms * sq_norms)
    )


def _admit(
    scores: np.ndarray,
    places: np.ndarray,
    rows: np.ndarray,
    bucket: np.ndarray,
    products: np.ndarray,
) -> None:
    """Merge a bucket's ``products`` in place into the top-k ``scores`` and indices (``places``) of the queries in ``rows``."""
    k = scores.shape[1]
    thresholds = scores[rows, -1:]
    is_better = (products > thresholds) | (
        (products == thresholds) & (bucket < places[rows, -1:])
    )
    if (exceeds_k := is_better.sum(axis=1) > k).any():
        is_better[exceeds_k] &= (
            products[exceeds_k]
            >= np.partition(products[exceeds_k], -k, axis=1)[:, [-k]]
        )
    hit_rows, hit_cols = np.nonzero(is_better)
    updated_rows = rows[hit_rows[find_runs(hit_rows)[0]]]
    query_indices = np.concatenate([updated_rows.repeat(k), rows[hit_rows]])
    all_scores = np.concatenate(
        [scores[updated_rows].ravel(), products[hit_rows, hit_cols]]
    )
    all_indices = np.concatenate([places[updated_rows].ravel(), bucket[hit_cols]])
    order = np.lexsort((all_indices, ~all_scores, query_indices))
    top_k = order[
        concat_ranges(find_runs(query_indices[order])[0], np.full(len(updated_rows), k))
    ].reshape(-1, k)
    scores[updated_rows], places[updated_rows] = all_scores[top_k], all_indices[top_k]
