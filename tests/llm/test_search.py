from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pytest

from driftline.llm import search
from driftline.llm.definitions import NEAREST_VECTORS_SQL
from driftline.llm.queries import nearest_vectors
from driftline.llm.search import (
    local_top_k,
    assign_blocks_and_shards,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"

_rng = np.random.default_rng(1)
VECTOR_SETS = {
    "like lengths": _rng.integers(-9, 10, (1500, 16)),
    "unlike lengths": (
        _rng.normal(size=(1500, 6)) * _rng.lognormal(3, 1, (1500, 1))
    ).astype(np.int64),
    "many ties": _rng.integers(-1, 2, (1500, 3)),
    "beyond doubles": _rng.integers(-3, 4, (700, 4)) + 2**29,
}


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    top_k = []
    for query_id, query in queries:
        other_candidates = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        )
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize("space", VECTOR_SETS)
def test_pruning_does_not_change_top_k(space):
    vectors = VECTOR_SETS[space]
    ids = np.arange(len(vectors))
    scores, indices = local_top_k(vectors[::10], ids[::10], vectors, ids, 7)
    for query_id, actual in zip(ids[::10], zip(scores.tolist(), indices.tolist())):
        inner_products = enumerate((vectors @ vectors[query_id]).tolist())
        expected = sorted(
            (-score, index) for index, score in inner_products if index != query_id
        )[:7]
        assert [(-score, index) for score, index in zip(*actual)] == expected


def test_norm_and_coordinate_pruning_reduce_inner_product_count():
    vectors = VECTOR_SETS["unlike lengths"]
    with (
        mock.patch.object(search, "_admit", wraps=search._admit) as admit_spy,
        mock.patch.object(
            search, "_coordinate_bounds", wraps=search._coordinate_bounds
        ) as coordinate_bounds_spy,
    ):
        local_top_k(vectors[:20], np.arange(20), vectors, np.arange(len(vectors)), 3)
    assert coordinate_bounds_spy.called
    assert (
        sum(call.args[-1].size for call in admit_spy.call_args_list)
        < 20 * len(vectors) / 4
    )


def test_low_norm_candidates_are_pruned_before_task_assignment(spark):
    rows = list(enumerate(VECTOR_SETS["unlike lengths"].tolist()))
    queries_df = make_df(spark, rows[::10], VECTORS_SCHEMA)
    candidates_df = make_df(spark, rows, VECTORS_SCHEMA)
    sizes = {"shard_rows": 100, "block_rows": 30, "seed_rows": 40}
    assert_same_rows(
        top_inner_products(queries_df, candidates_df, 5, **sizes),
        brute_force_top_k(rows[::10], rows, 5),
    )
    blocks_df, shards_df = assign_blocks_and_shards(
        queries_df, candidates_df, 5, **sizes
    )
    assert blocks_df.count() < 150 * 15 / 3 and shards_df.count() < 1500 * 5 / 3


def test_candidate_at_pruning_threshold_wins_tie_by_id(spark):
    # High-norm candidates set the pruning threshold. Low-norm ones tie with it, or exceed it when it is negative.
    rows = [
        (1, [10, 0]),
        (2, [0, 0]),
        (3, [9, 0]),
        *((vec_id, [10, 100 * vec_id]) for vec_id in range(4, 12)),
    ]
    queries = [(20, [7, 0]), (21, [-1, -1]), (22, [0, 0])]
    result_df = top_inner_products(
        make_df(spark, queries, VECTORS_SCHEMA),
        make_df(spark, rows, VECTORS_SCHEMA),
        2,
        1,
        1,
        1,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 2))


def test_sharded_search_handles_edge_case_rows(spark):
    valid_rows = [
        *enumerate(VECTOR_SETS["many ties"][:60].tolist()),
        (70, []),
        (71, [5]),
        *[(72, [1, 1, 1, 9])] * 2,
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, (80, None), (81, [1, None]), (None, [9]), (82, [2**40])],
            VECTORS_SCHEMA,
        )
    )
    result_df = top_inner_products(
        vectors_df, vectors_df, 12, shard_rows=9, block_rows=25, seed_rows=5
    )
    assert_same_rows(result_df, brute_force_top_k(valid_rows[:-1], valid_rows, 12))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df = make_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert_same_rows(
        top_inner_products(two_row_df, two_row_df, 20), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_inner_products(two_row_df, empty_df, 20).count()
        == top_inner_products(empty_df, two_row_df, 20).count()
        == 0
    )


def test_quantize_rounds_components_down(spark):
    vectors_df = make_df(
        spark,
        [([0.5, -0.001, 0.999, math.nan, -math.inf, None, 1e30],)],
        "v array<float>",
    )
    assert collect_rows(vectors_df.select(quantize("v", 64))) == [
        ([32, -1, 63, None, None, None, None],)
    ]


def test_nearest_vectors_matches_reference_sql(spark, data_root):
    result_df = nearest_vectors(spark, str(data_root / "sf0.01"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, run_sql(NEAREST_VECTORS_SQL, data_root / "sf0.01"))
