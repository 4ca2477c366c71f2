from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from driftline.llm.components import connected_components
from driftline.llm.queries import simhash_groups
from driftline.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from driftline.session import SEGMENT_ROWS_SETTING, session_settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(
    fingerprints: set[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in itertools.combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= radius
    ]


def reference_clusters(rows: list) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = {fingerprint: fingerprint for _, fingerprint in fingerprints}
    roots |= reference_connected_components(find_pairs_within_radius(set(roots), 2))
    min_id_by_root = {
        roots[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in fingerprints if row[0] is not None)
        )[::-1]
    }
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


@pytest.fixture(scope="module")
def family_rows() -> list:
    rows = [
        (i, f"{generate_prose(1, 900)} {generate_prose(i, 1 + i % 5)}")
        for i in range(40)
    ]
    return (
        rows
        + [(100 + i, generate_prose(i % 7, 30).upper()) for i in range(60)]
        + make_edge_case_rows()
    )


def test_groups_match_all_pairs_comparison(spark, family_rows):
    expected = [
        (doc_id, signed(fingerprint), group_id)
        for doc_id, fingerprint, group_id in reference_clusters(family_rows)
    ]
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 3
    )
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, family_rows)), expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, family_rows):
    docs_df = make_documents_df(spark, family_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representative_ids = {group_id for *_, group_id in reference_clusters(family_rows)}
    assert_same_rows(
        deduplicated_df,
        list({row for row in collect_rows(docs_df) if row[0] in representative_ids}),
    )


@pytest.mark.parametrize("radius", [2, 3])
def test_small_cell_and_tile_sizes_preserve_connectivity(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 3, 2**64 - 1, 2**63 - 1}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fingerprint)
    fingerprints_df = make_df(
        spark, zip(map(signed, fingerprints)), "fingerprint bigint"
    )
    edges = collect_rows(
        build_fingerprint_edges(fingerprints_df, radius, cell_size=100, tile_size=3)
    )
    expected = [
        tuple(map(signed, pair))
        for pair in find_pairs_within_radius(fingerprints, radius)
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_long_chains_and_star_graphs_are_labelled_with_min_node(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    with session_settings(
        spark,
        {SEGMENT_ROWS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        components_df = connected_components(
            make_df(spark, edges * 2, "high bigint, low bigint")
        )
    assert_same_rows(components_df, list(reference_connected_components(edges).items()))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_simhash_groups_matches_brute_force(spark, data_root):
    rows = collect_rows(
        run_sql("SELECT doc_id, text FROM documents", data_root / "sf0.001")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_clusters(rows)
    ]
    assert_same_rows(simhash_groups(spark, str(data_root / "sf0.001")), expected)
