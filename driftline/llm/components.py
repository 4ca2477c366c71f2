"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import collect_metrics, stored
from driftline.operators.joins import join_dimension


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges_df`` holds undirected edges ``(high, low)`` with ``high > low``. The number of iterations is logarithmic in
    component size, and each is materialized to the shared folder. High-degree nodes are pre-aggregated before the
    shuffle and salted in joins.
    """
    while True:
        edges_df = stored(edges_df)
        neighbors_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes_df = stored(
            neighbors_df.groupBy("node").agg(
                F.min(F.least("node", "other")).alias("root"),
                ((F.count("*") > 1) & (F.min("other") < F.col("node"))).alias(
                    "unsettled"
                ),
            )
        )
        if not collect_metrics(nodes_df, unsettled=F.count_if("unsettled"))[
            "unsettled"
        ]:
            return nodes_df.select("node", "root")
        # Large-star: connect each node's larger neighbors to the smallest node in its neighborhood.
        rewired_df = join_dimension(
            edges_df, nodes_df.select(F.col("node").alias("low"), "root"), ["low"]
        ).select("high", "root")
        # Small-star: connect each node and its smaller neighbors to the smallest of them.
        rewired_df = join_dimension(
            rewired_df,
            rewired_df.groupBy("high").agg(F.min("root").alias("low")),
            ["high"],
        )
        edges_df = rewired_df.select(
            F.coalesce(F.nullif("root", "low"), "high").alias("high"), "low"
        ).distinct()


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to a spanning forest that links each node directly to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]
