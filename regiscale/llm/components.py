"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm.corpus import store
from regiscale.operators.skew import join_lookup
from regiscale.sources.scratch import release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``. Each edge must join two distinct long IDs, ``node`` and ``other``.

    Each iteration merges every node into the node with the lowest random rank within two hops, until no edges remain.
    The number of iterations is logarithmic in the length of the longest path. Neighbours are only aggregated, never
    collected into a list, and each iteration is materialized, so losing an executor costs only part of one iteration.
    """
    arcs_df = store(_symmetrize_edges(edges_df))
    mappings = []
    while not arcs_df.isEmpty():
        seed = F.lit(len(mappings))

        def min_by_rank(candidate: Column, seed: Column = seed) -> Column:
            return F.min_by(candidate, F.xxhash64(seed, candidate)).alias("component")

        min_endpoint = F.when(
            F.xxhash64(seed, "node") < F.xxhash64(seed, "other"), F.col("node")
        ).otherwise(F.col("other"))
        one_hop_df = store(arcs_df.groupBy("node").agg(min_by_rank(min_endpoint)))
        two_hop_df = join_lookup(arcs_df, one_hop_df, ["node"])
        mappings.append(
            store(
                two_hop_df.groupBy(F.col("other").alias("node")).agg(
                    min_by_rank(F.col("component"))
                )
            )
        )
        # The edges are symmetric. Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
        relabelled_df = arcs_df
        for _ in range(2):
            relabelled_df = join_lookup(
                relabelled_df, mappings[-1], ["node"]
            ).selectExpr("other AS node", "component AS other")
        previous_df = arcs_df
        arcs_df = store(relabelled_df.filter("node != other").distinct())
        release(previous_df, one_hop_df)

    labels_df = (
        mappings.pop() if mappings else arcs_df.withColumnRenamed("other", "component")
    )
    for mapping_df in reversed(mappings):
        lookup_df = labels_df.selectExpr("node AS component", "component AS final")
        joined_df = join_lookup(mapping_df, lookup_df, ["component"], "left")
        previous_df = labels_df
        labels_df = store(
            joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
        release(previous_df, mapping_df)
    return labels_df


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component. Tasks use this to prune redundant edges locally."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    ).distinct()
