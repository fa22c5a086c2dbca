"""Exact k-nearest-neighbour search without a cross join.

A k-d tree partitions the feature space into cells of roughly 1,000 to 2,000 points. A point's neighbours within its own
cell give an upper bound on its search radius, so it is replicated only to the few cells within that radius.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscale.learning import cells
from regiscale.learning.cells import KDTree, find_nearest_within_radius
from regiscale.operators.skew import join_skewed
from regiscale.sources.scratch import materialize

POINTS_PER_CELL = 2048
SAMPLES_PER_CELL = 64
# Caps the data that is collected and broadcast. Beyond this limit the cells grow instead of the sample. Each task
# subdivides its cell again, so the cost per point stays the same.
MAX_SAMPLE_SIZE = 500_000
POINTS_PER_LEAF = 128

# Pickle the cells module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)


def find_nearest_neighbours(points_df: DataFrame, width: int, count: int) -> DataFrame:
    """Find each region's ``count`` nearest other regions, given ``region_code`` and ``features`` of length ``width``.

    Duplicate points are queried once, and only the first ``count`` + 1 of each group of duplicates can be neighbours.
    """
    k = count + 1
    duplicate_rank = F.row_number().over(
        Window.partitionBy("features").orderBy("region_code")
    )
    candidates = materialize(
        points_df.withColumn("twin", duplicate_rank).where(F.col("twin") <= k)
    )

    distance_rank = F.row_number().over(
        Window.partitionBy("features").orderBy("distance", "peer_code")
    )
    top_k_df = (
        _search_neighbours(candidates, width, k)
        .withColumn("closeness", distance_rank)
        .where(F.col("closeness") <= k)
        .groupBy("features")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_code"))).alias(
                "shortlist"
            )
        )
    )
    other_peers = F.slice(
        F.filter("shortlist", lambda peer: peer.peer_code != F.col("region_code")),
        1,
        count,
    )
    joined_df = join_skewed(points_df, top_k_df, ["features"])
    peers_df = joined_df.select(
        "region_code", F.posexplode(other_peers).alias("at", "peer")
    )
    return peers_df.select(
        "region_code",
        (F.col("at") + 1).alias("peer_rank"),
        "peer.peer_code",
        "peer.distance",
    )


def _build_kd_tree(candidates: DataFrame, width: int, k: int) -> KDTree:
    fraction = min(
        SAMPLES_PER_CELL / POINTS_PER_CELL, MAX_SAMPLE_SIZE / max(1, candidates.count())
    )
    sample = (
        candidates.select("features").sample(fraction, seed=0).toArrow()["features"]
    )
    coordinates = sample.combine_chunks().flatten().to_numpy().reshape(-1, width)
    return KDTree.around(coordinates, max(SAMPLES_PER_CELL, 2 * k), k)


def _search_neighbours(candidates: DataFrame, width: int, k: int) -> DataFrame:
    """Return a superset of each distinct point's ``k`` nearest neighbours, as ``peer_code`` and ``distance`` rows."""
    tree_broadcast = candidates.sparkSession.sparkContext.broadcast(
        tuple(_build_kd_tree(candidates, width, k))
    )

    @F.pandas_udf("long")
    def assign_cell(features: pd.Series) -> pd.Series:
        return pd.Series(KDTree(*tree_broadcast.value).containing(np.stack(features)))

    def replicate_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_points = np.stack(cell_pdf.features)
        queries = cell_points[cell_pdf.twin == 1]
        sq_radius = np.zeros(len(queries))
        for rows, _, sq_distances in find_nearest_within_radius(
            queries, cell_points, k, None, POINTS_PER_LEAF
        ):
            np.maximum.at(sq_radius, rows, sq_distances)
        rows, cell_ids = KDTree(*tree_broadcast.value).within(queries, sq_radius)
        return pd.DataFrame(
            {
                "cell": cell_ids,
                "features": list(queries[rows]),
                "squared_radius": sq_radius[rows],
            }
        )

    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries = np.stack(query_pdf.features)
        sq_radius = query_pdf.squared_radius.to_numpy()
        blocks = find_nearest_within_radius(
            queries, np.stack(cell_pdf.features), k, sq_radius, POINTS_PER_LEAF
        )
        rows, columns, sq_distances = (
            np.concatenate(parts) for parts in zip(*blocks, strict=True)
        )
        peers = cell_pdf.region_code.to_numpy()[columns]
        return pd.DataFrame(
            {
                "features": list(queries[rows]),
                "peer_code": peers,
                "distance": np.sqrt(sq_distances),
            }
        )

    def group_by_cell():
        return candidates.withColumn("cell", assign_cell("features")).groupBy("cell")

    query_df = group_by_cell().applyInPandas(
        replicate_queries, "cell long, features array<double>, squared_radius double"
    )
    cogrouped = query_df.groupBy("cell").cogroup(group_by_cell())
    return cogrouped.applyInPandas(
        search_cell, "features array<double>, peer_code string, distance double"
    )
