"""Cluster municipalities into types with k-means."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regiscale.learning.features import FeatureScaler, euclidean_distance_to
from regiscale.sources.files import AtomicPath

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# In standard deviations. Once no centroid moves further than this, well under 1% of the points still change cluster.
TOLERANCE = 0.005
SEED = 1

Points = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Typology:
    """Fitted model for assigning a type to new municipalities: the variables, their scaler and the cluster means."""

    variables: Sequence[str]
    scaling: FeatureScaler
    means: Points

    @classmethod
    def load(cls, path: AtomicPath) -> Typology:
        saved = path.read_json()
        return cls(
            saved["variables"], FeatureScaler(**saved["scaling"]), saved["means"]
        )

    def save(self, path: AtomicPath) -> None:
        path.write_json(asdict(self))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``type_id`` of the nearest cluster mean and the ``distance`` to it, given a ``values`` array."""
        return _assign_clusters(
            df.select("*", self.scaling.features()), self.means, self.means
        )


def fit_kmeans(points_df: DataFrame, types: int) -> tuple[DataFrame, Points]:
    """Fit k-means and return the points with ``type_id`` and ``distance`` to their cluster mean, plus the means.

    No cluster is empty. There are fewer than ``types`` clusters only if there are fewer distinct points.
    """
    if points_df.isEmpty():
        return (
            points_df.selectExpr(
                "*", "int(NULL) AS type_id", "double(NULL) AS distance"
            ),
            [],
        )
    kmeans = KMeans(k=types, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=SEED)
    model = kmeans.fit(points_df.select(array_to_vector("features").alias("features")))
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "the types had not settled after %d iterations; some members may be nearer another",
            MAX_ITERATIONS,
        )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        clusters = _compute_cluster_stats(
            _assign_clusters(points_df, centres, centres), len(centres[0])
        )
        centres = [centres[cluster.type_id] for cluster in clusters]
        means = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.has_distinct_points]
        if len(clusters) == types or not splittable:
            return _assign_clusters(points_df, centres, means), means
        # Random initialisation can miss a rare point among many duplicates, so seed a cluster at the farthest point.
        centres = [*means, max(splittable, key=lambda cluster: cluster.radius).farthest]


def _assign_clusters(points_df: DataFrame, centres: Points, means: Points) -> DataFrame:
    nearest = F.expr("int(array_position(gaps, array_min(gaps))) - 1")
    assigned_df = points_df.withColumn(
        "gaps", F.array(*map(euclidean_distance_to, centres))
    ).withColumn("type_id", nearest)
    return assigned_df.withColumn(
        "distance", F.get(F.array(*map(euclidean_distance_to, means)), "type_id")
    ).drop("gaps")


def _compute_cluster_stats(assigned_df: DataFrame, num_features: int) -> list[Row]:
    stats_df = assigned_df.groupBy("type_id").agg(
        F.array(*(F.avg(F.col("features")[k]) for k in range(num_features))).alias(
            "mean"
        ),
        (F.min("features") != F.max("features")).alias("has_distinct_points"),
        F.max("distance").alias("radius"),
        F.max_by("features", "distance").alias("farthest"),
    )
    return sorted(stats_df.collect())
