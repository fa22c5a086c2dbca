"""Similarity search and clustering of municipalities by size, land cover and terrain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.learning.features import FeatureScaler
from regiscale.learning.neighbours import find_nearest_neighbours
from regiscale.learning.typology import Typology, fit_kmeans
from regiscale.operators.shaping import pivot_variables
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.sources.scratch import materialize
from regiscale.sources.versions import FIRST_VERSION, OutputDir

PROFILE_VARIABLES = (
    "residents",
    "land_area",
    "cropland_area",
    "woodland_area",
    "peak_elevation",
)


def peer_municipalities(
    spark: SparkSession,
    input_dir: InputDir,
    variables: Sequence[str] = PROFILE_VARIABLES,
    peers: int = 5,
) -> DataFrame:
    """Find each municipality's nearest neighbours in feature space, across all countries, for benchmarking.

    The search is exact. Municipalities missing any of the ``variables`` are excluded.
    """
    features_df, _ = _build_feature_vectors(Inputs(spark, input_dir), variables)
    return find_nearest_neighbours(features_df, len(variables), peers)


def municipality_typology(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    variables: Sequence[str] = PROFILE_VARIABLES,
    types: int = 4,
) -> DataFrame:
    """Cluster municipalities into types with k-means, so that proxies and results can be evaluated per type.

    The scaler and centroids are saved to ``models/typology.json``, which ``Typology`` can use to classify new
    municipalities.
    """
    inputs = Inputs(spark, input_dir)
    with inputs.write(
        output_dir, version, "typology", variables=list(variables), types=types
    ) as target:
        features_df, scaler = _build_feature_vectors(inputs, variables)
        clustered_df, centroids = fit_kmeans(features_df, types)
        Typology(list(variables), scaler, centroids).save(
            target.folder / "models/typology.json"
        )
    return clustered_df.select("region_code", "type_id", "distance")


def _build_feature_vectors(
    inputs: Inputs, variables: Sequence[str]
) -> tuple[DataFrame, FeatureScaler]:
    wide_df = pivot_variables(
        inputs.municipal_values(*variables), inputs.catalog, variables, ["region_code"]
    )
    complete_df = materialize(wide_df.filter(F.forall("values", F.isnotnull)))
    scaler = FeatureScaler.fit(complete_df, len(variables))
    return complete_df.select("region_code", scaler.features()), scaler
