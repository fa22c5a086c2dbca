"""Imputation of missing municipal values from ancestor regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.catalog import Variable, explode_variable_ids
from regiscale.functions.lookups import map_values
from regiscale.model import CODE_LENGTH, LAU
from regiscale.operators.hierarchy import PARENT_KEY, Hierarchy, explode_ancestors
from regiscale.sources.scratch import materialize

IMPUTED_CONFIDENCE = 1


def impute_from_ancestors(
    values: DataFrame, hierarchy: Hierarchy, variables: Sequence[Variable]
) -> DataFrame:
    """Return one row per municipality and variable, filling gaps with the mean of the nearest ancestor with data.

    ``origin`` is the level that the value comes from. Means are computed from reported values only.
    """
    reported = materialize(values.dropna(subset="value"))
    area_keys = [*PARENT_KEY, "var_detail_id"]
    ancestor_means = (
        explode_ancestors(reported)
        .groupBy(area_keys)
        .agg(F.avg("value").alias("value"))
    )
    expected = hierarchy.at(LAU).select("*", explode_variable_ids(variables))
    missing = expected.join(reported, ["region_id", "var_detail_id"], "left_anti")

    ancestor_depth = F.when(
        F.col("value").isNotNull(), map_values("parent_level", CODE_LENGTH, "int")
    )
    imputed = (
        hierarchy.join_parents(
            explode_ancestors(missing), ancestor_means, area_keys, "left"
        )
        .groupBy("region_code", "var_detail_id")
        .agg(
            F.max_by("value", ancestor_depth).alias("value"),
            F.max_by("parent_level", ancestor_depth).alias("origin"),
        )
        .withColumn(
            "confidence_level_id",
            F.when(F.col("value").isNotNull(), IMPUTED_CONFIDENCE),
        )
    )
    return (
        reported.withColumn("origin", F.lit(LAU))
        .select(imputed.columns)
        .unionByName(imputed)
    )
