"""Allocation keys: the share of each region in each of its ancestors."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.functions.codes import parent_code
from regiscale.functions.lookups import map_values
from regiscale.functions.numeric import allocate_by_weight
from regiscale.model import LEVELS, PARENT_LEVELS, TARGET_LEVELS
from regiscale.operators.exact_sums import (
    finalize_totals,
    merge_partial_totals,
    compute_partial_totals,
)
from regiscale.operators.hierarchy import (
    PARENT_KEY,
    Hierarchy,
    with_self_as_parent,
    explode_ancestors,
)
from regiscale.operators.weights import explode_weights
from regiscale.sources.scratch import materialize

_PARENT_LEVEL_BY_LEVEL = {
    level: parent_level for parent_level, level in itertools.pairwise(LEVELS)
}


def compute_ancestor_shares(weights: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Compute each region's share of each known ancestor per proxy, among the siblings that have a weight.

    Regions with the same direct parent share all their ancestors. Totals are therefore pre-aggregated by direct
    parent, so the weights are shuffled once instead of once per ancestor.
    """
    group_keys = ["resolution", "proxy_detail_id", "slot"]
    with_parent_level = weights.withColumn(
        "parent_level", map_values("resolution", _PARENT_LEVEL_BY_LEVEL, "string")
    )
    children = with_parent_level.select(
        *weights.columns, parent_code().alias("parent_code")
    )
    partial_totals = materialize(
        compute_partial_totals(explode_weights(children), ["parent_code", *group_keys])
    )
    ancestor_partials = explode_ancestors(
        partial_totals.withColumnRenamed("parent_code", "region_code")
    )
    keys = [*PARENT_KEY, *group_keys]

    parent_ids = with_self_as_parent(hierarchy.at(*PARENT_LEVELS)).select(
        *PARENT_KEY, F.col("region_id").alias("parent_id")
    )
    totals = finalize_totals(
        merge_partial_totals(ancestor_partials, keys), keys
    ).withColumnRenamed("size", "siblings")
    ancestor_links = ancestor_partials.select("region_code", *keys).distinct()
    ancestor_totals = hierarchy.join_parents(
        ancestor_links, totals.join(parent_ids, list(PARENT_KEY)), keys
    )
    totals_by_parent = ancestor_totals.selectExpr(
        "region_code AS parent_code",
        *group_keys,
        "parent_id",
        "total_weight",
        "siblings",
    )
    pairs = hierarchy.fan_out(
        totals_by_parent, children, ["parent_code", "resolution"], TARGET_LEVELS
    )
    weight = F.get("weights", "slot")["weight"]
    return pairs.filter(weight.isNotNull()).select(
        "proxy_detail_id",
        "parent_id",
        "region_id",
        "siblings",
        allocate_by_weight(
            F.lit(1.0), weight, F.col("total_weight"), F.col("siblings")
        ).alias("share"),
        (F.col("total_weight") == 0).alias("is_bad_proxy"),
    )
