"""Proxy quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.functions.codes import region_code_at_level, extract_country
from regiscale.functions.numeric import allocate_by_weight
from regiscale.model import LAU, NUTS3
from regiscale.operators.exact_sums import finalize_totals, compute_partial_totals
from regiscale.operators.hierarchy import (
    PARENT_KEY,
    Hierarchy,
    with_self_as_parent,
    explode_ancestors,
)
from regiscale.operators.weights import explode_weights
from regiscale.sources.scratch import materialize

DRIFT_TOLERANCE = 0.01
MIN_REGIONS_TO_CORRELATE = 3


def count_confidence_limiters(sources: DataFrame, weights: DataFrame) -> DataFrame:
    """Count, per country and variable, how often the source, proxy or operands limit an allocated value's confidence.

    ``sources`` must include ``proxy_confidence``. Both sides are pre-aggregated by confidence level and the counts
    are multiplied, which avoids building every source-target pair.
    """
    join_keys = [*PARENT_KEY, "proxy_detail_id"]
    confidence_cols = {
        "by_source": "confidence_level_id",
        "by_proxy": "proxy_confidence",
        "by_operands": "weight_confidence",
    }
    source_counts = (
        with_self_as_parent(sources)
        .groupBy(*join_keys, "var_detail_id", "confidence_level_id", "proxy_confidence")
        .count()
    )
    exploded_weights = explode_weights(explode_ancestors(weights))
    target_counts = exploded_weights.groupBy(*join_keys, "weight_confidence").agg(
        F.count("*").alias("receivers")
    )
    pair_count = F.col("count") * F.col("receivers")
    min_confidence = F.least(*confidence_cols.values())
    return (
        source_counts.join(target_counts, join_keys)
        .groupBy(extract_country("parent_code"), "var_detail_id")
        .agg(
            F.sum(pair_count).alias("pairs"),
            (F.sum(pair_count * min_confidence) / F.sum(pair_count)).alias(
                "mean_rating"
            ),
            *(
                F.sum(
                    F.when(F.col(column) == min_confidence, pair_count).otherwise(0)
                ).alias(name)
                for name, column in confidence_cols.items()
            ),
        )
    )


def compute_level_drift(allocated: DataFrame) -> DataFrame:
    """Compare each NUTS3 region's direct allocation with the sum over its municipalities, per variable."""
    direct_value = F.col("direct_value")
    lau_value = F.col("lau_value")
    exceeds_tolerance = F.abs(direct_value - lau_value) > DRIFT_TOLERANCE * F.greatest(
        F.abs(direct_value), F.abs(lau_value)
    )
    return (
        allocated.groupBy(
            region_code_at_level(NUTS3).alias("nuts3_code"), "var_detail_id"
        )
        .agg(
            F.sum(F.when(F.col("resolution") == NUTS3, F.col("value"))).alias(
                "direct_value"
            ),
            F.sum(F.when(F.col("resolution") == LAU, F.col("value"))).alias(
                "lau_value"
            ),
        )
        .withColumn("drifts", F.coalesce(exceeds_tolerance, F.lit(True)))
    )


def backtest_proxies(
    actuals: DataFrame, weights: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Compute, per variable and proxy, the share misallocated when NUTS3 sums are disaggregated to municipalities.

    Each municipality's actual values and weights are packed into one row, whose size is bounded by the catalogs, and
    are only exploded inside the aggregations. This avoids shuffling a row per municipality, variable and proxy.
    """
    actuals_by_region = (
        actuals.dropna(subset="value")
        .groupBy("region_id")
        .agg(_collect_map("var_detail_id", "value").alias("truths"))
    )
    municipalities = materialize(
        weights.join(actuals_by_region, "region_id")
    ).withColumn("parent_code", region_code_at_level(NUTS3))
    observations = municipalities.selectExpr(
        "*", "explode(truths) AS (var_detail_id, value)"
    ).drop("truths")

    area_keys = ["parent_code", "var_detail_id"]
    keys = [*area_keys, "proxy_detail_id"]
    sums = finalize_totals(
        compute_partial_totals(explode_weights(observations), keys, "value"),
        keys,
        "value",
    )
    proxy_totals = sums.withColumn(
        "total", F.struct("value", F.col("total_weight").alias("weight"), "size")
    )
    totals = proxy_totals.groupBy(area_keys).agg(
        _collect_map("proxy_detail_id", "total").alias("totals")
    )
    joined = hierarchy.fan_out(totals, municipalities, ["parent_code"], [LAU])
    with_actuals = joined.withColumn("value", F.expr("truths[var_detail_id]")).filter(
        F.col("value").isNotNull()
    )

    estimate = allocate_by_weight(
        F.col("total.value"),
        F.col("weight"),
        F.col("total.weight"),
        F.col("total.size"),
    )
    misallocated_share = F.try_divide(
        F.sum(F.abs(estimate - F.col("value"))), 2 * F.sum(F.abs("value"))
    )
    return (
        explode_weights(with_actuals)
        .withColumn("total", F.expr("totals[proxy_detail_id]"))
        .groupBy("var_detail_id", "proxy_detail_id")
        .agg(
            F.count("*").alias("municipalities"),
            F.round(misallocated_share, 9).alias("misplaced_share"),
        )
    )


def compute_correlations(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each target-candidate pair over the parent codes where both are non-null."""
    x = targets.selectExpr(
        "parent_code", "var_detail_id AS target_id", "value AS x"
    ).dropna()
    y = candidates.selectExpr(
        "parent_code", "var_detail_id AS candidate_id", "value AS y"
    ).dropna()
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        x.join(y, "parent_code")
        .groupBy("target_id", "candidate_id")
        .agg(
            F.count("*").alias("regions"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("regions") >= MIN_REGIONS_TO_CORRELATE)
    )


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))
