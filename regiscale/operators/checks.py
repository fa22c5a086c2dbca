"""Data quality checks on a fact table: cross-level reconciliation, coverage, diffs and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import (
    Catalog,
    Variable,
    explode_variable_ids,
    matches_variables,
    map_variable_property,
)
from regiscale.functions.codes import extract_country, parent_code
from regiscale.operators.hierarchy import Hierarchy
from regiscale.operators.ordering import compute_country_medians
from regiscale.operators.rollup import aggregate_by_method
from regiscale.operators.sizing import repartition_for_aggregation
from regiscale.operators.staging import is_on_grid
from regiscale.sources.schemas import SCENARIO_KEY
from regiscale.sources.scratch import materialize
from regiscale.sources.small import create_small_df

# Roll-ups are rounded to five decimals, and large sums accumulate floating-point error.
ABSOLUTE_TOLERANCE = 0.00001
RELATIVE_TOLERANCE = 1e-9
# A value counts as unchanged if it stays within the published precision plus floating-point summation error.
_UNMOVED_ABSOLUTE, _UNMOVED_RELATIVE = 1e-5, 1e-9
_BYTES_PER_STATISTIC = 80


def reconcile(facts: DataFrame, hierarchy: Hierarchy, catalog: Catalog) -> DataFrame:
    """Reconcile each variable's native level with every other level, per parent region.

    Only pairs that include the native level are compared, because every other level is derived directly from it.
    Parent and child rows go through a single aggregation, so no outer join is needed to detect a missing side.
    """
    variables = [
        variable
        for variable in catalog.variables
        if variable.method and catalog.native_level(variable)
    ]
    level_roles = [
        (native, level, parent, child, level == parent)
        for parent in model.LEVELS
        for child in model.get_finer_levels(parent)
        for native in (parent, child)
        for level in (parent, child)
    ]
    schema = "native_level string, resolution string, parent_level string, child_level string, is_parent boolean"
    is_parent = F.col("is_parent")
    is_pooled = matches_variables(v for v in variables if v.family == model.COLLECTED)
    parent_value = F.col("parent_value")
    children_value = F.col("children_value")
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(parent_value)
    status = (
        F.when(parent_value.isNull(), "no_parent")
        .when(children_value.isNull(), "no_children")
        .when(F.abs(parent_value - children_value) <= tolerance, "ok")
        .otherwise("mismatch")
    )
    return (
        hierarchy.locate(facts.filter(is_on_grid(variables)))
        .withColumn(
            "native_level",
            map_variable_property(variables, catalog.native_level, "string"),
        )
        .join(
            F.broadcast(create_small_df(facts.sparkSession, level_roles, schema)),
            ["native_level", "resolution"],
        )
        .withColumn(
            "parent_code",
            F.when(is_parent, F.col("region_code")).otherwise(parent_code()),
        )
        .withColumn("year", F.when(~is_pooled, F.col("year")))
        .groupBy("parent_code", "child_level", "var_detail_id", *SCENARIO_KEY)
        .agg(
            F.max(F.when(is_parent, F.col("value"))).alias("parent_value"),
            aggregate_by_method(variables, F.when(~is_parent, F.col("value"))).alias(
                "children_value"
            ),
            F.count_if(~is_parent).alias("child_rows"),
        )
        .withColumn("status", status)
    )


def compute_coverage(
    facts: DataFrame, hierarchy: Hierarchy, catalog: Catalog
) -> DataFrame:
    """Compute region coverage and confidence statistics for every country, level and catalog variable."""
    area_keys = [extract_country(), "resolution"]
    coverage_stats = (
        facts.filter(F.col("value").isNotNull())
        .groupBy("region_id", "var_detail_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("confidence_level_id").alias("lowest_confidence"),
            F.sum("confidence_level_id").alias("confidence_sum"),
        )
        .join(hierarchy.regions, "region_id")
        .groupBy(*area_keys, "var_detail_id")
        .agg(
            F.count("*").alias("covered_regions"),
            F.sum("fact_rows").alias("fact_rows"),
            F.min("lowest_confidence").alias("lowest_confidence"),
            (F.sum("confidence_sum") / F.sum("fact_rows")).alias("mean_confidence"),
        )
    )
    region_counts = hierarchy.regions.groupBy(area_keys).agg(
        F.count("*").alias("regions")
    )
    expected = region_counts.select("*", explode_variable_ids(catalog.variables))
    return (
        expected.join(
            coverage_stats, ["country", "resolution", "var_detail_id"], "left"
        )
        .fillna({"covered_regions": 0, "fact_rows": 0})
        .withColumn("coverage", F.col("covered_regions") / F.col("regions"))
    )


def diff_facts(old: DataFrame, new: DataFrame, max_rows: int) -> DataFrame:
    """Return the keys that were added, removed or changed between two located fact tables, comparing maximum values.

    ``max_rows`` is an upper bound on the combined row count and only affects the number of partitions.
    """
    is_new = F.col("is_new")
    keys = ["region_code", "var_detail_id", *SCENARIO_KEY]
    change_type = (
        F.when(F.col("only_new"), "added")
        .when(F.col("only_old"), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    return (
        repartition_for_aggregation(combined, keys, max_rows)
        .groupBy(keys)
        .agg(
            F.bool_and(is_new).alias("only_new"),
            F.bool_and(~is_new).alias("only_old"),
            F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
            F.max(F.when(is_new, F.col("value"))).alias("new_value"),
        )
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
    )


def find_changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (region, variable, year, pathway) keys whose maximum value or minimum confidence changed.

    This triggers a count of both inputs, so they should already be materialized.
    """

    def build_aggregates(prefix: str, condition: str) -> list[Column]:
        return [
            F.expr(f"max(value) FILTER (WHERE {condition}) AS {prefix}_value"),
            F.expr(
                f"min(confidence_level_id) FILTER (WHERE {condition}) AS {prefix}_confidence"
            ),
        ]

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    is_close = F.abs(
        new_value - old_value
    ) <= _UNMOVED_ABSOLUTE + _UNMOVED_RELATIVE * F.abs(old_value)
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    keys = ["region_id", "var_detail_id", "year", "pathway"]
    return (
        repartition_for_aggregation(combined, keys, combined.count())
        .groupBy(keys)
        .agg(*build_aggregates("old", "NOT is_new"), *build_aggregates("new", "is_new"))
        .filter(
            ~F.coalesce(is_close, old_value.eqNullSafe(new_value))
            | ~F.expr("old_confidence <=> new_confidence")
        )
    )


def find_indicator_mismatches(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the keys where any ``stored`` derived row differs from the ``expected`` one, with a ``problem`` column.

    If a key has several stored rows, ``stored_value`` is the value farthest from the expected one.
    """
    aggregates = {
        "lowest": "min(value)",
        "highest": "max(value)",
        "has_null": "bool_or(value IS NULL)",
        "worst_confidence": "min(confidence_level_id)",
        "best_confidence": "max(confidence_level_id)",
    }
    farthest_value_sql = """CASE WHEN expected_value IS NULL THEN highest WHEN has_null THEN NULL
        WHEN expected_value - lowest > highest - expected_value THEN lowest ELSE highest END"""
    actual = F.col("stored_value")
    target = F.col("expected_value")
    confidence = F.col("expected_confidence")
    values_match = F.coalesce(
        F.abs(actual - target) <= RELATIVE_TOLERANCE * F.abs(target),
        actual.eqNullSafe(target),
    )
    problem = (
        F.when(F.col("worst_confidence").isNull(), "missing")
        .when(confidence.isNull(), "orphaned")
        .when(~values_match, "wrong_value")
        .when(
            (F.col("worst_confidence") != confidence)
            | (F.col("best_confidence") != confidence),
            "wrong_confidence",
        )
    )
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(expected.withColumn("is_stored", F.lit(False)))
        .groupBy("region_id", "var_detail_id", "year", "pathway")
        .agg(
            *(
                F.expr(f"{agg_sql} FILTER (WHERE is_stored) AS {name}")
                for name, agg_sql in aggregates.items()
            ),
            F.expr("max(value) FILTER (WHERE NOT is_stored) AS expected_value"),
            F.expr(
                "min(confidence_level_id) FILTER (WHERE NOT is_stored) AS expected_confidence"
            ),
        )
        .withColumn("stored_value", F.expr(farthest_value_sql))
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def find_outliers(
    values: DataFrame,
    hierarchy: Hierarchy,
    variables: Sequence[Variable],
    threshold: float,
) -> DataFrame:
    """Return values more than ``threshold`` median absolute deviations from their country and variable's median."""
    stats_bytes = len(variables) * _BYTES_PER_STATISTIC

    def join_country_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
        return hierarchy.join_countries(
            df, stats, ["var_detail_id"], bytes_per_country=stats_bytes
        ).drop("country")

    non_null = materialize(
        values.dropna(subset="value").select("region_code", "var_detail_id", "value")
    )
    with_median = join_country_stats(
        non_null,
        materialize(
            compute_country_medians(non_null, F.col("value"), hierarchy, stats_bytes)
        ),
    )
    deviation = F.col("value") - F.col("median")
    mads = compute_country_medians(
        with_median, F.abs(deviation), hierarchy, stats_bytes
    ).withColumnRenamed("median", "mad")
    scored = join_country_stats(with_median, mads).withColumn(
        "score", F.round(F.try_divide(deviation, "mad"), 6)
    )
    return scored.filter(F.abs("score") > threshold)
