"""Aggregating values from their native level to every coarser level.

Each row is exploded once per ancestor, so a single aggregation produces all levels and never takes a mean of means.
Rows are partially aggregated before the shuffle, so skew towards one large country does not slow it down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.catalog import Variable, matches_variables, map_variable_property
from regiscale.functions.numeric import aggregate_by, non_negative, round_rollup
from regiscale.operators.hierarchy import (
    PARENT_KEY,
    Hierarchy,
    with_self_as_parent,
    explode_ancestors,
)
from regiscale.operators.staging import select_fact_columns


def aggregate_by_method(variables: Sequence[Variable], value: Column) -> Column:
    """Aggregate ``value`` using each variable's own method. The grouping keys must include ``var_detail_id``."""
    return aggregate_by(
        map_variable_property(variables, lambda variable: variable.method, "string"),
        value,
    )


def roll_up(
    native: DataFrame, variables: Sequence[Variable], per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate located native-level rows, batch or streaming, by parent code, variable, proxy and ``per``.

    Each output row has the rounded aggregate, the minimum confidence, the ``source_rows`` count and, when years are
    pooled, the earliest year. Variables without a supported aggregation method are excluded.
    """
    supported = [variable for variable in variables if variable.method]
    return (
        explode_ancestors(native.filter(matches_variables(supported)))
        .groupBy(*PARENT_KEY, "var_detail_id", "proxy_detail_id", *per)
        .agg(
            round_rollup(aggregate_by_method(supported, F.col("value"))).alias("value"),
            F.min("confidence_level_id").alias("confidence_level_id"),
            F.count("*").alias("source_rows"),
            *([] if "year" in per else [F.min("year").alias("year")]),
        )
    )


def roll_up_collected(
    native: DataFrame, hierarchy: Hierarchy, variables: Sequence[Variable]
) -> DataFrame:
    """Return fact rows for all listed ancestors. Years are pooled, because regions report in different years."""
    return select_fact_columns(
        hierarchy.listed_parents(roll_up(native, variables)),
        "region_code",
        "resolution",
    )


def roll_up_climate(
    native: DataFrame, hierarchy: Hierarchy, variables: Sequence[Variable]
) -> DataFrame:
    """Return fact rows for all listed ancestors per experiment and year: mean for projections, maximum for impacts."""
    rolled_up = roll_up(native, variables, per=("climate_experiment", "year"))
    return select_fact_columns(
        hierarchy.listed_parents(rolled_up), "region_code", "resolution"
    )


def sum_by_ancestor(values: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Sum located ``values`` by variable and parent code at each of ``levels``, including unlisted codes."""
    return (
        explode_ancestors(values, levels)
        .groupBy(*PARENT_KEY, "var_detail_id")
        .agg(F.sum("value").alias("value"))
    )


def with_residents(
    df: DataFrame, residents: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Add the ``residents`` of each row's region from municipal counts, treating missing and negative counts as 0."""
    counts = residents.withColumn("value", non_negative("value"))
    direct_counts = with_self_as_parent(
        counts.filter(F.col("resolution").isin(list(levels)))
    ).select(*PARENT_KEY, "value")
    totals = (
        sum_by_ancestor(counts, levels)
        .select(*PARENT_KEY, "value")
        .unionByName(direct_counts)
    )
    joined = with_self_as_parent(df).join(
        totals.withColumnRenamed("value", "residents"), list(PARENT_KEY), "left"
    )
    return joined.drop(*PARENT_KEY).fillna({"residents": 0.0})


def compute_weighted_means(rates: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Compute the unweighted and population-weighted means of ``rates`` for every listed ancestor and variable."""
    means = (
        explode_ancestors(rates.filter(F.col("value").isNotNull()))
        .groupBy(*PARENT_KEY, "var_detail_id")
        .agg(
            F.count("*").alias("regions"),
            F.sum("residents").alias("residents"),
            F.avg("value").alias("plain_mean"),
            F.try_divide(
                F.sum(F.col("value") * F.col("residents")), F.sum("residents")
            ).alias("weighted_mean"),
        )
    )
    return hierarchy.listed_parents(means)
