"""Filter, label, nest and pivot the fact table for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.catalog import Catalog, matches_variables
from regiscale.functions.codes import extract_country
from regiscale.operators.hierarchy import Hierarchy
from regiscale.operators.sizing import repartition_for_aggregation
from regiscale.operators.staging import is_on_grid
from regiscale.sources.schemas import SCENARIO_KEY
from regiscale.sources.scratch import materialize
from regiscale.sources.small import create_small_df

_LABEL_COLUMNS = ("var_name", "var_unit", "family")
_MEASUREMENT_COLUMNS = (*SCENARIO_KEY, "value", "confidence_level_id")


def filter_by_values(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Keep rows where each column equals its given value. The comparison is null-safe, so ``None`` matches nulls."""
    for column, value in conditions.items():
        df = df.filter(F.col(column).eqNullSafe(value))
    return df


def label_facts(
    facts: DataFrame, hierarchy: Hierarchy, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    """Return the facts with ids replaced by codes and names, and the facts with an unknown id plus a ``reason``."""
    label_records = (
        (variable.id, variable.name, variable.unit, variable.family)
        for variable in catalog.variables
    )
    schema = "var_detail_id bigint, var_name string, var_unit string, family string"
    labels = F.broadcast(create_small_df(facts.sparkSession, label_records, schema))
    located = hierarchy.locate(facts, how="left")
    # Both outputs share one region join, so materialize it if it requires a shuffle.
    located = located if hierarchy.census.fits_broadcast() else materialize(located)
    has_region = F.col("region_code").isNotNull()
    labelled = located.filter(has_region).join(labels, "var_detail_id")
    reason = (
        F.when(has_region, "unknown_variable")
        .otherwise("unknown_region")
        .alias("reason")
    )
    unmatched = located.filter(
        ~has_region | ~matches_variables(catalog.variables)
    ).select(*facts.columns, reason)
    return (
        labelled.select(
            extract_country(),
            "resolution",
            "region_code",
            *_LABEL_COLUMNS,
            *_MEASUREMENT_COLUMNS,
        ),
        unmatched,
    )


def nest_by_region(
    facts: DataFrame, hierarchy: Hierarchy, catalog: Catalog
) -> DataFrame:
    """Return one row per region in the hierarchy with a sorted array of its distinct published ``facts``.

    Unpublished model runs and duplicates are dropped before collecting, so they do not grow the arrays. An array has
    an entry for each variable and published scenario, each collected year, and each restated value of a key.
    """
    published = facts.filter(is_on_grid(catalog.variables)).dropna(subset="value")
    # Deduplication, nesting and the join share one shuffle. Variable names are added after it.
    by_region = repartition_for_aggregation(
        published.select("region_id", "var_detail_id", *_MEASUREMENT_COLUMNS),
        ["region_id"],
        facts.count(),
    )
    deduplicated = catalog.with_names(by_region.distinct())
    sorted_facts = F.sort_array(
        F.collect_list(F.struct("var_name", *_MEASUREMENT_COLUMNS))
    )
    nested = deduplicated.groupBy("region_id").agg(sorted_facts.alias("facts"))
    facts_or_empty = F.coalesce("facts", F.array())
    return hierarchy.regions.join(nested, "region_id", "left").select(
        "region_code",
        "resolution",
        F.size(facts_or_empty).alias("fact_count"),
        facts_or_empty.alias("facts"),
    )


def pivot_variables(
    df: DataFrame,
    catalog: Catalog,
    names: Sequence[str],
    keys: Sequence[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return one row per ``keys`` with a ``values`` array holding the maximum of each named variable, or null."""
    values = (
        F.max(F.when(matches_variables(catalog.named(name)), F.col("value")))
        for name in names
    )
    grouped = df.filter(matches_variables(catalog.named(*names))).groupBy(*keys)
    return grouped.agg(
        F.array(*values).cast("array<double>").alias("values"), *extra_aggregates
    )
