"""Select native-level and published rows from the staging tables, and flag invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import (
    Catalog,
    Variable,
    matches_variables,
    map_variable_property,
)
from regiscale.functions.lookups import is_in
from regiscale.operators.hierarchy import Hierarchy
from regiscale.operators.skew import build_salt_from_sample, join_on
from regiscale.sources import schemas

STAGED_TABLE_BY_FAMILY = {
    model.COLLECTED: schemas.STAGED_COLLECTED,
    model.PROJECTION: schemas.STAGED_CLIMATE,
    model.IMPACT: schemas.STAGED_CLIMATE,
    model.PATHWAY: schemas.STAGED_PATHWAYS,
}

# Returns the rows of the given variables, reading only the tables they require.
RowReader = Callable[[Sequence[Variable]], DataFrame]


def make_row_reader(table: DataFrame) -> RowReader:
    return lambda variables: table.filter(matches_variables(variables))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def select_fact_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the eight fact columns followed by ``extra_columns``, filling missing fact columns with nulls."""
    existing_columns = set(df.columns)
    columns = (
        (
            field.name
            if field.name in existing_columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for field in schemas.SCHEMAS[schemas.FACTS]
    )
    return df.selectExpr(*columns, *extra_columns)


def get_native_levels(catalog: Catalog, variables: Iterable[Variable]) -> list[str]:
    """Return the distinct native levels of ``variables``, in hierarchy order."""
    native_levels = {catalog.native_level(variable) for variable in variables}
    return [level for level in model.LEVELS if level in native_levels]


def is_native(catalog: Catalog, variables: Sequence[Variable]) -> Column:
    """Return a predicate for located rows that belong to one of ``variables`` and are at its native level."""
    return matches_variables(variables) & (
        F.col("resolution")
        == map_variable_property(variables, catalog.native_level, "string")
    )


def get_native_rows(
    read_rows: RowReader,
    hierarchy: Hierarchy,
    catalog: Catalog,
    variables: Sequence[Variable],
) -> DataFrame:
    """Read the rows of ``variables`` and inner-join them to the regions at their native level. Duplicates are kept.

    If the regions are too large to broadcast together, each level is joined separately, so that only the finer levels
    require a shuffle.
    """
    levels, groups = get_native_levels(catalog, variables), [variables]
    if len(levels) > 1 and not hierarchy.census.fits_broadcast(levels):
        groups = [
            [
                variable
                for variable in variables
                if catalog.native_level(variable) == level
            ]
            for level in levels
        ]
    located_dfs = (
        hierarchy.locate(read_rows(group), get_native_levels(catalog, group))
        for group in groups
    )
    return union_all(located_dfs).filter(is_native(catalog, variables))


def aggregate_native_rows(
    df: DataFrame,
    hierarchy: Hierarchy,
    catalog: Catalog,
    variables: Sequence[Variable],
    per: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` by native region, variable and the ``per`` columns, and attach the region columns.

    Rows are aggregated before the region join, so a region with very many rows does not skew it.
    """
    aggregated = (
        df.filter(matches_variables(variables))
        .groupBy("region_id", "var_detail_id", *per)
        .agg(*aggregates)
    )
    regions = hierarchy.at(*get_native_levels(catalog, variables))
    return aggregated.join(regions, "region_id").filter(is_native(catalog, variables))


def get_native_values(
    df: DataFrame,
    hierarchy: Hierarchy,
    catalog: Catalog,
    variables: Sequence[Variable],
    per: Sequence[str] = (),
) -> DataFrame:
    """Run ``aggregate_native_rows`` with the maximum value and the minimum confidence level."""
    aggregates = F.max("value").alias("value"), F.min("confidence_level_id").alias(
        "confidence_level_id"
    )
    return aggregate_native_rows(df, hierarchy, catalog, variables, per, *aggregates)


def is_on_grid(
    variables: Sequence[Variable], grid: model.PublicationGrid = model.FULL_GRID
) -> Column:
    """Return a predicate for rows that belong to one of ``variables`` and have a published year and pathway."""
    variables_by_grid: dict[tuple, list[Variable]] = {}
    for variable in variables:
        variables_by_grid.setdefault(
            (variable.grid_years(grid), variable.grid_pathways(grid)), []
        ).append(variable)
    is_published = F.lit(False)
    for (years, pathways), grid_variables in variables_by_grid.items():
        matches_year = F.lit(True) if years is None else is_in("year", years)
        matches_pathway = (
            F.lit(True) if pathways is None else is_in("pathway", pathways)
        )
        is_published |= (
            matches_variables(grid_variables) & matches_year & matches_pathway
        )
    return is_published


def non_native_reason(catalog: Catalog, source_table: Column) -> Column:
    """Return the reason a row staged in ``source_table`` is not native, or null if it is.

    The rows must already be left-joined to the regions.
    """
    expected_table = map_variable_property(
        catalog.variables,
        lambda variable: STAGED_TABLE_BY_FAMILY.get(variable.family),
        "string",
    )
    expected_level = map_variable_property(
        catalog.variables, catalog.native_level, "string"
    )
    return (
        F.when(F.col("region_code").isNull(), "unknown_region")
        .when(~matches_variables(catalog.variables), "unknown_variable")
        .when(~expected_table.eqNullSafe(source_table), "wrong_table")
        .when(~expected_level.eqNullSafe(F.col("resolution")), "wrong_level")
    )


def with_faults(
    staged: Mapping[str, DataFrame], hierarchy: Hierarchy, catalog: Catalog
) -> DataFrame:
    """Union the ``staged`` tables, adding ``source_table`` and the first failed check as ``reason`` (null if valid)."""
    df = union_all(
        select_fact_columns(table).withColumn("source_table", F.lit(name))
        for name, table in staged.items()
    )
    keys = ["source_table", *schemas.FACT_KEY]
    duplicate_keys = (
        df.groupBy(keys)
        .agg((F.count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    located = hierarchy.locate(df, how="left")
    flagged = join_on(
        located,
        duplicate_keys,
        keys,
        "left",
        schemas.SCENARIO_KEY,
        build_salt_from_sample(df, keys),
    )
    data_quality_reason = F.when(F.col("value").isNull(), "null_value").when(
        F.col("is_repeated"), "repeated_key"
    )
    reason = F.coalesce(
        non_native_reason(catalog, F.col("source_table")), data_quality_reason
    )
    return flagged.select("source_table", *schemas.FACT_COLUMNS, reason.alias("reason"))
