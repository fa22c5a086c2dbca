"""Fact table slices and the disaggregation jobs that populate them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Catalog, Variable, matches_variables
from regiscale.operators.hierarchy import Hierarchy
from regiscale.sources.small import create_small_df

# Finer data is processed first, because its results are used to weight coarser data. Everything else runs last.
CLIMATE_WAVE, LAST_WAVE = 1, 4
_WAVE_BY_LEVEL = {model.NUTS3: 2, model.NUTS2: 3}


@dataclass(frozen=True)
class Slice:
    """The rows of one variable, optionally filtered by level, year and pathway."""

    variable: Variable
    level: str | None = None
    year: int | None = None
    pathway: str | None = None


def get_wave(catalog: Catalog, variable: Variable) -> int:
    """Return the wave (1 to 4) in which a variable is disaggregated."""
    if variable.family in model.CLIMATE_FAMILIES:
        return CLIMATE_WAVE
    return _WAVE_BY_LEVEL.get(catalog.native_level(variable), LAST_WAVE)


def build_finer_slices(
    catalog: Catalog,
    variables: Iterable[Variable],
    levels: Sequence[str] = model.TARGET_LEVELS,
) -> list[Slice]:
    """Build one slice per variable and level in ``levels`` that is finer than the variable's native level."""
    return [
        Slice(variable, level)
        for variable in variables
        for level in model.get_finer_levels(catalog.native_level(variable))
        if level in levels
    ]


def list_disaggregation_jobs(
    catalog: Catalog, grid: model.PublicationGrid = model.FULL_GRID
) -> list[Slice]:
    """List the jobs logged for a release: one per variable, finer level and publication grid point."""
    return [
        Slice(level_slice.variable, level_slice.level, year, pathway)
        for level_slice in build_finer_slices(catalog, catalog.variables)
        for year in level_slice.variable.grid_years(grid) or [None]
        for pathway in level_slice.variable.grid_pathways(grid) or [None]
    ]


def drop_variables(facts: DataFrame, variables: Iterable[Variable]) -> DataFrame:
    """Drop the rows that belong to ``variables``."""
    return facts.filter(~matches_variables(variables))


def drop_slices(
    facts: DataFrame, hierarchy: Hierarchy, slices: Sequence[Slice]
) -> DataFrame:
    """Drop the rows in ``slices``. Rows of unaffected variables bypass the region join."""
    is_affected = matches_variables(fact_slice.variable for fact_slice in slices)
    levels = sorted(
        {fact_slice.level for fact_slice in slices if fact_slice.level is not None}
    )
    remaining = drop_located_slices(
        hierarchy.locate(facts.filter(is_affected), levels, how="left"), slices
    )
    return facts.filter(~is_affected).unionByName(remaining.select(facts.columns))


def drop_located_slices(located: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Like ``drop_slices``, for rows already joined to their regions.

    A row with a null level, year or pathway does not match a slice that filters on that field.
    """
    conditions = _slice_join_conditions(
        target_level="resolution", slice_year="year", slice_pathway="pathway"
    )
    return located.join(_broadcast_slices(located, slices), conditions, "left_anti")


def join_sources_to_slices(sources: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Return one row per source row and matching slice, with the slice's level as ``target_level``."""
    candidates = sources.filter(
        matches_variables({fact_slice.variable for fact_slice in slices})
    )
    joined = candidates.join(
        _broadcast_slices(sources, slices),
        _slice_join_conditions(slice_year="year", slice_pathway="pathway"),
    )
    return joined.select(*sources.columns, "target_level")


def _broadcast_slices(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    records = [
        (fact_slice.variable.id, fact_slice.level, fact_slice.year, fact_slice.pathway)
        for fact_slice in slices
    ]
    schema = "slice_variable bigint, target_level string, slice_year int, slice_pathway string"
    return F.broadcast(create_small_df(df.sparkSession, records, schema))


def _slice_join_conditions(**column_by_slice_field: str) -> list:
    field_conditions = (
        F.col(field).isNull() | (F.col(field) == F.col(column))
        for field, column in column_by_slice_field.items()
    )
    return [F.col("slice_variable") == F.col("var_detail_id"), *field_conditions]
