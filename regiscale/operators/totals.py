"""Regional totals that are updated incrementally when corrections arrive.

Each total stores the sum, count, minimum, maximum and confidence of its rows, all of which merge exactly. After a
correction, only the direct parent region is recomputed, from its stored *partials* (partial aggregates). There is one
partial per native region, variable and year, which is the grain at which corrections apply. Higher levels are merged
from that parent's total and the stored totals of its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Catalog, Variable, map_variable_property
from regiscale.functions.codes import parent_code
from regiscale.functions.numeric import round_rollup
from regiscale.operators.hierarchy import PARENT_KEY, Hierarchy, explode_ancestors
from regiscale.operators.revisions import REVISION_KEY, SET
from regiscale.operators.skew import join_on
from regiscale.operators.staging import is_native, aggregate_native_rows, union_all
from regiscale.sources.files import AtomicPath
from regiscale.sources.scratch import materialize
from regiscale.sources.upserts import UpsertTable

TOTALS_KEY = (*PARENT_KEY, "var_detail_id")
_MEASURES_SCHEMA = "value_sum double, value_count bigint, smallest double, largest double, confidence_level_id int"
_TOTALS_SCHEMA = f"parent_code string, parent_level string, var_detail_id bigint, {_MEASURES_SCHEMA}, value double"
# A corrected partial records its revision, so an older correction cannot overwrite it.
# A withdrawn partial is kept as a tombstone with null measures.
_PARTIALS_SCHEMA = (
    "region_id bigint, var_detail_id bigint, year int, region_code string, resolution string, parent_code string, "
    f"parent_level string, {_MEASURES_SCHEMA}, issued_at timestamp, revision_id bigint"
)
# The measures stored in a total, and the aggregate function that merges each one.
_MERGE_FUNCTIONS = {
    "value_sum": F.sum,
    "value_count": F.sum,
    "smallest": F.min,
    "largest": F.max,
    "confidence_level_id": F.min,
}


def get_totals_table(base_path: AtomicPath) -> UpsertTable:
    """Return the totals table, bucketed by country and variable because those totals are merged together."""
    country_sql = f"substring(parent_code, 1, {model.CODE_LENGTH[model.NUTS0]})"
    return UpsertTable(
        base_path / "totals", _TOTALS_SCHEMA, TOTALS_KEY, [country_sql, "var_detail_id"]
    )


def get_partials_table(base_path: AtomicPath) -> UpsertTable:
    """Return the partials table, bucketed by direct parent region and variable."""
    return UpsertTable(
        base_path / "pieces",
        _PARTIALS_SCHEMA,
        REVISION_KEY,
        ["parent_code", "var_detail_id"],
    )


def compute_staged_partials(
    staged: DataFrame,
    hierarchy: Hierarchy,
    catalog: Catalog,
    variables: Sequence[Variable],
) -> DataFrame:
    """Compute the partials of the staged rows, before any corrections."""
    partials = aggregate_native_rows(
        _with_initial_measures(staged),
        hierarchy,
        catalog,
        variables,
        ["year"],
        *_merge_aggregates(),
    )
    uncorrected = partials.selectExpr(
        "*", "timestamp(NULL) AS issued_at", "bigint(NULL) AS revision_id"
    )
    return _with_nearest_parent(uncorrected, catalog, variables)


def compute_corrected_partials(
    latest_revisions: DataFrame, catalog: Catalog, variables: Sequence[Variable]
) -> DataFrame:
    """Convert the ``latest_revisions`` for native regions into partials."""
    partials = _with_initial_measures(
        latest_revisions.filter(is_native(catalog, variables))
    )
    measures = {
        name: F.when(F.col("change_kind") == SET, F.col(name))
        for name in _MERGE_FUNCTIONS
    }
    return _with_nearest_parent(partials.withColumns(measures), catalog, variables)


def filter_newer_partials(corrected: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the ``corrected`` partials that are newer than the ``stored`` revision for their key, if there is one."""
    stored_versions = stored.dropna(subset="issued_at").selectExpr(
        *REVISION_KEY, "struct(issued_at, revision_id) AS held"
    )
    joined = join_on(
        corrected, stored_versions, REVISION_KEY, "left", nullable=["year"]
    )
    return joined.filter("held IS NULL OR struct(issued_at, revision_id) > held").drop(
        "held"
    )


def aggregate_totals(partials: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Roll up located partials into one total per ancestor code and variable, across all years and proxies."""
    method = map_variable_property(
        variables, lambda variable: variable.method, "string"
    )
    value = (
        F.when(method == model.SUM, F.col("value_sum"))
        .when(method == model.AVG, F.try_divide("value_sum", "value_count"))
        .when(method == model.MIN, F.col("smallest"))
        .when(method == model.MAX, F.col("largest"))
    )
    return (
        explode_ancestors(partials)
        .groupBy(*TOTALS_KEY)
        .agg(*_merge_aggregates())
        .withColumn("value", round_rollup(value))
    )


def compute_revised_totals(
    stored_totals: DataFrame,
    partials: DataFrame,
    corrected: DataFrame,
    hierarchy: Hierarchy,
    catalog: Catalog,
    variables: Sequence[Variable],
) -> DataFrame:
    """Recompute every total affected by a ``corrected`` partial. Totals with no remaining rows have null measures."""
    keys = list(TOTALS_KEY)
    affected_keys = materialize(explode_ancestors(corrected).select(keys).distinct())
    affected_partials = hierarchy.join_parents(
        partials, affected_keys, keys, "left_semi"
    )
    uncorrected = join_on(
        affected_partials,
        corrected.select(*REVISION_KEY),
        REVISION_KEY,
        "left_anti",
        nullable=["year"],
    )
    sibling_totals = stored_totals.filter(
        F.col("parent_level") == _nearest_parent_level(catalog, variables)
    ).join(affected_keys, keys, "left_anti")
    # A sibling's total replaces its underlying rows, so it takes their level and rolls up to all their ancestors.
    native_level = map_variable_property(variables, catalog.native_level, "string")
    sibling_partials = sibling_totals.withColumns(
        {"region_code": F.col("parent_code"), "resolution": native_level}
    )

    columns = ["region_code", "resolution", "var_detail_id", *_MERGE_FUNCTIONS]
    all_partials = union_all(
        df.select(columns) for df in (uncorrected, corrected, sibling_partials)
    )
    return affected_keys.join(aggregate_totals(all_partials, variables), keys, "left")


def _nearest_parent_level(catalog: Catalog, variables: Sequence[Variable]) -> Column:
    return map_variable_property(
        variables,
        lambda variable: model.get_coarser_levels(catalog.native_level(variable))[-1],
        "string",
    )


def _with_nearest_parent(
    located: DataFrame, catalog: Catalog, variables: Sequence[Variable]
) -> DataFrame:
    with_parent_level = located.withColumn(
        "parent_level", _nearest_parent_level(catalog, variables)
    )
    return with_parent_level.withColumn("parent_code", parent_code())


def _with_initial_measures(df: DataFrame) -> DataFrame:
    value = F.col("value")
    count = value.isNotNull().cast("long")
    return df.withColumns(
        {"value_sum": value, "value_count": count, "smallest": value, "largest": value}
    )


def _merge_aggregates() -> list[Column]:
    return [
        merge_func(name).alias(name) for name, merge_func in _MERGE_FUNCTIONS.items()
    ]
