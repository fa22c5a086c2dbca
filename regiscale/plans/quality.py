"""Data quality checks for input data before a release and for the fact table after it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.concurrency import run_concurrently
from regiscale.operators.checks import (
    compute_coverage,
    diff_facts,
    find_outliers,
    reconcile,
)
from regiscale.operators.hierarchy import find_hierarchy_gaps
from regiscale.operators.staging import get_native_rows, make_row_reader, with_faults
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.sources.schemas import (
    SCENARIO_KEY,
    SCHEMAS,
    STAGED_TABLES,
    validate_schema,
)
from regiscale.sources.scratch import materialize
from regiscale.sources.versions import FIRST_VERSION, OutputDir


def validate_staged_rows(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Validate the staged tables and return the rows that a release would drop or double-count, with the reason.

    Raises an error if a table has missing or mistyped columns. Invalid rows are quarantined. Valid rows are written
    to the version's staged tables, which can then be overlaid on the original input to build a release.
    """
    inputs = Inputs(spark, input_dir)
    for name in STAGED_TABLES:
        validate_schema(name, inputs.tables.stored_schema(name))
    with inputs.write(output_dir, version, "validate") as target:
        staged_dfs = {name: inputs.read(name) for name in STAGED_TABLES}
        checked_df = materialize(
            with_faults(staged_dfs, inputs.hierarchy, inputs.catalog)
        )
        is_invalid = F.col("reason").isNotNull()

        def write_valid_rows(name: str) -> None:
            valid_df = checked_df.filter(~is_invalid & (F.col("source_table") == name))
            target.table(name).write_table(valid_df.select(SCHEMAS[name].names))

        quarantine = partial(
            target.quarantine("staged_rows").store, checked_df.filter(is_invalid)
        )
        invalid_df, *_ = run_concurrently(
            spark,
            [quarantine, *(partial(write_valid_rows, name) for name in STAGED_TABLES)],
        )
    return invalid_df


def audit_region_hierarchy(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Find gaps in the region hierarchy.

    An ``unlisted`` parent has child regions but gets no roll-up. A region flagged ``no_municipality`` has no
    municipalities to allocate its values to.
    """
    return find_hierarchy_gaps(Inputs(spark, input_dir).hierarchy)


def unallocated_sources(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """List the staged values that cannot be allocated to a finer level, with the reason, without allocating them.

    The cause is a missing or unusable proxy, no descendant region at the target level, or no descendant with a weight.
    """
    inputs = Inputs(spark, input_dir)
    return inputs.allocation(inputs.catalog.variables).unallocated(inputs.catalog)


def outlier_values(
    spark: SparkSession, input_dir: InputDir, threshold: float = 10.0
) -> DataFrame:
    """Flag municipal values more than ``threshold`` median absolute deviations from their country's median.

    Proxies are scaled by their maximum, so one mistyped value distorts the weights of a whole country.
    """
    inputs = Inputs(spark, input_dir)
    variables = inputs.catalog.collected_at(model.LAU)
    outliers_df = find_outliers(
        inputs.values(variables), inputs.hierarchy, variables, threshold
    )
    return inputs.catalog.with_names(outliers_df).select(
        "region_code", "var_name", "value", "median", "mad", "score"
    )


def release_diff(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """List the native-level values that the staged data adds, removes or changes relative to the stored release."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    native_variables = [
        variable for variable in catalog.variables if catalog.native_level(variable)
    ]
    released_df = get_native_rows(
        make_row_reader(inputs.facts), inputs.hierarchy, catalog, native_variables
    )
    row_counts = run_concurrently(
        spark, [inputs.facts.count, inputs.staged(native_variables).count]
    )
    changes_df = catalog.with_names(
        diff_facts(released_df, inputs.native(native_variables), sum(row_counts))
    )
    return changes_df.select(
        "region_code", "var_name", *SCENARIO_KEY, "change", "old_value", "new_value"
    )


def reconcile_levels(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Validate a release by comparing each stored parent value with the sum, mean, min or max of its child rows."""
    inputs = Inputs(spark, input_dir)
    reconciled_df = inputs.catalog.with_names(
        reconcile(inputs.facts, inputs.hierarchy, inputs.catalog)
    )
    result_columns = ("parent_value", "children_value", "child_rows", "status")
    return reconciled_df.select(
        "parent_code", "child_level", "var_name", *SCENARIO_KEY, *result_columns
    )


def coverage_and_confidence(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Return coverage and confidence metrics for each country, level and variable."""
    inputs = Inputs(spark, input_dir)
    metric_columns = (
        "regions",
        "covered_regions",
        "fact_rows",
        "coverage",
        "lowest_confidence",
        "mean_confidence",
    )
    coverage_df = inputs.catalog.with_names(
        compute_coverage(inputs.facts, inputs.hierarchy, inputs.catalog)
    )
    return coverage_df.select("country", "resolution", "var_name", *metric_columns)
