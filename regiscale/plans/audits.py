"""Audits of published values: estimate lineage, truncation losses and stale indicators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Variable, matches_variables
from regiscale.concurrency import run_concurrently
from regiscale.functions.codes import extract_country
from regiscale.operators.checks import find_indicator_mismatches
from regiscale.operators.derivation import derived_rows
from regiscale.operators.slices import build_finer_slices, get_wave
from regiscale.operators.staging import union_all
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.release import REBUILD_JOB, RELEASE_JOB
from regiscale.plans.stages import ALLOCATED, LOADED


def trace_estimates(
    spark: SparkSession,
    input_dir: InputDir,
    level: str = model.LAU,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Return the lineage of each estimate at one level, to explain how a published value was computed.

    Each row has the source, the ``method`` (``copy``, ``proportional`` or ``equal_split``), the region's weight among
    its siblings, the resulting value, and the three confidence levels whose minimum is published. By default all
    collected, climate and pathway variables are traced. For a release, each is traced against the operands available
    to its wave, so the values match the published ones. For any other fact table, the operands are used as stored.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    traced_vars = (
        catalog.variables if variables is None else catalog.required(*variables)
    )
    return catalog.with_names(
        _rebuild_allocation_pairs(inputs, traced_vars, [model.target_level(level)])
    ).selectExpr(
        "region_code",
        "var_name",
        "year",
        "climate_experiment",
        "pathway",
        "parent_code AS source_code",
        "value AS source_value",
        "proxy_detail_id",
        "CASE WHEN is_copy THEN 'copy' WHEN is_bad_proxy THEN 'equal_split' ELSE 'proportional' END AS method",
        "if(is_copy, NULL, weight) AS weight",
        "if(is_copy, NULL, total_weight) AS total_weight",
        "receivers",
        "estimate AS value",
        "confidence_level_id AS source_confidence",
        "proxy_confidence",
        "weight_confidence",
    )


def truncation_losses(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Measure how much of each count is lost by truncating its allocated values to integers, per country and level.

    Small counts split across many municipalities can be lost entirely: ``emptied_estimates`` counts the non-zero
    values that were truncated to 0. Use ``allocate_whole_counts`` when totals must be preserved.
    """
    inputs = Inputs(spark, input_dir)
    count_vars = [
        variable for variable in inputs.catalog.variables if variable.is_count
    ]
    losses_df = (
        inputs.allocation(count_vars)
        .pairs()
        .filter(~F.col("is_copy") & F.col("value").isNotNull())
        .groupBy(extract_country(), "var_detail_id", "target_level")
        .agg(
            F.count("*").alias("estimates"),
            F.count_if((F.col("part") != 0) & (F.col("estimate") == 0)).alias(
                "emptied_estimates"
            ),
            F.sum(F.abs("part")).alias("exact_amount"),
            F.sum(F.abs("estimate")).alias("published_amount"),
        )
        .withColumn("kept_share", F.try_divide("published_amount", "exact_amount"))
    )
    metric_cols = (
        "estimates",
        "emptied_estimates",
        "exact_amount",
        "published_amount",
        "kept_share",
    )
    return inputs.catalog.with_names(losses_df).select(
        "country", "var_name", "target_level", *metric_cols
    )


def stale_indicators(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """List the stored indicators that no longer match the catalog formula applied to their stored operands.

    ``problem`` is ``missing``, ``orphaned`` (the formula produces no such row), ``wrong_value``, or
    ``wrong_confidence`` (the confidence level is not the minimum over the operands). This is the acceptance check for
    the derived rows of a release; ``reconcile_levels`` covers the rest.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    stored_df = inputs.facts.filter(matches_variables(catalog.of_family(model.DERIVED)))
    mismatches_df = catalog.with_names(
        find_indicator_mismatches(stored_df, derived_rows(inputs.facts, catalog))
    )
    return mismatches_df.select(
        "region_id",
        "var_name",
        "year",
        "pathway",
        "problem",
        "stored_value",
        "expected_value",
    )


def _rebuild_allocation_pairs(
    inputs: Inputs, variables: Sequence[Variable], levels: Sequence[str]
) -> DataFrame:
    catalog = inputs.catalog
    if (
        not variables
        or inputs.base is None
        or inputs.base.settings()["job"] not in (RELEASE_JOB, REBUILD_JOB)
    ):
        return inputs.allocation(variables, levels).pairs()
    slices = build_finer_slices(catalog, catalog.variables, levels)
    wave_by_var = {
        slice_.variable: get_wave(catalog, slice_.variable) for slice_ in slices
    }

    def build_wave_pairs(wave: int) -> DataFrame:
        in_earlier_wave = matches_variables(
            variable for variable in wave_by_var if wave_by_var[variable] < wave
        )
        is_visible = F.col("stage").startswith(
            F.when(in_earlier_wave, ALLOCATED).otherwise(LOADED)
        )
        return (
            inputs.storing_only(is_visible)
            .allocation([v for v in variables if wave_by_var.get(v) == wave], levels)
            .pairs()
        )

    required_waves = sorted({get_wave(catalog, variable) for variable in variables})
    return union_all(
        run_concurrently(
            inputs.spark, (partial(build_wave_pairs, wave) for wave in required_waves)
        )
    )
