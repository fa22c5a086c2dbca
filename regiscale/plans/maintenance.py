"""Fact table repair and cleanup jobs. Each job writes a new version and leaves the previous one unchanged."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regiscale import model
from regiscale.catalog import Variable
from regiscale.operators.compaction import deduplicate_facts
from regiscale.operators.job_log import JobLog
from regiscale.operators.slices import Slice, drop_slices, drop_variables
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.stages import PipelineRun
from regiscale.plans.updates import (
    build_slice_selection,
    build_variable_selection,
    write_update,
)
from regiscale.sources.schemas import AREA, FACTS, JOB_LOG
from regiscale.sources.versions import (
    FIRST_VERSION,
    RETAINED_STAGE,
    OutputDir,
    PartitionFilter,
)

log = logging.getLogger(__name__)


def delete_slice(
    spark: SparkSession,
    input_dir: InputDir,
    var_name: str,
    level: str | None = None,
    year: int | None = None,
    pathway: str | None = None,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Delete a variable's rows, optionally filtered by level, year or pathway, and return the remaining rows.

    Rows with an unknown region, a null year or a null pathway are kept when the corresponding filter is set.
    An unknown variable name deletes nothing.
    """
    inputs = Inputs(spark, input_dir)
    slices = [
        Slice(variable, level, year, pathway)
        for variable in inputs.catalog.named(var_name)
    ]
    if not slices:
        log.warning(
            "the catalog lists no variable called %r, so nothing is removed", var_name
        )
    return _delete_slices(
        inputs,
        slices,
        output_dir,
        version,
        "delete slice",
        slice=[var_name, level, year, pathway],
    )


def clear_failed_slices(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Delete the slices partially written by failed jobs and return the remaining rows.

    Deletion is limited to each failed job's level, year and pathway.
    """
    inputs = Inputs(spark, input_dir)
    failed_slices = JobLog(inputs.read(JOB_LOG), inputs.catalog).failed
    return _delete_slices(
        inputs, failed_slices, output_dir, version, "clear failed slices"
    )


def purge_collected_variables(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Delete collected statistics ahead of a reload and return the remaining rows.

    Variables are classified by name only, so indicators derived from collected statistics are also deleted.
    Variables missing from the catalog are kept.
    """
    inputs = Inputs(spark, input_dir)
    collected_vars = [
        variable
        for variable in inputs.catalog.variables
        if variable.named_family == model.COLLECTED
    ]
    return _purge_variables(inputs, collected_vars, output_dir, version)


def purge_unfinished_variables(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Delete the variables that a failed run never disaggregated to LAU level and return the remaining rows.

    A variable is kept if one of its jobs finished at LAU level or for all levels. Climate variables and variables
    missing from the catalog are also kept.
    """
    inputs = Inputs(spark, input_dir)
    finished_jobs = JobLog(inputs.read(JOB_LOG), inputs.catalog).finished
    finished_vars = {
        job.variable for job in finished_jobs if job.level in (model.LAU, None)
    }
    unfinished_vars = [
        v
        for v in inputs.catalog.variables
        if v not in finished_vars and v.named_family not in model.CLIMATE_FAMILIES
    ]
    return _purge_variables(inputs, unfinished_vars, output_dir, version)


def compact_fact_table(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Deduplicate rows appended by reruns, keeping the top-ranked row per region, variable, year and scenario.

    Returns the deduplicated rows, with each key's original row count and whether its values conflicted.
    """
    inputs = Inputs(spark, input_dir)
    with inputs.write(output_dir, version, "compact") as target:
        return target.table(FACTS).store(deduplicate_facts(inputs.facts))


def consolidate_version(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Copy the fact table into a self-contained version partitioned by area and return its rows.

    Run this on an unversioned table so that later jobs read and write only the affected countries and levels, or after
    many incremental updates so that the versions they inherit from can be retired.
    """
    inputs = Inputs(spark, input_dir)
    with inputs.write(output_dir, version, "consolidate", by_area=True) as target:
        PipelineRun(inputs, target).add(
            RETAINED_STAGE, inputs.stored(PartitionFilter()).drop(*AREA)
        )
    return target.facts()


def _delete_slices(
    inputs: Inputs,
    slices: Sequence[Slice],
    output_dir: OutputDir,
    version: str,
    job: str,
    **settings,
) -> DataFrame:
    with write_update(
        inputs, output_dir, version, job, build_slice_selection(slices), **settings
    ) as update:
        update.keep(lambda stored_df: drop_slices(stored_df, inputs.hierarchy, slices))
    return update.version.facts()


def _purge_variables(
    inputs: Inputs, variables: Sequence[Variable], output_dir: OutputDir, version: str
) -> DataFrame:
    names = [variable.name for variable in variables]
    with write_update(
        inputs,
        output_dir,
        version,
        "purge",
        build_variable_selection(variables),
        variables=names,
    ) as update:
        update.keep(lambda stored_df: drop_variables(stored_df, variables))
        update.version.report("removed_variables", names)
    log.info("removed %d variables: %s", len(names), ", ".join(names))
    return update.version.facts()
