"""Disaggregate staged values to finer levels, using a fact table that already contains the proxies.

A source with a same-value proxy is copied to every descendant region. A source with an equation proxy is split
proportionally across the regions that have a weight, or equally and flagged ``is_bad_proxy`` if the weights sum to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regiscale import model
from regiscale.catalog import Variable, matches_proxies, matches_variables
from regiscale.concurrency import run_concurrently
from regiscale.functions.codes import normalize_codes
from regiscale.operators.allocation import allocate_by_values, allocate_stepwise
from regiscale.operators.apportionment import apportion
from regiscale.operators.dependencies import proxies_in_use
from regiscale.operators.job_log import JobLog
from regiscale.operators.slices import (
    LAST_WAVE,
    Slice,
    list_disaggregation_jobs,
    drop_slices,
    drop_variables,
    build_finer_slices,
)
from regiscale.operators.staging import (
    select_fact_columns,
    get_native_levels,
    get_native_values,
)
from regiscale.plans.inputs import RESIDENTS, InputDir, Inputs
from regiscale.plans.stages import (
    ALLOCATED,
    CLIMATE_LOAD,
    COLLECTED_LOAD,
    LOADED,
    PATHWAY_LOAD,
    PipelineRun,
    load,
)
from regiscale.plans.updates import (
    UpdateRun,
    build_slice_selection,
    build_variable_selection,
    write_update,
)
from regiscale.plans.waves import WaveRunner, get_wave_part_name
from regiscale.sources.schemas import (
    FACT_COLUMNS,
    JOB_LOG,
    OBSERVATION_COLUMNS,
    STAGED_COLLECTED,
    STAGED_PATHWAYS,
)
from regiscale.sources.scratch import materialize
from regiscale.sources.versions import (
    FIRST_VERSION,
    OutputDir,
    PartitionFilter,
    Version,
)


def disaggregate_to_level(
    spark: SparkSession,
    input_dir: InputDir,
    level: str,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    variables: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Disaggregate coarser ``variables`` to ``level`` in ``countries`` (both default to all), and return the new rows.

    Variables are processed in waves from fine to coarse, so the results of one wave can weight the next. The new
    version contains the stored fact table with these variables' rows at ``level`` replaced, the unallocated sources,
    the level's bad-proxy report, and a list of the variables that were cleared despite having no staged data.
    """
    inputs = Inputs(spark, input_dir)
    levels = [model.target_level(level)]
    countries = normalize_codes(countries)
    var_names = normalize_codes(variables)
    selected_vars = (
        inputs.catalog.variables
        if var_names is None
        else inputs.catalog.required(*var_names)
    )
    slices = build_finer_slices(inputs.catalog, selected_vars, levels)
    scope = {"variables": var_names, "countries": countries}
    partition_filter = build_slice_selection(slices, countries)
    with write_update(
        inputs,
        output_dir,
        version,
        "disaggregate",
        partition_filter,
        level=level,
        **scope,
    ) as update:
        _replace_slices(update, slices, levels, countries)
    return update.facts(ALLOCATED).select(*FACT_COLUMNS, "is_bad_proxy")


def disaggregate_to_nuts1(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    variables: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Disaggregate national collected and pathway values to NUTS1, and return the new rows."""
    return disaggregate_to_level(
        spark, input_dir, model.NUTS1, output_dir, version, variables, countries
    )


def disaggregate_to_nuts2(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    variables: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Disaggregate national collected and pathway values to NUTS2, and return the new rows."""
    return disaggregate_to_level(
        spark, input_dir, model.NUTS2, output_dir, version, variables, countries
    )


def disaggregate_to_nuts3(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    variables: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Disaggregate NUTS2 and then national values to NUTS3, and return the new rows."""
    return disaggregate_to_level(
        spark, input_dir, model.NUTS3, output_dir, version, variables, countries
    )


def disaggregate_to_lau(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    variables: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Disaggregate climate, NUTS3, NUTS2 and then national values to municipalities, and return the new rows."""
    return disaggregate_to_level(
        spark, input_dir, model.LAU, output_dir, version, variables, countries
    )


def resume_stopped_run(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Resume an interrupted disaggregation run, and return the full fact table.

    Slices of jobs logged as finished are retained and used as operands unchanged. All other slices are cleared and
    recomputed. The updated job log is written last, so it never records a job whose rows have not been written.
    """
    inputs = Inputs(spark, input_dir)
    job_log = JobLog(inputs.read(JOB_LOG), inputs.catalog)
    pending_jobs = [
        job
        for job in list_disaggregation_jobs(inputs.catalog)
        if job not in job_log.finished
    ]
    with write_update(
        inputs, output_dir, version, "resume", build_slice_selection(pending_jobs)
    ) as update:
        _replace_slices(update, pending_jobs, model.TARGET_LEVELS)
        update.version.table(JOB_LOG).write_table(job_log.extended_by(pending_jobs))
    return update.version.facts()


def refresh_variables(
    spark: SparkSession,
    input_dir: InputDir,
    variables: Sequence[str],
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Reload, roll up and disaggregate the given collected and climate variables, and return the full fact table.

    All their stored rows are replaced, or only those in ``countries``. Wave order is preserved, so later waves are
    weighted by a refreshed variable's new rows. Other variables are used as stored and do not change, even if they
    depend on a refreshed one. Unallocated sources are quarantined, and equal splits are reported.
    """
    inputs, var_names, countries = (
        Inputs(spark, input_dir),
        normalize_codes(variables),
        normalize_codes(countries),
    )
    selected_vars = inputs.catalog.required(*var_names)
    scoped_inputs = inputs.within(countries)
    if unsupported := [
        variable.name
        for variable in selected_vars
        if variable.family not in (model.COLLECTED, *model.CLIMATE_FAMILIES)
    ]:
        raise ValueError(
            f"only collected and climate variables can be refreshed here, not {', '.join(unsupported)}"
        )

    def drop_refreshed_rows(stored_df: DataFrame) -> DataFrame:
        if countries is None:
            return drop_variables(stored_df, selected_vars)
        out_of_scope_df = scoped_inputs.hierarchy.locate(
            stored_df.filter(matches_variables(selected_vars)), how="left_anti"
        )
        return drop_variables(stored_df, selected_vars).unionByName(out_of_scope_df)

    def recompute(run: PipelineRun) -> None:
        wave_runner = WaveRunner(
            run, build_finer_slices(inputs.catalog, selected_vars), model.TARGET_LEVELS
        )
        run_concurrently(
            spark,
            [lambda: load(run, [COLLECTED_LOAD, CLIMATE_LOAD]), wave_runner.prepare],
        )
        stored_df = drop_variables(
            inputs.stored(PartitionFilter(countries=countries)).drop("stage"),
            selected_vars,
        )
        wave_runner.allocate(
            stored_df.unionByName(run.facts(LOADED).select(stored_df.columns))
        )
        wave_runner.report()

    partition_filter = build_variable_selection(selected_vars, countries)
    scope = {"variables": var_names, "countries": countries}
    with write_update(
        inputs, output_dir, version, "refresh variables", partition_filter, **scope
    ) as update:
        run_concurrently(
            spark,
            [
                lambda: recompute(
                    PipelineRun(scoped_inputs, update.version, selected_vars)
                ),
                lambda: update.keep(drop_refreshed_rows),
            ],
        )
    return update.version.facts()


def refresh_pathway_variable(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    var_name: str = "eucalc_heat_use_wood",
) -> DataFrame:
    """Reload one pathway variable, disaggregate it to every level, and return the full fact table.

    All its stored rows are replaced, and no other variable changes.
    """
    inputs = Inputs(spark, input_dir)
    variables = inputs.catalog.required(var_name)
    if variables[0].named_family != model.PATHWAY:
        raise ValueError(f"{var_name!r} is not a pathway variable")
    reloaded_df = select_fact_columns(
        inputs.read(STAGED_PATHWAYS).filter(matches_variables(variables))
    )
    partition_filter = build_variable_selection(variables)
    with write_update(
        inputs, output_dir, version, "refresh", partition_filter, var_name=var_name
    ) as update:
        run_concurrently(
            spark,
            [
                lambda: update.add(
                    get_wave_part_name(LAST_WAVE),
                    _allocate(inputs, update.version, variables),
                ),
                lambda: update.add(PATHWAY_LOAD.part, reloaded_df),
                lambda: update.keep(
                    lambda stored_df: drop_variables(stored_df, variables)
                ),
            ],
        )
    return update.version.facts()


def disaggregate_collected(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Disaggregate all collected variables to all finer levels in one pass. Split counts are truncated to integers."""
    allocated_df = _allocate_families(
        Inputs(spark, input_dir), [model.COLLECTED], output_dir, version
    )
    return allocated_df.select(*OBSERVATION_COLUMNS, "is_bad_proxy")


def disaggregate_pathways(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Disaggregate national pathway values to all finer levels, using the same weights for every year and pathway."""
    allocated_df = _allocate_families(
        Inputs(spark, input_dir), [model.PATHWAY], output_dir, version
    )
    return allocated_df.select(*OBSERVATION_COLUMNS, "pathway", "is_bad_proxy")


def disaggregate_climate(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Copy the published climate values of each NUTS3 region to its municipalities, capping the confidence at 3."""
    allocated_df = _allocate_families(
        Inputs(spark, input_dir), model.CLIMATE_FAMILIES, output_dir, version
    )
    return allocated_df.select(*OBSERVATION_COLUMNS, "climate_experiment")


def allocate_by_residents(
    spark: SparkSession, input_dir: InputDir, by: str = RESIDENTS
) -> DataFrame:
    """Allocate all additive NUTS3 totals to municipalities in proportion to ``by``, which defaults to residents.

    This needs neither a proxy catalog nor an earlier release.
    """
    inputs = Inputs(spark, input_dir)
    additive_vars = inputs.catalog.collected_at(model.NUTS3, method=model.SUM)
    totals_df = inputs.native(additive_vars)
    weights_df = inputs.municipal_values(by)
    allocated_df = allocate_by_values(
        totals_df, additive_vars, weights_df, inputs.hierarchy, model.LAU
    )
    output_cols = (
        "region_code",
        "var_name",
        "year",
        "value",
        "confidence_level_id",
        "is_bad_proxy",
    )
    return inputs.catalog.with_names(allocated_df).select(*output_cols)


def allocate_whole_counts(
    spark: SparkSession, input_dir: InputDir, by: str = RESIDENTS
) -> DataFrame:
    """Apportion counts to municipalities as integers that sum exactly to the total, avoiding truncation losses."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    count_vars = [
        variable
        for variable in catalog.collected_at(*model.PARENT_LEVELS)
        if variable.is_count
    ]
    totals_df = get_native_values(
        inputs.read(STAGED_COLLECTED),
        inputs.hierarchy,
        catalog,
        count_vars,
        per=["year"],
    )
    apportioned_df = apportion(
        totals_df,
        inputs.municipal_values(by),
        inputs.hierarchy,
        get_native_levels(catalog, count_vars),
    )
    return catalog.with_names(apportioned_df).select(
        "region_code", "var_name", "year", "amount"
    )


def stepwise_disaggregation(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Disaggregate collected values one level at a time, so that each region equals the sum of its children."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    sources_df = materialize(
        inputs.sources(catalog.of_family(model.COLLECTED)).filter(
            matches_proxies(catalog.equation_proxies)
        )
    )
    used_proxies = {
        proxy
        for proxies in proxies_in_use(sources_df, catalog.equation_proxies).values()
        for proxy in proxies
    }
    weights_df = materialize(
        inputs.stored_weights(
            [proxy for proxy in catalog.proxies if proxy in used_proxies]
        )
    )
    return allocate_stepwise(sources_df, weights_df, inputs.hierarchy, catalog).select(
        *OBSERVATION_COLUMNS
    )


def _replace_slices(
    update: UpdateRun,
    slices: Sequence[Slice],
    levels: Sequence[str],
    countries: Sequence[str] | None = None,
) -> None:
    """Recompute ``slices`` within ``countries``, and retain all other stored facts."""
    inputs = update.inputs.within(countries)
    wave_runner = WaveRunner(PipelineRun(inputs, update.version), slices, levels)

    def disaggregate() -> None:
        wave_runner.prepare()
        wave_runner.allocate(inputs.stored(PartitionFilter(countries=countries)))
        wave_runner.report()

    def retain_unaffected_rows() -> None:
        update.keep(lambda stored_df: drop_slices(stored_df, inputs.hierarchy, slices))

    run_concurrently(inputs.spark, [disaggregate, retain_unaffected_rows])


def _allocate_families(
    inputs: Inputs, families: Sequence[str], output_dir: OutputDir, version: str
) -> DataFrame:
    with inputs.write(
        output_dir, version, "allocate", families=list(families)
    ) as target:
        return _allocate(inputs, target, inputs.catalog.of_family(*families))


def _allocate(
    inputs: Inputs, target: Version, variables: Sequence[Variable]
) -> DataFrame:
    """Allocate ``variables`` to all finer levels, and quarantine unallocated sources in ``target``."""
    allocation = inputs.allocation(variables)
    routes_df = materialize(allocation.routes())
    target.quarantine("sources").write_table(
        allocation.unallocated(inputs.catalog, routes_df)
    )
    return allocation.spread(routes_df)
