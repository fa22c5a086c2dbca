"""Release planning: disaggregation jobs, variable build order and downstream impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import matches_proxies, matches_variables
from regiscale.operators.dependencies import Dependencies, proxies_in_use
from regiscale.operators.skew import join_on
from regiscale.operators.slices import Slice, list_disaggregation_jobs, get_wave
from regiscale.operators.staging import is_on_grid, aggregate_native_rows
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.sources.small import create_small_df

_JOBS_SCHEMA = "var_detail_id bigint, var_name string, target_level string, year int, pathway string, family string, wave int"


def build_dependencies(inputs: Inputs) -> Dependencies:
    """Build the variable dependency graph, using only the proxies that the staged rows reference."""
    catalog = inputs.catalog
    weighted_vars = catalog.collected_at(*model.PARENT_LEVELS) + catalog.of_family(
        model.PATHWAY
    )
    staged_df = inputs.staged(weighted_vars).filter(
        matches_proxies(catalog.equation_proxies)
    )
    usage_df = aggregate_native_rows(
        staged_df,
        inputs.hierarchy,
        catalog,
        weighted_vars,
        ["proxy_detail_id"],
        F.count("*"),
    )
    return Dependencies.of_release(
        catalog, proxies_in_use(usage_df, catalog.equation_proxies)
    )


def plan_disaggregation_jobs(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """List every disaggregation job in a release with its family, wave and staged source row count.

    A job with zero ``source_rows`` indicates missing input data.
    """
    inputs = Inputs(spark, input_dir)
    catalog, grid = inputs.catalog, model.FULL_GRID
    jobs = list_disaggregation_jobs(catalog, grid)
    variables = list(dict.fromkeys(job.variable for job in jobs))
    year = F.when(
        matches_variables(v for v in variables if v.grid_years(grid)), F.col("year")
    ).alias("year")
    staged_df = inputs.staged(variables).filter(is_on_grid(variables, grid))
    row_count = F.count("*").alias("rows")
    join_keys = ["var_detail_id", "year", "pathway"]
    region_counts_df = aggregate_native_rows(
        staged_df, inputs.hierarchy, catalog, variables, [year, "pathway"], row_count
    )
    counts_df = region_counts_df.groupBy(join_keys).agg(
        F.sum("rows").alias("source_rows")
    )

    def to_record(job: Slice) -> tuple:
        variable = job.variable
        return (
            variable.id,
            variable.name,
            job.level,
            job.year,
            job.pathway,
            variable.family,
            get_wave(catalog, variable),
        )

    jobs_df = join_on(
        create_small_df(spark, map(to_record, jobs), _JOBS_SCHEMA),
        counts_df,
        join_keys,
        "left",
        nullable=join_keys[1:],
    )
    return jobs_df.drop("var_detail_id").fillna({"source_rows": 0})


def variable_build_order(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Return each variable's topological ``depth``, which orders it after all its proxies and operands.

    The depth is null for variables that are part of a cycle or depend on one.
    """
    graph = build_dependencies(Inputs(spark, input_dir))
    depths = {
        variable: depth
        for depth, layer in enumerate(graph.layers)
        for variable in layer
    }
    records = (
        (v.name, len(operands), depths.get(v), graph.is_on_cycle(v))
        for v, operands in graph.operands.items()
    )
    return create_small_df(
        spark,
        records,
        "var_name string, direct_operands int, depth int, on_cycle boolean",
    )


def variable_dependents(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """List each variable's transitive dependents and their stored row counts, to show what a correction invalidates."""
    inputs = Inputs(spark, input_dir)
    graph = build_dependencies(inputs)
    closure = [
        (v, *entry)
        for v in graph.operands
        for entry in graph.dependents(v).items()
        if entry[0] != v
    ]
    records = (
        (variable.name, dependent.name, hops, dependent.id)
        for variable, dependent, hops in closure
    )
    pairs_df = create_small_df(
        spark,
        records,
        "var_name string, dependent_name string, hops int, var_detail_id bigint",
    )
    stored_df = inputs.facts.filter(
        matches_variables({dependent for _, dependent, _ in closure})
    )
    counts_df = stored_df.groupBy("var_detail_id").agg(
        F.count("*").alias("stored_rows")
    )
    return (
        pairs_df.join(counts_df, "var_detail_id", "left")
        .drop("var_detail_id")
        .fillna({"stored_rows": 0})
    )
