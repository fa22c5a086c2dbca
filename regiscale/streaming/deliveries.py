"""Streaming jobs that load, roll up and disaggregate staged rows as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.concurrency import run_concurrently
from regiscale.operators.allocation import (
    Allocation,
    AllocationSources,
    explode_target_levels,
)
from regiscale.operators.rollup import roll_up
from regiscale.operators.staging import (
    select_fact_columns,
    is_on_grid,
    non_native_reason,
    get_native_rows,
    make_row_reader,
)
from regiscale.plans.inputs import Inputs
from regiscale.plans.stages import ROUTES
from regiscale.sources.schemas import (
    OBSERVATION_COLUMNS,
    STAGED_CLIMATE,
    STAGED_COLLECTED,
    STAGED_PATHWAYS,
)
from regiscale.sources.scratch import materialize
from regiscale.sources.tables import Folders
from regiscale.sources.upserts import UpsertTable
from regiscale.sources.versions import FIRST_VERSION, OutputDir
from regiscale.streaming.runner import (
    CATCH_UP_PACE,
    Pace,
    format_batch_name,
    deduplicate_stream,
    run_stream,
)

_ROLLUP_KEY = (
    "region_id",
    "var_detail_id",
    "proxy_detail_id",
    "climate_experiment",
    "year",
)
_ROLLUP_SCHEMA = (
    "region_id bigint, var_detail_id bigint, confidence_level_id int, proxy_detail_id bigint, year int, value double, "
    "climate_experiment string, source_rows bigint"
)


def stream_load_collected(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Append collected statistics to the fact table as input files arrive, and return the table.

    Rows are deduplicated across the entire stream history. Non-native rows are quarantined with a reason.
    """
    inputs = Inputs(spark, input_dir)
    rejection_reason = non_native_reason(inputs.catalog, F.lit(STAGED_COLLECTED))
    with inputs.write(output_dir, version, "stream collected", streamed=True) as target:

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            checked_df = inputs.hierarchy.locate(
                select_fact_columns(batch_df), how="left"
            ).withColumn("reason", rejection_reason)
            rejected_df = checked_df.dropna(subset="reason").select(
                *OBSERVATION_COLUMNS, "reason"
            )
            run_concurrently(
                spark,
                [
                    lambda: target.append_facts(
                        format_batch_name(batch_id),
                        checked_df.filter(F.col("reason").isNull()),
                    ),
                    lambda: target.quarantine(
                        f"staged_rows/batch={batch_id}"
                    ).write_table(rejected_df),
                ],
            )

        run_stream(
            deduplicate_stream(
                inputs.tables.stream(STAGED_COLLECTED, pace.files_per_batch)
            ),
            target,
            pace,
            load_batch,
        )
    return target.facts()


def stream_climate_rollup(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Incrementally update the climate rollups as model output arrives, and return them.

    The streaming state holds a sum, count and maximum per rollup. Each micro-batch upserts only the changed rollups.
    """
    inputs = Inputs(spark, input_dir)
    hierarchy = inputs.hierarchy
    variables = inputs.catalog.of_family(*model.CLIMATE_FAMILIES)
    stream_df = inputs.tables.stream(STAGED_CLIMATE, pace.files_per_batch)
    native_df = get_native_rows(
        make_row_reader(stream_df), hierarchy, inputs.catalog, variables
    )
    rollup_df = roll_up(native_df, variables, per=("climate_experiment", "year"))
    with inputs.write(output_dir, version, "stream climate", streamed=True) as target:
        table = UpsertTable(
            target.folder / "climate_rollups", _ROLLUP_SCHEMA, _ROLLUP_KEY
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(hierarchy.listed_parents(batch_df), batch_id)

        run_stream(rollup_df, target, pace, upsert_batch)
    return table.read()


def stream_pathway_allocation(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Disaggregate national pathway values to municipalities as they arrive, and return all municipal rows.

    Weights are computed once from the stored fact table and reused for every micro-batch. Source rows that cannot be
    allocated to any region are quarantined with a reason.
    """
    inputs = Inputs(spark, input_dir)
    hierarchy = inputs.hierarchy
    catalog = inputs.catalog
    variables = catalog.of_family(model.PATHWAY)
    levels = [model.LAU]
    weights_df = materialize(inputs.stored_weights(catalog.equation_proxies, levels))
    with inputs.write(output_dir, version, "stream pathways", streamed=True) as target:

        def allocate_batch(batch_df: DataFrame, batch_id: int) -> None:
            source_df = explode_target_levels(
                get_native_rows(
                    make_row_reader(select_fact_columns(batch_df)),
                    hierarchy,
                    catalog,
                    variables,
                ),
                levels,
            )
            allocation = Allocation(
                AllocationSources.profile(source_df, variables, catalog.proxies),
                hierarchy,
                weights_df,
            )
            routes_df = (target.folder / ROUTES / format_batch_name(batch_id)).store(
                allocation.routes()
            )
            unallocated_df = allocation.unallocated(catalog, routes_df)
            run_concurrently(
                spark,
                [
                    lambda: target.append_facts(
                        format_batch_name(batch_id), allocation.spread(routes_df)
                    ),
                    lambda: target.quarantine(f"sources/batch={batch_id}").write_table(
                        unallocated_df
                    ),
                ],
            )

        stream_df = inputs.tables.stream(STAGED_PATHWAYS, pace.files_per_batch).filter(
            is_on_grid(variables)
        )
        run_stream(stream_df, target, pace, allocate_batch)
    return target.facts().select(*OBSERVATION_COLUMNS, "pathway")
