"""Streaming jobs for revisions. Arbitrarily late revisions must still be processed, so no watermarks are used."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.concurrency import run_concurrently
from regiscale.operators.bursts import (
    BURST_KEY,
    BURST_SCHEMA,
    merge_bursts,
    aggregate_burst_windows,
)
from regiscale.operators.revisions import (
    REVISION_KEY,
    WITHDRAW,
    validate_revisions,
    get_latest_revisions,
    resolve_keys,
)
from regiscale.operators.skew import join_on
from regiscale.plans.inputs import Inputs
from regiscale.sources.schemas import REVISIONS
from regiscale.sources.tables import Folders
from regiscale.sources.upserts import UpsertTable
from regiscale.sources.versions import FIRST_VERSION, OutputDir
from regiscale.streaming.runner import (
    CATCH_UP_PACE,
    Pace,
    deduplicate_stream,
    run_stream,
)

_WINNING_REVISIONS_SCHEMA = (
    "region_id bigint, var_detail_id bigint, year int, region_code string, resolution string, revision_id bigint, "
    "issued_at timestamp, change_kind string, confidence_level_id int, proxy_detail_id bigint, value double, "
    "revisions bigint"
)


def stream_latest_revisions(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Maintain and return a table of the latest revision for each region, variable and year.

    The most recently issued revision takes precedence, regardless of arrival order. Withdrawals are retained as
    tombstones so that a late-arriving older revision cannot restore the value. Redelivered revisions are
    deduplicated, and invalid ones are quarantined with a reason.
    """
    inputs = Inputs(spark, input_dir)
    # Drop remarks, which can be very long and would stay in the state store indefinitely.
    stream_df = deduplicate_stream(
        inputs.tables.stream(REVISIONS, pace.files_per_batch).drop("remark")
    )
    with inputs.write(output_dir, version, "stream revisions", streamed=True) as target:
        table = UpsertTable(
            target.folder / "latest_revisions", _WINNING_REVISIONS_SCHEMA, REVISION_KEY
        )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            valid_df, invalid_df = validate_revisions(
                batch_df, inputs.hierarchy, inputs.catalog
            )
            keys_df = valid_df.select(*REVISION_KEY).distinct()
            existing_df = join_on(
                table.read(near=keys_df),
                keys_df,
                REVISION_KEY,
                "left_semi",
                nullable=["year"],
            )
            combined_df = existing_df.unionByName(
                valid_df.withColumn("revisions", F.lit(1)).select(existing_df.columns)
            )
            latest_df = get_latest_revisions(
                combined_df, F.sum("revisions").alias("revisions")
            )
            quarantine_path = target.quarantine(f"revisions/batch={batch_id}")
            run_concurrently(
                spark,
                [
                    lambda: table.upsert(latest_df, batch_id),
                    lambda: quarantine_path.write_table(invalid_df),
                ],
            )

        run_stream(stream_df, target, pace, merge_batch)
    is_withdrawn = F.col("change_kind") == WITHDRAW
    value_columns = is_withdrawn.alias("is_withdrawn"), F.when(
        ~is_withdrawn, F.col("value")
    ).alias("value")
    return inputs.catalog.with_names(table.read()).select(
        "region_code",
        "var_name",
        "year",
        "revision_id",
        "issued_at",
        "confidence_level_id",
        *value_columns,
        "revisions",
    )


def stream_refresh_bursts(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    pace: Pace = CATCH_UP_PACE,
    gap_minutes: int = 30,
    late_hours: int = 24,
) -> DataFrame:
    """Sessionize incoming revisions into bursts per country and variable, so each burst triggers only one refresh.

    An inactivity gap longer than ``gap_minutes`` ends a burst. An out-of-order revision can merge two stored bursts,
    so each micro-batch replaces all bursts for the affected countries and variables.
    """
    inputs = Inputs(spark, input_dir)
    gap = timedelta(minutes=gap_minutes)
    late_threshold = timedelta(hours=late_hours)
    columns = ("revision_id", "region_code", "var_name", "issued_at", "received_at")
    stream_df = deduplicate_stream(
        inputs.tables.stream(REVISIONS, pace.files_per_batch).select(*columns)
    )
    burst_settings = {"gap_minutes": gap_minutes, "late_hours": late_hours}
    with inputs.write(
        output_dir, version, "stream bursts", streamed=True, **burst_settings
    ) as target:
        table = UpsertTable(target.folder / "refresh_bursts", BURST_SCHEMA, BURST_KEY)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            resolved_df = resolve_keys(
                batch_df, inputs.hierarchy, inputs.catalog
            ).filter(F.col("status") == "ok")
            new_bursts_df = aggregate_burst_windows(resolved_df, gap, late_threshold)
            existing_df = table.read(near=new_bursts_df).join(
                new_bursts_df, list(BURST_KEY), "left_semi"
            )
            table.upsert(
                merge_bursts(existing_df.unionByName(new_bursts_df), gap), batch_id
            )

        run_stream(stream_df, target, pace, merge_batch)
    return table.read()
