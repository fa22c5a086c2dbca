"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from regiscale import jobs
from regiscale.expected import load_expected_sql
from regiscale.plans.inputs import Inputs
from regiscale.sources import schemas
from regiscale.streaming import deliveries, revisions, runner
from regiscale.streaming.runner import Pace
from tests.brute_force import load_reference
from tests.support import assert_same_rows, read_facts, get_query_plan, run_sql

SOURCE_TABLE_BY_JOB = {
    "stream_load_collected": schemas.STAGED_COLLECTED,
    "stream_climate_rollup": schemas.STAGED_CLIMATE,
    "stream_pathway_allocation": schemas.STAGED_PATHWAYS,
    "stream_latest_revisions": schemas.REVISIONS,
    "stream_refresh_bursts": schemas.REVISIONS,
}


def run_stream_and_stop_after_second_batch(stream, target, pace, handle):
    def process_batch_and_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("made-up stop before the batch is committed")

    runner.run_stream(stream, target, pace, process_batch_and_fail)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_results_are_independent_of_batching_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    table_name = f"{SOURCE_TABLE_BY_JOB[job]}.parquet"
    source_table = pq.read_table(f"{awkward_dir}/{table_name}")
    landing_dir = tmp_path / "in" / table_name
    first_indices, second_indices, third_indices = np.array_split(
        np.random.default_rng(1).permutation(source_table.num_rows), 3
    )
    landing_dir.mkdir(parents=True)

    def run_job():
        return getattr(jobs, job)(
            spark,
            [landing_dir.parent, awkward_dir],
            tmp_path / "out",
            pace=Pace(files_per_batch=1),
        )

    pq.write_table(source_table.take(first_indices), landing_dir / "first.parquet")
    pq.write_table(source_table.take(second_indices), landing_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        for module in (deliveries, revisions):
            patch.setattr(module, "run_stream", run_stream_and_stop_after_second_batch)
        run_job()
    pq.write_table(source_table.take(third_indices), landing_dir / "third.parquet")

    if job in load_expected_sql():
        assert_same_rows(
            run_job(), run_sql(awkward_dir, load_expected_sql()[job]).to_pylist()
        )
    else:
        assert_same_rows(run_job(), getattr(load_reference(awkward_dir), job)())
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_SETTINGS)


def test_unallocated_sources_are_quarantined(spark, awkward_dir, tmp_path):
    jobs.stream_pathway_allocation(spark, awkward_dir, tmp_path)
    unallocated_rows = load_reference(awkward_dir).unallocated_sources()
    expected = [
        row
        for row in unallocated_rows
        if row["pathway"] and row["target_level"] == "LAU"
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "v1/quarantine/sources")).drop("batch"),
        expected,
    )


def test_committed_batches_are_readable_before_stream_completes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    snapshots = []

    def run_stream_and_record_state(stream, target, pace, handle):
        runner.run_stream(stream, target, pace, handle)
        snapshots.append(
            (target.is_complete(), read_facts(spark, tmp_path / "v1").count())
        )

    monkeypatch.setattr(deliveries, "run_stream", run_stream_and_record_state)
    loaded_count = jobs.stream_load_collected(spark, awkward_dir, tmp_path).count()
    assert snapshots == [(False, loaded_count)] and loaded_count


def test_stream_uses_salted_join_for_large_regions_table(
    spark, awkward_dir, as_if_large, capsys
):
    inputs = Inputs(spark, awkward_dir)
    plan = get_query_plan(
        inputs.hierarchy.locate(inputs.tables.stream(schemas.STAGED_CLIMATE, 1)), capsys
    )
    assert "SPARK_PARTITION_ID" in plan and "Broadcast" not in plan
