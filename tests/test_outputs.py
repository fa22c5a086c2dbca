"""Test what the maintenance, revision and publishing jobs write in addition to the rows they return."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regiscale import jobs
from regiscale.operators.totals import get_totals_table
from regiscale.sources import schemas, upserts
from regiscale.sources.files import AtomicPath
from regiscale.sources.scratch import materialize, release, scratch_scope
from regiscale.sources.small import create_small_df
from regiscale.sources.upserts import UpsertTable
from tests.brute_force import load_reference
from tests.example import REGION_IDS, MUNICIPALITIES, ExampleBuilder
from tests.support import assert_same_rows, read_report, collect_records, write_table


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(100, numPartitions=4).select(
        F.assert_true(F.col("id") < 99).cast("int").alias("checked")
    )
    with pytest.raises(PySparkException):
        AtomicPath(spark, tmp_path / "table").write_table(failing_df)
    assert not AtomicPath(spark, tmp_path).children()


def test_upserts_replace_keys_across_snapshots_and_ignore_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_CHANGE_FOLDERS", 2)
    schema, expected = "year int, value double", {}
    table = UpsertTable(AtomicPath(spark, tmp_path), schema, ["year"])
    for batch_id, years in enumerate(
        [[None, 2020, 2021], [None], [None, 2022], [2020], [2022]]
    ):
        expected |= dict.fromkeys(years, float(batch_id))
        table.upsert(
            create_small_df(spark, [(year, batch_id) for year in years], schema),
            batch_id,
        )
        table.upsert(create_small_df(spark, [(1999, 0)], schema), batch_id)
        assert_same_rows(
            table.read(),
            [{"year": year, "value": value} for year, value in expected.items()],
        )


def test_single_key_batch_reads_and_compacts_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_CHANGE_FOLDERS", 1)
    table = UpsertTable(AtomicPath(spark, tmp_path), "id long, value long", ["id"])
    table.upsert(spark.range(500).withColumn("value", F.lit(0)), 0)
    for batch_id in range(1, 5):
        table.upsert(spark.range(1).withColumn("value", F.lit(batch_id)), batch_id)
    (bucket,) = {
        path.split("/")[-2] for path in table.read(near=spark.range(1)).inputFiles()
    }
    assert {path.name for path in tmp_path.glob("batch=[1-4]/*/*")} == {bucket}
    assert not list(tmp_path.glob(f"batch=[01]/*/{bucket}"))
    assert sorted(table.read().groupBy("value").count().collect()) == [(0, 499), (4, 1)]


def test_scratch_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    input_df = AtomicPath(spark, tmp_path / "given").store(spark.range(1))
    with scratch_scope():
        scratch_file, *_ = materialize(input_df).inputFiles()
        assert AtomicPath(spark, scratch_file).exists()
    release(input_df)
    assert not AtomicPath(spark, scratch_file).exists() and input_df.count() == 1


def test_validation_splits_staged_rows_into_valid_and_quarantined(
    spark, awkward_dir, tmp_path
):
    invalid_rows = collect_records(
        jobs.validate_staged_rows(spark, awkward_dir, tmp_path)
    )
    for table in schemas.STAGED_TABLES:
        valid_rows = pq.read_table(tmp_path / f"v1/{table}.parquet").to_pylist()
        quarantined_rows = [row for row in invalid_rows if row["source_table"] == table]
        assert_same_rows(
            valid_rows + quarantined_rows, load_reference(awkward_dir).read(table)
        )
    assert jobs.validate_staged_rows(spark, [tmp_path / "v1", awkward_dir]).isEmpty()


def test_validation_rejects_schema_mismatch(spark, given_dir, tmp_path):
    pq.write_table(
        pa.table({"region_id": ["AA"]}), tmp_path / f"{schemas.STAGED_CLIMATE}.parquet"
    )
    with pytest.raises(
        schemas.SchemaMismatchError,
        match="region_id should be bigint but is string.*year .* is missing",
    ):
        jobs.validate_staged_rows(spark, [tmp_path, given_dir])


def test_resume_is_idempotent_with_updated_job_log(spark, tmp_path):
    example = ExampleBuilder()
    for name in ("finished", "failed"):
        example.staged(name, {"AA111": 8}, example.proxy("pop"))
        example.tables[schemas.FACTS].append(
            (REGION_IDS["AA111_1"], example.ids[name], 1, None, 2020, 99)
        )
        log_entry = (
            example.ids[name],
            name,
            "LAU",
            None,
            None,
            name,
            datetime(2024, 1, 1, tzinfo=timezone.utc),
        )
        example.tables[schemas.JOB_LOG].append(log_entry)
    input_dir = example.write(tmp_path / "in")

    resumed_df = jobs.resume_stopped_run(spark, input_dir, tmp_path, "v1")
    values = example.by_variable(resumed_df)
    assert (values["finished"], values["failed"]) == (
        {"AA111_1": 99},
        {"AA111_1": 1, "AA111_2": 3, "AA111_3": 4},
    )
    rerun_df = jobs.resume_stopped_run(
        spark, [tmp_path / "v1", input_dir], tmp_path, "v2"
    )
    assert_same_rows(rerun_df, collect_records(resumed_df))
    assert [
        pq.read_table(tmp_path / version / "job_log.parquet").num_rows
        for version in ("v1", "v2")
    ] == [3, 3]


@pytest.mark.parametrize(
    "narrowed",
    [
        {},
        {"level": "ward"},
        {"year": 2030},
        {"level": "LAU", "year": 2020, "pathway": "national"},
    ],
)
def test_delete_slice_removes_only_matching_rows(spark, awkward_dir, narrowed):
    reference = load_reference(awkward_dir)
    name = "eucalc_heat_emissions"
    enriched_rows = [
        row | {"level": reference.level(row), "name": reference.name(row)}
        for row in reference.facts
    ]
    remaining_rows = [
        row
        for row in enriched_rows
        if not {"name": name, **narrowed}.items() <= row.items()
    ]
    assert len(remaining_rows) < len(enriched_rows)
    assert_same_rows(
        jobs.delete_slice(spark, awkward_dir, name, **narrowed), remaining_rows
    )


def test_unknown_variable_fails_refresh_and_is_noop_for_delete(spark, given_dir):
    with pytest.raises(ValueError, match="eucalc_nothing"):
        jobs.refresh_pathway_variable(spark, given_dir, var_name="eucalc_nothing")
    with pytest.raises(ValueError, match="nothing"):
        jobs.refresh_variables(spark, given_dir, ["residents", "nothing"])
    assert jobs.delete_slice(spark, given_dir, "eucalc_nothing").count() == len(
        load_reference(given_dir).facts
    )


def test_purge_is_idempotent(spark, awkward_dir, tmp_path):
    purged_df = jobs.purge_collected_variables(spark, awkward_dir, tmp_path)
    assert_same_rows(
        jobs.purge_collected_variables(spark, [tmp_path / "v1", awkward_dir]),
        collect_records(purged_df),
    )
    assert "eucalcXfuel" in read_report(tmp_path / "v1/reports/removed_variables.json")


def test_incremental_totals_match_full_recompute(spark, awkward_dir, tmp_path):
    merged_df = jobs.merge_revisions(spark, awkward_dir, tmp_path, "merged")
    reasons = pq.read_table(tmp_path / "merged/quarantine/revisions")[
        "reason"
    ].to_pylist()
    assert {
        "unknown_region",
        "unknown_variable",
        "unknown_change_kind",
        "no_issue_time",
    } <= set(reasons)
    revised_dirs = [tmp_path / "merged", awkward_dir]
    assert_same_rows(
        jobs.merge_revisions(spark, revised_dirs), collect_records(merged_df)
    )

    jobs.incremental_rollup(spark, awkward_dir, tmp_path / "updated")
    jobs.incremental_rollup(spark, revised_dirs, tmp_path / "afresh")
    incremental_df = get_totals_table(
        AtomicPath(spark, tmp_path / "updated/regional_totals")
    ).read()
    recomputed_table = pq.read_table(tmp_path / "afresh/regional_totals/totals/batch=0")
    assert_same_rows(
        incremental_df.dropna(subset="value_count"), recomputed_table.to_pylist()
    )


def test_rebuild_recomputes_only_variables_affected_by_revision(spark, tmp_path):
    example = ExampleBuilder()
    issued_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    example.staged("residents", dict.fromkeys(MUNICIPALITIES, 10) | {"AA111_3": 20})
    example.staged("forest", {"AA111_1": 1, "AA111_2": 3})
    example.staged("output", {"AA111": 120}, example.proxy("residents"))
    example.staged("timber", {"AA111": 8}, example.proxy("forest"))
    example.variable("timber_per_output", formula="timber / output")
    example.tables[schemas.REVISIONS] = [
        (
            1,
            "AA111_2",
            "residents",
            "withdraw",
            5,
            None,
            2020,
            None,
            issued_at,
            issued_at,
        )
    ]
    values = example.by_variable(
        jobs.rebuild_after_revisions(spark, example.write(tmp_path / "in"), tmp_path)
    )

    assert [values["output"].get(code) for code in MUNICIPALITIES[:3]] == pytest.approx(
        [40, None, 80]
    )
    assert [
        values["timber_per_output"].get(code) for code in MUNICIPALITIES[:3]
    ] == pytest.approx([0.05, None, None])
    recomputed_vars = {
        row["var_name"] for row in read_report(tmp_path / "v2/reports/redone.json")
    }
    assert recomputed_vars == {"residents", "output", "timber_per_output"}
    changes_df = spark.read.parquet(str(tmp_path / "v2/fact_changes.parquet"))
    assert (
        example.by_variable(changes_df).keys()
        == recomputed_vars
        == values.keys() - {"forest", "timber"}
    )
