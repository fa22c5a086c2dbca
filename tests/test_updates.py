"""Test incremental updates to a completed release: by country, by variable, by slice and from revisions."""

from __future__ import annotations

import re
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest

from regiscale import jobs
from regiscale.operators.totals import get_totals_table
from regiscale.sources import schemas
from regiscale.sources.files import AtomicPath
from regiscale.sources.tables import ParquetTables
from tests.brute_force import LEVELS, BruteForceReference, load_reference
from tests.example import MUNICIPALITIES, ExampleBuilder
from tests.support import (
    assert_same_rows,
    read_facts,
    get_file_mtimes,
    read_report,
    collect_records,
    write_table,
)

SPECIAL_CHAR_COUNTRY = "Ö/"
REFRESHED_VARIABLES = ["workplaces", "road_haulage", "economic_output", "cproj_heat"]


@pytest.fixture(scope="module")
def release(spark, awkward_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("releases")
    jobs.build_all_levels(spark, awkward_dir, output_dir)
    return output_dir / "v1"


def get_country_code(reference: BruteForceReference, row: dict) -> str | None:
    return (
        reference.code(row["region_id"])[:2]
        if row["region_id"] in reference.regions
        else None
    )


def read_fact_changes(spark, version_dir: Path) -> list[dict]:
    return collect_records(
        spark.read.parquet(str(version_dir / "fact_changes.parquet"))
    )


def make_revision(
    revision_id: int, region_code: str, var_name: str, value: float | None, day: int
) -> tuple:
    issued_at = datetime(2024, 1, day, tzinfo=timezone.utc)
    return (
        revision_id,
        region_code,
        var_name,
        "withdraw" if value is None else "set",
        5,
        None,
        2020,
        value,
        issued_at,
        issued_at,
    )


def test_rebuilt_countries_match_full_build_and_others_are_unchanged(
    spark, awkward_dir, release, tmp_path
):
    reference = load_reference(awkward_dir)
    countries = [SPECIAL_CHAR_COUNTRY, "07"]
    full_build_rows = [
        row
        for row in collect_records(read_facts(spark, release))
        if get_country_code(reference, row) in countries
    ]
    jobs.rebuild_countries(spark, awkward_dir, ["07", "07"], tmp_path, "first")
    rebuilt_df = jobs.rebuild_countries(
        spark,
        [tmp_path / "first", awkward_dir],
        [SPECIAL_CHAR_COUNTRY],
        tmp_path,
        "second",
    )
    assert_same_rows(
        rebuilt_df,
        full_build_rows
        + [
            row
            for row in reference.facts
            if get_country_code(reference, row) not in countries
        ],
    )
    assert {
        get_country_code(reference, row)
        for row in read_fact_changes(spark, tmp_path / "second")
    } == {SPECIAL_CHAR_COUNTRY, None}
    assert list(
        tmp_path.glob(
            "first/processed_data.parquet/part=kept/country=AA/resolution=LAU"
        )
    )
    assert {
        row["country"]
        for row in read_report(tmp_path / "first/reports/bad_proxy_LAU.json")
    } == {"07"}


def test_scoped_disaggregation_matches_slice_of_full_run(spark, awkward_dir, tmp_path):
    reference = load_reference(awkward_dir)
    var_name = "economic_output"

    def is_in_scope(row: dict) -> bool:
        return (
            reference.name(row),
            get_country_code(reference, row),
            reference.level(row),
        ) == (var_name, "AA", "LAU")

    new_rows = list(filter(is_in_scope, reference.disaggregate_to_lau()))
    assert new_rows
    assert_same_rows(
        jobs.disaggregate_to_lau(
            spark, awkward_dir, tmp_path, variables=[var_name], countries=["AA"]
        ),
        new_rows,
    )
    assert_same_rows(
        read_facts(spark, tmp_path / "v1"),
        new_rows + [row for row in reference.facts if not is_in_scope(row)],
    )


def test_release_updates_write_only_affected_data(
    spark, awkward_dir, release, tmp_path
):
    reference = load_reference(awkward_dir)
    var_name = "eucalc_heat_use_wood"
    original_mtimes = get_file_mtimes(release)
    write_table(
        tmp_path / "plain/processed_data.parquet",
        schemas.FACTS,
        read_facts(spark, release).collect(),
    )
    results = []
    for base_dir in (release, tmp_path / "plain"):
        jobs.refresh_pathway_variable(
            spark, [base_dir, awkward_dir], tmp_path, f"refreshed {base_dir.name}"
        )
        refreshed_dirs = [tmp_path / f"refreshed {base_dir.name}", awkward_dir]
        results.append(
            jobs.delete_slice(
                spark,
                refreshed_dirs,
                var_name,
                "LAU",
                2030,
                None,
                tmp_path,
                f"deleted {base_dir.name}",
            )
        )
    assert_same_rows(results[0], collect_records(results[1]))
    assert {
        reference.name(row)
        for row in read_fact_changes(spark, tmp_path / "refreshed v1")
    } == {var_name}
    assert {
        reference.level(row)
        for row in read_fact_changes(spark, tmp_path / "deleted v1")
    } <= {"LAU", None}
    assert get_file_mtimes(release) == original_mtimes

    consolidated_df = jobs.consolidate_version(
        spark, [tmp_path / "deleted v1", awkward_dir], tmp_path, "whole"
    )
    assert all(
        "/whole/processed_data.parquet/" in path
        for path in consolidated_df.inputFiles()
    )
    assert_same_rows(consolidated_df, collect_records(results[1]))


def test_traced_estimates_match_all_published_municipal_estimates(
    spark, awkward_dir, release
):
    reference = load_reference(awkward_dir)
    facts_df = spark.read.parquet(str(release / "processed_data.parquet"))
    allocated_rows = collect_records(
        facts_df.filter("part LIKE 'wave%' AND resolution = 'LAU'")
    )
    published_rows = [
        r
        | {"region_code": reference.code(r["region_id"]), "var_name": reference.name(r)}
        for r in allocated_rows
    ]
    traced_df = jobs.trace_estimates(spark, [release, awkward_dir])
    assert_same_rows(
        traced_df.select("region_code", "var_name", *schemas.SCENARIO_KEY, "value"),
        published_rows,
    )


def test_preview_rejects_invalid_equation_and_is_empty_when_unchanged(
    spark, awkward_dir
):
    for equation, expected_error in (
        ("log(residents)", "bad equation"),
        ("night_lights", "unknown operand"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            jobs.preview_proxy_change(spark, awkward_dir, "residents", equation)
    assert jobs.preview_proxy_change(
        spark, awkward_dir, "residents", "residents"
    ).isEmpty()


def test_successive_deliveries_update_totals_without_full_recompute(
    spark, tmp_path, monkeypatch
):
    example = ExampleBuilder()
    example.staged(
        "residents", dict(zip(MUNICIPALITIES, [10, 30, 40, 15, 5], strict=True))
    )
    increase = make_revision(1, "AA111_1", "residents", 20, 5)
    withdrawal = make_revision(2, "AA111_2", "residents", None, 5)
    example.tables[schemas.REVISIONS] = [increase, withdrawal]
    input_dir = example.write(tmp_path / "in")
    original_read = ParquetTables.read

    def run_incremental_rollup(input_dirs, version: str) -> dict:
        changes_df = jobs.incremental_rollup(spark, input_dirs, tmp_path, version)
        return {
            row.region_code: (row.old_value, row.new_value)
            for row in changes_df.collect()
        }

    def read_non_staged_table(tables: ParquetTables, table: str):
        assert table != schemas.STAGED_COLLECTED
        return original_read(tables, table)

    expected_v1 = {"AA111": (80, 60), **dict.fromkeys(["AA", "AA1", "AA11"], (100, 80))}
    assert run_incremental_rollup(input_dir, "v1") == expected_v1
    monkeypatch.setattr(ParquetTables, "read", read_non_staged_table)
    # A redelivered duplicate, a late-arriving value that predates its withdrawal, and one new revision.
    later_revisions = [
        make_revision(1, "AA111_1", "residents", 20, 5),
        make_revision(3, "AA111_2", "residents", 99, 1),
    ]
    later_revisions.append(make_revision(4, "AA112_2", "residents", 6, 6))
    write_table(
        tmp_path / f"later/{schemas.REVISIONS}.parquet",
        schemas.REVISIONS,
        later_revisions,
    )
    expected_v2 = {"AA112": (20, 21), **dict.fromkeys(["AA", "AA1", "AA11"], (80, 81))}
    assert run_incremental_rollup([tmp_path / "later", input_dir], "v2") == expected_v2
    assert run_incremental_rollup(input_dir, "v1") == expected_v1
    totals_df = (
        get_totals_table(AtomicPath(spark, tmp_path / "regional_totals"))
        .read()
        .select("parent_code", "value")
    )
    assert dict(totals_df.collect()) == {
        "AA": 81,
        "AA1": 81,
        "AA11": 81,
        "AA111": 60,
        "AA112": 21,
    }
