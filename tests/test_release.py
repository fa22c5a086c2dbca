"""Test the on-disk output of a release and its failure recovery."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from regiscale import jobs
from regiscale.model import BEHAVIOURAL, NATIONAL, TARGET_LEVELS
from regiscale.sources import schemas
from regiscale.sources.versions import Version, get_latest_version
from tests.example import REGION_IDS, MUNICIPALITIES, ExampleBuilder
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_report,
    collect_records,
)


@pytest.fixture(scope="module")
def example() -> ExampleBuilder:
    """Build a proxy dependency chain that spans all waves: residents -> output -> haulage -> national fuel."""
    example = ExampleBuilder()
    example.staged(
        "residents", dict(zip(MUNICIPALITIES, [10, 30, 40, 15, 5], strict=True))
    )
    example.staged("output", {"AA111": 160, "AA112": 240}, example.proxy("residents"))
    example.staged("haulage", {"AA11": 40}, example.proxy("output"))
    example.staged(
        "grants", {"AA": 1}, example.proxy("residents + night_lights"), method="MEDIAN"
    )
    heat_id = example.variable("cproj_heat")
    fuel_id = example.variable("eucalc_fuel")
    example.tables[schemas.STAGED_CLIMATE] = [
        (REGION_IDS["AA111"], heat_id, 5, None, year, 9, "RCP4.5")
        for year in (2025, 2026)
    ]
    haulage_proxy_id = example.proxy("haulage")
    example.tables[schemas.STAGED_PATHWAYS] = [
        (REGION_IDS["AA"], fuel_id, 5, haulage_proxy_id, 2030, 80, pathway)
        for pathway in (NATIONAL, BEHAVIOURAL, "another run")
    ]
    example.variable("eucalc_fuel_per_head", formula="eucalc_fuel / residents")
    example.variable("itself", formula="itself + 1")
    return example


@pytest.fixture(scope="module")
def example_dir(example, tmp_path_factory) -> str:
    return example.write(tmp_path_factory.mktemp("delivery"))


@pytest.fixture(scope="module")
def release(spark, example_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("releases")
    jobs.build_all_levels(spark, example_dir, output_dir, "v1")
    return output_dir / "v1"


def facts_of(spark, version_dir: Path):
    return spark.read.parquet(str(version_dir / "processed_data.parquet")).select(
        *schemas.FACT_COLUMNS
    )


def test_later_waves_use_earlier_results_as_proxies(spark, example, release):
    values = example.by_variable(
        facts_of(spark, release).filter(f"pathway = '{NATIONAL}'")
    )
    assert [values["eucalc_fuel"][code] for code in MUNICIPALITIES] == pytest.approx(
        [4, 12, 16, 36, 12]
    )
    assert [
        values["eucalc_fuel_per_head"][code] for code in MUNICIPALITIES
    ] == pytest.approx([0.4] * 3 + [2.4] * 2)


def test_nuts1_variable_is_disaggregated_to_lau(spark, tmp_path):
    example = ExampleBuilder()
    example.staged("state_aid", {"AA1": 16}, example.proxy("area"))
    values = example.by_variable(
        jobs.disaggregate_to_lau(spark, example.write(tmp_path))
    )
    assert values == {
        "state_aid": dict(zip(MUNICIPALITIES, [4, 0, 2, 8, 2], strict=True))
    }


def test_facts_are_partitioned_by_country_and_level(spark, release):
    lau_partition_df = spark.read.parquet(
        *map(str, release.glob("processed_data.parquet/*/country=AA/resolution=LAU"))
    )
    lau_facts_df = facts_of(spark, release).filter(
        f"region_id >= {REGION_IDS[MUNICIPALITIES[0]]}"
    )
    assert_same_rows(lau_facts_df, collect_records(lau_partition_df))


def test_release_passes_acceptance_checks(spark, example_dir, release):
    reconciliation_df = jobs.reconcile_levels(spark, [release, example_dir])
    assert {row.status for row in reconciliation_df.collect()} == {"ok"}
    assert jobs.stale_indicators(spark, [release, example_dir]).isEmpty()
    assert jobs.release_diff(spark, [release, example_dir]).isEmpty()


def test_problems_are_reported_and_quarantined(spark, release):
    quarantined_df = spark.read.parquet(str(release / "quarantine/sources")).select(
        "var_name", "target_level", "reason"
    )
    assert sorted(quarantined_df.collect()) == sorted(
        ("grants", level, "unusable_proxy") for level in TARGET_LEVELS
    )
    reports = {
        path.stem: read_report(path) for path in (release / "reports").glob("[a-z]*")
    }
    assert reports["unsupported_methods"] == [
        {"var_name": "grants", "method": "MEDIAN"}
    ]
    assert reports["formula_problems"] == [{"var_name": "itself", "problem": "cycle"}]
    # A level with a single region has constant operands, so its weights sum to 0.
    assert [len(reports[f"bad_proxy_{level}"]) for level in TARGET_LEVELS] == [
        2,
        2,
        0,
        0,
    ]
    assert {"load_collected", "wave_1", "wave_4", "derived_1"} <= reports[
        "stage_durations"
    ].keys()


def test_restart_skips_completed_stages_without_duplicating_rows(
    spark, example_dir, release, tmp_path, monkeypatch
):
    original_append_facts = Version.append_facts
    append_counts = Counter()

    def fail_once_after_third_wave(version, part, rows):
        append_counts[part] += 1
        original_append_facts(version, part, rows)
        if part == "wave_3" and append_counts[part] == 1:
            raise ConnectionError("made-up loss of the cluster")

    monkeypatch.setattr(Version, "append_facts", fail_once_after_third_wave)
    with pytest.raises(ConnectionError):
        jobs.build_all_levels(spark, example_dir, tmp_path)
    (error_file,) = (tmp_path / "v1/run/errors").glob("*.json")
    assert "made-up loss" in read_report(error_file)["error"]
    assert get_latest_version(spark, tmp_path) is None
    with pytest.raises(ValueError, match="unfinished"):
        jobs.reconcile_levels(spark, [tmp_path / "v1", example_dir])

    assert_same_rows(
        jobs.build_all_levels(spark, example_dir, tmp_path),
        collect_records(facts_of(spark, release)),
    )
    assert [part for part, count in append_counts.items() if count > 1] == ["wave_3"]
    assert get_latest_version(spark, tmp_path).folder.path == str(tmp_path / "v1")


def test_completed_version_is_immutable(spark, example_dir, release):
    mtimes_before = get_file_mtimes(release)
    jobs.build_all_levels(spark, example_dir, release.parent, release.name)
    with pytest.raises(ValueError, match="choose a new version"):
        jobs.build_mini_release(spark, example_dir, release.parent, release.name)
    assert get_file_mtimes(release) == mtimes_before
