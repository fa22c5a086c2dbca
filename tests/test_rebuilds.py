"""Test which rows a rebuild after revisions reuses from its base version and which it rewrites."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest

from regiscale import jobs
from regiscale.expected import load_expected_sql
from regiscale.sources import schemas
from tests.example import REGION_IDS, ExampleBuilder
from tests.support import run_sql

FOREIGN_REGIONS = {
    "BB": (100, "NUTS0"),
    "BB111_1": (101, "LAU"),
    "BB111_2": (102, "LAU"),
}
UNLISTED_REGION_ID = 999


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Build a two-country release with revisions that affect every variable in AA but only forest data in BB."""
    root_dir = tmp_path_factory.mktemp("rebuilds")
    example = ExampleBuilder()
    example.tables[schemas.REGIONS] += [
        (region_id, code, level) for code, (region_id, level) in FOREIGN_REGIONS.items()
    ]
    for name in ("residents", "forest"):
        example.staged(name, {"AA111_1": 1, "AA111_2": 3})
        rows = [
            (region_id, example.ids[name], 5, None, 2020, region_id)
            for region_id in (101, 102, UNLISTED_REGION_ID)
        ]
        example.tables[schemas.STAGED_COLLECTED] += rows
    heat_id = example.variable("eucalc_heat", "NUTS0")
    proxy_id = example.proxy("residents")
    example.tables[schemas.STAGED_PATHWAYS] = [
        (r, heat_id, 4, proxy_id, 2030, 80, "national") for r in (REGION_IDS["AA"], 100)
    ]
    example.variable("eucalc_heat_per_forest", formula="eucalc_heat / forest")
    issued_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    keys = [("AA111_1", "residents"), ("AA111_1", "forest"), ("BB111_1", "forest")]
    example.tables[schemas.REVISIONS] = [
        (n, *k, "set", 5, None, 2020, 7, issued_at, issued_at)
        for n, k in enumerate(keys)
    ]
    input_dir = example.write(root_dir / "in")
    merged_rows = run_sql(input_dir, load_expected_sql()["merge_revisions"]).to_pylist()
    example.tables[schemas.STAGED_COLLECTED] = [row.values() for row in merged_rows]
    example.write(root_dir / "corrected")
    jobs.build_all_levels(spark, input_dir, root_dir)
    return root_dir


def test_rebuild_disaggregates_pathway_values_without_reloading_them(spark, folder):
    rebuilt_df = jobs.rebuild_after_revisions(spark, folder / "in", folder, "unloaded")
    changes_df = spark.read.parquet(str(folder / "unloaded/fact_changes.parquet"))
    is_heat = "pathway IS NOT NULL AND proxy_detail_id IS NOT NULL"
    assert {row.resolution for row in changes_df.filter(is_heat).collect()} == {
        "NUTS1",
        "NUTS2",
        "NUTS3",
        "LAU",
    }
    assert [
        row.value
        for row in rebuilt_df.filter(
            f"{is_heat} AND region_id IN ({REGION_IDS['AA']}, 100)"
        ).collect()
    ] == [80, 80]
