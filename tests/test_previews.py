"""Test which data a preview builds to find the values that would change."""

from __future__ import annotations

import pytest

from regiscale import jobs
from regiscale.plans.stages import COLLECTED_LOAD
from regiscale.sources.versions import Version
from tests.example import ExampleBuilder


@pytest.mark.parametrize("is_large", [False, True])
def test_baseline_and_preview_share_loaded_rows_and_unchanged_operands(
    spark, tmp_path, monkeypatch, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    example = ExampleBuilder()
    example.staged("residents", {"AA111_1": 1, "AA111_2": 3})
    example.staged("forest", {"AA111_1": 3, "AA111_2": 1})
    example.staged("timber", {"AA111": 8}, example.proxy("forest"))
    example.staged("output", {"AA11": 100}, example.proxy("residents"))
    original_append_facts = Version.append_facts
    writes = []

    def spy_append_facts(version, part, rows):
        original_append_facts(version, part, rows)
        writes.extend(
            (part, row[0])
            for row in version.facts(part).select("var_detail_id").distinct().collect()
        )

    monkeypatch.setattr(Version, "append_facts", spy_append_facts)
    changes_df = jobs.preview_proxy_change(
        spark, example.write(tmp_path), "residents", "timber"
    )
    actual = {
        (row.region_code, row.var_name, round(row.old_value), round(row.new_value))
        for row in changes_df.collect()
    }
    assert actual == {("AA111_1", "output", 25, 75), ("AA111_2", "output", 75, 25)}
    assert writes.count((COLLECTED_LOAD.part, example.ids["output"])) == 1
    assert {var_id for part, var_id in writes if writes.count((part, var_id)) > 1} == {
        example.ids["output"]
    }
