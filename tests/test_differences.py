"""Tests for the partitioning of the diff between staged data and a release."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiscale import jobs
from regiscale.operators import sizing
from regiscale.sources.schemas import STAGED_PATHWAYS
from tests.example import REGION_IDS, ExampleBuilder


@pytest.mark.parametrize("runs", [400, 3200])
def test_partition_size_stays_bounded_as_runs_per_country_grow(
    spark, tmp_path, monkeypatch, runs
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    example = ExampleBuilder()
    heat_var_id = example.variable("eucalc_heat", "NUTS0")
    example.tables[STAGED_PATHWAYS] = [
        (REGION_IDS["AA"], heat_var_id, 5, None, 2030, 1.0, f"run_{n}")
        for n in range(runs)
    ]
    added_df = jobs.release_diff(spark, example.write(tmp_path)).filter(
        "change = 'added'"
    )
    partition_sizes = [
        size for _, size in added_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == runs
        and max(partition_sizes) <= 2 * sizing.ROWS_PER_TASK
    )
