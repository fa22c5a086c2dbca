"""Test the shuffle and write behaviour of the region profile export."""

from __future__ import annotations

from regiscale import jobs
from regiscale.operators.shaping import nest_by_region
from regiscale.plans.inputs import Inputs
from tests.example import ExampleBuilder
from tests.support import get_query_plan


def test_nest_by_region_shuffles_facts_and_regions_once_each(
    spark, as_if_large, tmp_path, capsys
):
    inputs = Inputs(spark, ExampleBuilder().write(tmp_path))
    plan = get_query_plan(
        nest_by_region(inputs.facts, inputs.hierarchy, inputs.catalog), capsys
    )
    assert plan.count("Exchange hashpartitioning") == 2
