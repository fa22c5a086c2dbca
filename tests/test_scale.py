"""Test query plans and partition balance on skewed data, where one region or value has a third of the rows."""

from __future__ import annotations

import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale import jobs
from regiscale.model import SAME_VALUE_PROXY
from regiscale.operators import allocation, ordering, skew
from regiscale.operators.hierarchy import PARENT_KEY, Hierarchy, explode_ancestors
from regiscale.plans.inputs import Inputs
from regiscale.sources import small
from regiscale.sources.schemas import AREA, REGIONS, STAGED_COLLECTED
from regiscale.sources.scratch import CHECKPOINT_SETTING, get_checkpoint_dir
from tests.brute_force import group_rows
from tests.example import REGION_IDS, ExampleBuilder
from tests.support import get_query_plan

NUM_MUNICIPALITIES = 3000


@pytest.fixture
def lopsided(spark) -> Hierarchy:
    """Return a skewed hierarchy of 20 countries, with a third of all municipalities in one NUTS3 region."""
    district_expr = "if(id % 3 = 0, '10000', string(10000 + id % 20 * 1000 + id % 7))"
    regions_df = spark.range(NUM_MUNICIPALITIES, numPartitions=8)
    return Hierarchy(
        regions_df.selectExpr(
            "id", f"{district_expr} || '_' || id AS region_code", "'LAU' AS resolution"
        )
    )


@pytest.fixture
def values(lopsided) -> DataFrame:
    """Return two variables per municipality: one tied in a third of the municipalities, and one with no ties."""
    value_expr = "if(var_detail_id = 1, if(region_id % 3 = 1, 50, region_id % 101), hash(region_id))"
    df = lopsided.regions.selectExpr("*", "explode(array(1L, 2L)) AS var_detail_id")
    return df.selectExpr("*", f"double({value_expr}) AS value")


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_regions_are_broadcast_only_below_threshold(spark, lopsided, capsys):
    facts_df = spark.range(10**6).withColumnRenamed("id", "region_id")
    assert "BroadcastHashJoin" in get_query_plan(lopsided.locate(facts_df), capsys)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        assert "Broadcast" not in get_query_plan(lopsided.locate(facts_df), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_region_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, lopsided
):
    facts_df = spark.range(9000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, 0, id % {NUM_MUNICIPALITIES}) AS region_id"
    )
    joined_df = lopsided.locate(facts_df)
    assert joined_df.count() == 9000
    hot_key_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("region_id = 0")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in hot_key_counts_df.collect()) <= 3000 / 2


@pytest.mark.parametrize("parent_level", ["NUTS0", "NUTS3"])
def test_fan_out_balances_partitions_and_colocates_countries(
    spark, as_if_large, lopsided, parent_level
):
    children_df = explode_ancestors(lopsided.regions, [parent_level])
    joined_df = lopsided.fan_out(
        children_df.select(*PARENT_KEY).distinct(), children_df, PARENT_KEY, ["LAU"]
    )
    num_tasks = lopsided.census.layout(["LAU"]).tasks
    assert joined_df.count() == NUM_MUNICIPALITIES
    assert get_max_partition_share(joined_df) <= 2 / num_tasks
    assert (
        joined_df.select(F.spark_partition_id(), F.substring("region_code", 1, 2))
        .distinct()
        .count()
        < 20 + num_tasks
    )


def test_allocation_spreads_duplicate_sources_across_partitions(
    spark, as_if_large, tmp_path
):
    example = ExampleBuilder()
    example.staged("output", {"AA111": 80}, example.proxy("pop"))
    example.tables[STAGED_COLLECTED] *= 600
    allocated_df = jobs.disaggregate_collected(spark, example.write(tmp_path))
    assert sorted(allocated_df.groupBy("value").count().collect()) == [
        (10, 600),
        (30, 600),
        (40, 600),
    ]
    assert get_max_partition_share(allocated_df) < 0.25


@pytest.mark.parametrize("sources", [20, 160])
def test_rows_per_task_stay_bounded_as_sources_grow(
    spark, tmp_path, monkeypatch, sources
):
    monkeypatch.setattr(allocation, "ROWS_PER_TASK", 10_000)
    monkeypatch.setattr(allocation, "SOURCES_PER_BLOCK", 100)
    example = ExampleBuilder()
    example.tables[REGIONS] += [
        (len(REGION_IDS) + i, f"AA112_x{i}", "LAU") for i in range(3995)
    ]
    example.staged("subsidy", {"AA": 1}, example.proxy(SAME_VALUE_PROXY))
    example.tables[STAGED_COLLECTED] *= sources
    allocated_df = jobs.disaggregate_collected(spark, example.write(tmp_path))
    partition_sizes = [
        size
        for _, size in allocated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == sources * 4004
        and max(partition_sizes) <= 2 * allocation.ROWS_PER_TASK
    )


def test_all_hot_keys_are_salted_above_expression_limit(spark, as_if_large):
    num_keys = skew.MAX_KEYS_IN_EXPRESSION + 200
    df = spark.range(num_keys * 80, numPartitions=8).selectExpr(
        f"id % {num_keys} AS key"
    )
    salt = skew.build_salt_from_sample(df, ["key"])
    assert (
        salt.deal(df).groupBy("key", salt.name).count().agg(F.max("count")).first()[0]
        == skew.ROWS_PER_BLOCK
    )
    assert (
        skew.join_on(df, spark.range(num_keys).toDF("key"), ["key"], salt=salt).count()
        == num_keys * 80
    )


def test_published_year_filter_is_pushed_down_with_salting(
    spark, given_dir, as_if_large, capsys
):
    inputs = Inputs(spark, given_dir)
    plan = get_query_plan(
        inputs.sources(inputs.catalog.of_family("pathway")), capsys, "formatted"
    )
    assert "hot_key_block" in plan
    assert any(
        "In(year," in line
        for line in plan.splitlines()
        if line.startswith("PushedFilters")
    )


def test_writing_allocated_rows_needs_no_extra_shuffle_or_sort(
    spark, given_dir, as_if_large, capsys
):
    inputs = Inputs(spark, given_dir)
    output_df = (
        inputs.allocation(inputs.catalog.variables).spread().sortWithinPartitions(*AREA)
    )
    post_join_plan, _, _ = get_query_plan(output_df, capsys).partition("SortMergeJoin")
    assert "Exchange" not in post_join_plan and "Sort" not in post_join_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, given_dir, capsys):
    plan = get_query_plan(
        jobs.annual_pathway_budgets(spark, given_dir), capsys, "formatted"
    )
    assert "EqualTo(var_detail_id," in plan and "GreaterThanOrEqual(year,2020)" in plan
    assert "proxy_detail_id" not in plan


def test_ranks_are_exact_when_ties_span_range_partitions(spark, as_if_large, values):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        ranked_pdf = ordering.rank_regions(values).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    overall, by_country = (
        ranked_pdf.groupby(["var_detail_id", *area_cols]).value
        for area_cols in ([], ["country"])
    )
    assert len(ranked_pdf) == 2 * NUM_MUNICIPALITIES
    assert (
        ranked_pdf.overall_rank == overall.rank(method="min", ascending=False)
    ).all()
    assert (
        ranked_pdf.country_rank == by_country.rank(method="min", ascending=False)
    ).all()
    assert list(ranked_pdf.overall_percentile) == pytest.approx(
        list(overall.rank(method="max", pct=True))
    )


def test_medians_are_exact_with_low_sketch_accuracy(lopsided, values, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SKETCH_ACCURACY", 10)
    medians = ordering.compute_country_medians(
        values, F.col("value"), lopsided, bytes_per_country=200
    ).collect()
    groups = group_rows(
        values.collect(), lambda row: (row.region_code[:2], row.var_detail_id)
    )
    expected = [
        (*key, statistics.median(row.value for row in rows))
        for key, rows in groups.items()
    ]
    assert sorted(medians) == sorted(expected)


def test_oversized_catalog_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", 5)
    assert len(small.collect_small(spark.range(5), "a catalog")) == 5
    with pytest.raises(ValueError, match="too many"):
        small.collect_small(spark.range(6), "a catalog")


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session).path == "hdfs:///shared"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
