"""Test jobs that limit their task sizes in an isolated child session."""

from __future__ import annotations

from regiscale import jobs, session
from regiscale.sources.schemas import FACTS
from tests.example import ExampleBuilder

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_limit_task_sizes_never_increases_sizes(spark):
    child_session = session.create_child_session(spark)
    child_session.conf.set(SPLIT_SIZE, "1m")
    session.limit_task_sizes(child_session, rows=10)
    assert session.get_size_setting_bytes(child_session, SPLIT_SIZE) == 2**20
    assert (
        session.get_size_setting_bytes(child_session, SHUFFLE_SIZE)
        == session.COMPRESSED_BYTES_PER_TASK
    )
    assert child_session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )


def test_stored_sql_limits_rows_per_shuffle_partition(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_SHUFFLE_PARTITION", 100)
    example = ExampleBuilder()
    original_conf = spark.conf.getAll
    example.tables[FACTS] = [
        (region_id, example.ids["pop"], 5, None, 2020, 1.0) for region_id in range(2000)
    ]
    statement = """SELECT region_id, 5 AS confidence_level_id, 2020 AS year, '' AS pathway,
        spark_partition_id() AS value FROM (SELECT DISTINCT region_id FROM processed_data)"""
    example.variable("task", formula="pop", statement=statement)
    derived_df = jobs.derive_with_stored_sql(spark, example.write(tmp_path))
    partition_sizes = [
        size for _, size in derived_df.groupBy("value").count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000
        and max(partition_sizes) <= 2 * session.ROWS_PER_SHUFFLE_PARTITION
    )
    assert spark.conf.getAll == original_conf
