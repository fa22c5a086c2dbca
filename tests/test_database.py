"""Tests for reading from and appending to an SQL database. The database is embedded, so no server is needed."""

from __future__ import annotations

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from regiscale import jobs
from regiscale.sources import database, schemas
from regiscale.sources.database import (
    Database,
    DatabaseTables,
    Statement,
    embedded_database,
)
from regiscale.sources.tables import ParquetTables
from tests.example import ExampleBuilder


@pytest.fixture
def connection(spark):
    with embedded_database(spark) as settings:
        yield replace(settings, tables={schemas.FACTS: "published_facts"})


def populate_database(
    spark, connection: Database, input_dir: str, table_names
) -> DatabaseTables:
    tables = DatabaseTables(spark, connection)
    for table in table_names:
        tables.create(table)
        tables.append(ParquetTables(spark, input_dir).read(table), table)
    return tables


def test_changed_source_data_requires_new_version(spark, connection, tmp_path):
    example = ExampleBuilder()
    tables = populate_database(
        spark, connection, example.write(tmp_path / "in"), [schemas.FACTS]
    )
    for _ in range(2):
        jobs.compact_fact_table(spark, connection, tmp_path)
    tables.execute(
        Statement('UPDATE published_facts SET "value" = 11 WHERE "value" = 10')
    )
    with pytest.raises(ValueError, match="choose a new version"):
        jobs.compact_fact_table(spark, connection, tmp_path)


def test_failed_replacement_is_rolled_back(spark, connection, tmp_path):
    tables = populate_database(
        spark, connection, ExampleBuilder().write(tmp_path), [schemas.FACTS]
    )
    tables.execute(
        Statement('ALTER TABLE published_facts ADD CHECK ("region_id" < 100)')
    )
    with pytest.raises(Py4JJavaError):
        tables.append(
            spark.range(101).toDF("region_id"),
            schemas.FACTS,
            after=[tables.deletion(0)],
        )
    assert tables.read(schemas.FACTS).count() == 15


@pytest.mark.parametrize(
    ("doubled_attempts", "stored_rows"), [(1, 3), (database.MAX_APPEND_ATTEMPTS, 0)]
)
def test_task_retry_does_not_duplicate_rows(
    spark, connection, monkeypatch, doubled_attempts, stored_rows
):
    tables = DatabaseTables(spark, connection)
    input_df = spark.range(3).selectExpr("id AS region_id")
    tables.create(schemas.FACTS)
    original_writer = tables._writer
    duplicate_dfs = [input_df] * doubled_attempts

    def duplicating_writer(df, table):
        return original_writer(
            df.union(duplicate_dfs.pop()) if df is input_df and duplicate_dfs else df,
            table,
        )

    monkeypatch.setattr(tables, "_writer", duplicating_writer)
    if stored_rows:
        tables.append(input_df, schemas.FACTS)
    else:
        with pytest.raises(OSError, match="unchanged"):
            tables.append(input_df, schemas.FACTS)
    assert tables.read(schemas.FACTS).count() == stored_rows


def test_string_representations_omit_passwords(spark):
    # Fake credentials.
    settings = Database(
        "jdbc:postgresql://example.org/statistics?password=made-up",
        {"password": "made-up"},
    )
    assert "made-up" not in f"{settings!r} {DatabaseTables(spark, settings)}"
