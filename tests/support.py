"""Test helpers for writing small input tables, forcing large-table code paths and comparing results."""

from __future__ import annotations

import gzip
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from regiscale.operators import allocation, census, operands, skew
from regiscale.session import temporary_default_settings
from regiscale.sources.schemas import FACTS, SCHEMAS
from regiscale.sources.tables import ParquetTables


@contextmanager
def force_large_table_code_paths(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and lower thresholds so small tables use key salting and multiple ranges and passes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_default_settings(
        spark, settings
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_BLOCK", 20)
        patch.setattr(allocation, "SOURCES_PER_BLOCK", 20)
        patch.setattr(census, "MIN_REGIONS_PER_TASK", 20)
        patch.setattr(census, "MIN_REGIONS_TO_SALT", 5)
        patch.setattr(operands, "EQUATIONS_PER_PASS", 6)
        yield


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write tuples in the table's column order to a Parquet file. Omitted trailing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``directory`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        write_table(
            directory / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, []),
        )
    return str(directory)


def run_sql(input_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_facts(spark: SparkSession, version_dir: Path) -> DataFrame:
    """Read a version's fact table, including inherited rows."""
    return ParquetTables(spark, version_dir).read(FACTS)


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``directory``, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_report(path: Path):
    """Read a report from a single JSON file or a directory of JSON Lines part files."""
    if not path.is_dir():
        return json.loads(path.read_text())
    return [
        json.loads(line)
        for part in path.rglob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]


def read_gzipped_jsonl(directory: Path) -> list:
    """Read all records from the gzipped JSON Lines part files under ``directory``."""
    parts = (gzip.decompress(part.read_bytes()) for part in directory.rglob("part-*"))
    return [json.loads(line) for part in parts for line in part.splitlines()]


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets on the columns of ``actual``, comparing floats to nine digits."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns, rows = (
        (list(actual[0]), actual)
        if isinstance(actual, list)
        else (actual.column_names, actual.to_pylist())
    )
    found = _group_by_exact_values(rows, columns)
    wanted = _group_by_exact_values(expected, columns)
    mismatched_keys = [
        key
        for key in found.keys() | wanted.keys()
        if not _all_close(found[key], wanted[key])
    ]
    details = "".join(
        f"\n{key}: found {found[key]}, wanted {wanted[key]}"
        for key in sorted(mismatched_keys)[:5]
    )
    assert (
        not mismatched_keys
    ), f"{len(mismatched_keys)} of {len(wanted)} groups differ in {columns}:{details}"


def _group_by_exact_values(
    rows: Iterable[dict], columns: Sequence[str]
) -> dict[str, list[list[float]]]:
    groups = defaultdict(list)
    for row in rows:
        values = _flatten([row[column] for column in columns])
        key = ", ".join(
            "~" if isinstance(value, float) else f"{type(value).__name__} {value}"
            for value in values
        )
        groups[key].append([value for value in values if isinstance(value, float)])
    return groups


def _flatten(value) -> list:
    if isinstance(value, (list, dict)):
        return [
            leaf
            for item in (value.values() if isinstance(value, dict) else value)
            for leaf in _flatten(item)
        ]
    return [value]


def _all_close(found: list[list[float]], wanted: list[list[float]]) -> bool:
    return len(found) == len(wanted) and all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9)
        for left, right in zip(sorted(found), sorted(wanted), strict=True)
        for a, b in zip(left, right, strict=True)
    )
