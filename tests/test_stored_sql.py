"""Test indicators derived from SQL statements stored in the catalog."""

from __future__ import annotations

from contextlib import suppress

import duckdb
import pytest

from regiscale import jobs
from regiscale.plans import indicators
from regiscale.sources.schemas import FACTS, SCHEMAS
from tests.brute_force import load_reference
from tests.example import MUNICIPALITIES, ExampleBuilder
from tests.support import assert_same_rows, read_report, run_sql

_FINITE_FACTS_CTE = (
    "WITH processed_data AS "
    "(SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM main.processed_data) "
)


def test_stored_sql_results_match_duckdb(spark, given_dir):
    expected = []
    for variable_id, variable in load_reference(given_dir).variables.items():
        if variable["family"] == "derived" and variable["calculation_sql_cmd"]:
            with suppress(duckdb.CatalogException):
                rows = run_sql(
                    given_dir,
                    f"{_FINITE_FACTS_CTE} FROM ({variable['calculation_sql_cmd']})",
                ).to_pylist()
                constants = {
                    "var_detail_id": variable_id,
                    "proxy_detail_id": None,
                    "climate_experiment": None,
                }
                expected += [row | constants for row in rows]
    assert expected
    assert_same_rows(jobs.derive_with_stored_sql(spark, given_dir), expected)


def test_invalid_statements_are_reported_without_side_effects(spark, tmp_path):
    template = "SELECT region_id, confidence_level_id, year, pathway, {} FROM processed_data WHERE var_detail_id = 0"
    valid_sql = template.format("2 * value AS value")
    exfiltration_path = tmp_path / "stolen"
    # Synthetic faulty and malicious statements.
    invalid_statements = {
        "absent": None,
        "command": "DROP VIEW processed_data",
        "two_statements": f"{valid_sql}; {valid_sql}",
        "hidden_write": f"WITH x AS ({valid_sql}) INSERT OVERWRITE DIRECTORY '{exfiltration_path}' USING parquet SELECT * FROM x",
        "unknown_table": "SELECT * FROM nowhere",
        "lacks_a_column": template.format("value AS amount"),
        "divides_by_zero": template.format("1 / value AS value"),
        "throws_without_a_state": template.replace(
            "pathway", "format_string('%d', value) AS pathway"
        ).format("value"),
        "quotes_a_cluster_fault": template.format(
            "if(value = 40, raise_error('ExecutorLostFailure'), value) AS value"
        ),
        "fails_midway": template.format(
            "if(value = 40, raise_error('made up'), value) AS value"
        ),
    }
    example = ExampleBuilder()
    for name, statement in {"doubled": f"{valid_sql};", **invalid_statements}.items():
        example.variable(name, formula="2 * pop", statement=statement)
    example.variable("not_derived", statement=valid_sql)

    derived_df = jobs.derive_with_stored_sql(
        spark, example.write(tmp_path / "in"), tmp_path
    )
    assert example.by_variable(derived_df) == {
        "doubled": dict(zip(MUNICIPALITIES, [20, 60, 80, 0, 0], strict=True))
    }
    assert [
        row["var_name"]
        for row in read_report(tmp_path / "v1/reports/failed_statements.json")
    ] == list(invalid_statements)
    assert not exfiltration_path.exists()
    assert not spark.catalog.tableExists("processed_data")


def test_storage_error_fails_the_job(spark, tmp_path, monkeypatch):
    example = ExampleBuilder()
    corrupt_path = tmp_path / "damaged.parquet"
    example.variable("doubled", formula="2 * pop", statement="SELECT 1")
    corrupt_path.write_text("deliberately not Parquet")
    monkeypatch.setattr(
        indicators,
        "statement_rows",
        lambda s, _: s.read.schema(SCHEMAS[FACTS]).parquet(str(corrupt_path)),
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.derive_with_stored_sql(spark, example.write(tmp_path / "in"), tmp_path)
