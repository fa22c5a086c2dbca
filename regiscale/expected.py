"""Independent DuckDB SQL reference queries for the expected job results.

The queries live in the ``sql`` directories next to the jobs, one per job that plain SQL can express. They expect each
input table to be registered as a view of the same name, and are meant for tests and spot checks on small extracts.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_PACKAGES = ("regiscale.plans", "regiscale.streaming")
_SHARED_DEFINITIONS_NAME = "shared_definitions"


def load_expected_sql() -> dict[str, str]:
    """Return the complete reference query for each job that has one, keyed by job name."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for path in (files(package) / "sql").iterdir()
        if path.name.endswith(".sql")
    }
    shared_sql = sql_by_name.pop(_SHARED_DEFINITIONS_NAME)
    return {
        job_name: f"{shared_sql}SELECT * FROM (\n{query})"
        for job_name, query in sorted(sql_by_name.items())
    }
