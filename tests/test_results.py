"""Test every job with an exact result against DuckDB SQL or the brute-force reference implementation."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regiscale import jobs
from regiscale.expected import load_expected_sql
from regiscale.sources.schemas import SCHEMAS, STAGED_COLLECTED
from tests.brute_force import BruteForceReference, load_reference
from tests.support import assert_same_rows, force_large_table_code_paths, run_sql

EXPECTED_SQL = load_expected_sql()
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module", params=["given", "awkward"])
def dataset(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def input_dir(request, dataset) -> str:
    return request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, dataset, input_dir):
    """Return a result lookup for the selected jobs. They run concurrently, as query planning dominates on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str) -> pa.Table:
        return getattr(jobs, job)(spark, input_dir).toArrow()

    code_path_context = (
        force_large_table_code_paths(spark) if dataset == "awkward" else nullcontext()
    )
    with code_path_context, ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            case["job"]: pool.submit(run_job, case["job"])
            for case in cases
            if case["dataset"] == dataset
        }
    return lambda job: futures[job].result()


def write_corrected_delivery(input_dir: str, output_dir: Path) -> str:
    for table in SCHEMAS.keys() - {STAGED_COLLECTED}:
        source = Path(input_dir) / f"{table}.parquet"
        (shutil.copytree if source.is_dir() else shutil.copyfile)(
            source, output_dir / source.name
        )
    pq.write_table(
        run_sql(input_dir, EXPECTED_SQL["merge_revisions"]),
        output_dir / f"{STAGED_COLLECTED}.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "job", [job for job in jobs.__all__ if hasattr(BruteForceReference, job)]
)
def test_matches_brute_force(result_of, input_dir, job):
    expected = list(getattr(load_reference(input_dir), job)())
    assert expected
    assert_same_rows(result_of(job), expected)
