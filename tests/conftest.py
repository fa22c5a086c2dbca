"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from regiscale.session import build_session
from tests import awkward
from tests.support import force_large_table_code_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("regiscale tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with force_large_table_code_paths(spark):
        yield


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Return the directory of the provided dataset at the scale factor set by ``TEST_SCALE``."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **awkward.tables(int(os.environ.get("TEST_SEED", "1"))),
    )


@pytest.fixture(params=["given", "awkward"])
def input_dir(request) -> str:
    """Parametrize over the provided dataset and the edge-case dataset, forcing large-table code paths for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
