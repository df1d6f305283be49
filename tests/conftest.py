"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from wattledger.runtime import build_session

TABLE_SETS = ("sample", "awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--all-tables", action="store_true", help=f"check queries on {TABLE_SETS}"
    )


def pytest_generate_tests(metafunc):
    """Parametrize `data_dir` with the module's `TABLE_SETS` (default: edge-case and empty)."""
    if "data_dir" in metafunc.fixturenames:
        default_sets = getattr(metafunc.module, "TABLE_SETS", ["awkward", "empty"])
        selected_sets = (
            TABLE_SETS if metafunc.config.getoption("all_tables") else default_sets
        )
        metafunc.parametrize("data_dir", selected_sets, indirect=True, scope="module")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Executors may lack a UTF-8 locale, so results must not depend on one.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC",
            # Formatting query plans adds significant overhead to jobs this small.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
