"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from batchwright import build_session
from tests.awkward_data import make_edge_case_tables
from tests.small_crm import build_small_crm_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "batchwright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The tests run thousands of tiny jobs, so the JVM's C1 JIT compiler is sufficient.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture
def crm() -> dict[str, list[tuple]]:
    """Return the small CRM tables, which a test can modify before passing to `folder_of`."""
    return build_small_crm_tables()


@pytest.fixture
def folder_of(tmp_path_factory):
    return lambda tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "launch output")
