"""Shared fixtures for the Spark session and the input table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session
from forecourt.sources.tables import INPUT_TABLES
from tests import odd_tables
from tests.support import write_table

# The tests run thousands of tiny jobs, so favour fast JIT compilation over full optimisation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster does.

    The time zone is deliberately not UTC, to expose code that depends on the session time zone.
    """
    session = build_session(
        "forecourt-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def sample() -> Path:
    """Sample tables with about 800 stations."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> Path:
    """Sample tables with about 8,000 stations, enough to evaluate estimates and models."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    """Edge-case tables from `odd_tables`, each split across three files."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build().items():
        for part in range(3):
            write_table(data_dir, name, rows[part::3])
    return data_dir


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(data_dir, name, [])
    return data_dir


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request) -> Path:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
