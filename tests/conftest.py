"""Shared fixtures: a session-scoped SparkSession and test input and output directories."""

import os
from pathlib import Path

import pytest

from holdfast.queries.inputs import load_book
from holdfast.session import start_session
from holdfast.sources.warehouse import Warehouse
from tests.books import make_at_risk_couple, make_edge_case_book
from tests.support import write_tables

_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn1g",
}


@pytest.fixture(scope="session")
def spark():
    """Start a local SparkSession that retries failed tasks, as a cluster would."""
    session = start_session("local[*,2]", _TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), **make_edge_case_book())


@pytest.fixture(scope="session")
def couple_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("couple"), **make_at_risk_couple())


@pytest.fixture
def book_of(spark, tmp_path):
    """Return a factory that builds a book from rows per table, leaving other tables empty."""
    return lambda **tables: load_book(
        spark, write_tables(tmp_path / "tables", **tables)
    )
