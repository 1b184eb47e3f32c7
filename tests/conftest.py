"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from tests.hostile_tables import write_adversarial_tables
from tests.support import large_table_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("riskloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(Path(small_tables), output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield
