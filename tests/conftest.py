"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from coppice.queries.sql import load_sql
from coppice.session import get_spark
from tests import awkward_tables
from tests.helpers import run_sql


@pytest.fixture(scope="session")
def spark():
    session = get_spark(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return awkward_tables.write_edge_case_tables(
        small_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return awkward_tables.write_empty_tables(
        small_dir, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def listed_rows(awkward_dir):
    """Valid contacts from the edge-case tables with their saved train/test split and fold, as a pandas DataFrame."""
    return run_sql(awkward_dir, load_sql("split_contacts")).to_pandas()


@pytest.fixture(scope="session")
def train_rows(listed_rows):
    return listed_rows[listed_rows["side"] == "train"]
