"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from genoloom.session import build_session
from tests import awkward, scrambled
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_tables():
    """Return the path to a dataset of about 3000 samples and 400 uploads."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def supplied_tables():
    """Return the path to a dataset of about 300 samples and 40 uploads."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to a dataset of about 30 samples and 4 uploads."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def scrambled_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("scrambled"), scrambled.tables(seed=0))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Write a dataset with a matrix header and a model, leaving the tables that grow with data volume empty."""
    empty_table_names = [
        "matrix_rows",
        "variant_pvalues",
        "sample_panel",
        "uploads",
        "vcf_lines",
    ]
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {**awkward.TABLES, **{name: [] for name in empty_table_names}},
    )
