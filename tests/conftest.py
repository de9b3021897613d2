"""Fixtures shared by all tests."""

import os

import pytest

from platesift.runtime import build_session
from tests.awkward_tables import build_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone, since results must not depend on the zone."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_folder):
    return f"{sample_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_folder):
    return f"{sample_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for large ones."""
    monkeypatch.setattr("platesift.operators.joins.BROADCAST_ROWS", 0)
    monkeypatch.setattr("platesift.operators.ordered_groups.MIN_SLICE_ROWS", 5)
    monkeypatch.setattr("platesift.functions.lexicon.MAX_ENTRIES", 5)
    monkeypatch.setattr("platesift.operators.masking.SECTIONS_PER_PLAN", 2)
    monkeypatch.setattr("platesift.runtime.ROWS_PER_FETCH", 7)
    monkeypatch.setattr("platesift.operators.joins.ROWS_PER_SALT", 5)
    monkeypatch.setattr("platesift.sources.tables.MAX_LOOSE_PARTS", 2)
    monkeypatch.setattr("platesift.plans.feeds.SCHEMAS_PER_PASS", 2)
