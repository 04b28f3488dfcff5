import os

import pytest

from starloom.runtime.session import build_session, temporary_defaults
from tests.odd_rows import generate_edge_case_tables
from tests.tables import save_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-input query plans: no auto-broadcast, multiple range partitions, salted hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_defaults(spark, settings):
        yield


def stored_tables(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return stored_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return stored_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return save_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return save_tables(tmp_path_factory.mktemp("empty"))
