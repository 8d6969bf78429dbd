import os
from pathlib import Path

import pytest

from closebell.operators.skew import MAX_GROUP_ROWS_SETTING
from closebell.session import build_session
from closebell.sources.tables import Warehouse
from tests import odd_market
from tests.builders import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            # Thousands of completed query plans would otherwise fill the small default heap.
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def market() -> str:
    """Return the path to a sample dataset with about 100 tickers."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_market() -> str:
    """Return the path to a sample dataset with about 10 tickers."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return the path to a small dataset with ties, extreme values, duplicates and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_market.generate_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def tiny_groups(spark):
    """Lower the skew threshold so that groups of over ten rows count as too large for one task."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "10"}):
        yield
