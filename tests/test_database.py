"""Tests for loading a relational database, using the embedded database."""

import pytest

from closebell.operators.indicators import build_company_rows
from closebell.plans.aggregate import rebuild_sector_daily
from closebell.plans.load import PRICE_LOG
from closebell.schemas import RAW_PRICES, SECTOR_DAILY
from closebell.sources.database import (
    SETTINGS_PREFIX,
    Database,
    EmbeddedDatabase,
    open_database,
)
from tests.builders import day, settings, sorted_tuples


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def test_connection_is_configured_from_spark_conf(spark):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)
    # Dummy JDBC URL; no connection is attempted.
    jdbc_conf = {f"{SETTINGS_PREFIX}url": "jdbc:postgresql://db.invalid/prices"}
    with settings(spark, jdbc_conf), open_database(spark) as database:
        assert not isinstance(database, EmbeddedDatabase)
        create_schema, create_table = database.create_commands(SECTOR_DAILY)
    assert create_schema == "CREATE SCHEMA IF NOT EXISTS analytics"
    assert "sector VARCHAR(50) NOT NULL" in create_table
    assert "UNIQUE (trade_date, sector)" in create_table
