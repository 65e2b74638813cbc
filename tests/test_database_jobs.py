"""Tests that jobs writing to a database neither lose nor duplicate rows when interrupted."""

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from orderloom.sources.database import SETTINGS_PREFIX, Database
from tests.support import assert_same_rows, at, collect_rows


@pytest.fixture
def database(spark):
    """Yield a new embedded database with its URL set in the Spark session config."""
    embedded_db = Database.from_settings(spark)
    spark.conf.set(f"{SETTINGS_PREFIX}.url", embedded_db.url)
    yield embedded_db
    spark.conf.unset(f"{SETTINGS_PREFIX}.url")


def test_failed_replace_leaves_all_tables_unchanged(spark, database):
    database = replace(database, schema="dashboards")
    database.replace({"one": spark.range(-20, 20), "other": spark.range(2)})
    with pytest.raises(Py4JJavaError, match="renamed"):
        database.replace(
            {"one": spark.range(1), "other": spark.range(1).toDF("renamed")}
        )
    assert_same_rows(
        collect_rows(database.read("one", spread_by="id")),
        [(n,) for n in range(-20, 20)],
    )
    assert database.number("SELECT COUNT(*) FROM dashboards.other") == 2
    assert (
        database.number(
            "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'STAGED%'"
        )
        == 0
    )
