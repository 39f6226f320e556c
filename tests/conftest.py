"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from skyripple.plans.catalog import all_queries
from skyripple.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, build_session
from tests.builders import delivery, make_station, write_parquet


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Distribute larger test tables instead of inlining them in every query plan.
        "spark.sql.execution.arrow.localRelationThreshold": "64k",
        # Use an unusual UTC offset, so that any dependence on the session time zone fails a test.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def set_limit(spark):
    """Override a library size limit for one test, so that small inputs take the large-data path."""
    overridden_settings = []

    def override_limit(limit, value):
        overridden_settings.append(limit.setting)
        spark.conf.set(limit.setting, str(value))

    yield override_limit
    for setting in overridden_settings:
        spark.conf.unset(setting)


@pytest.fixture
def oversized(set_limit):
    """Treat series longer than the given row count as oversized, and disable lookup broadcasts."""

    def lower_limits(max_group_rows):
        set_limit(MAX_GROUP_ROWS, max_group_rows)
        set_limit(MAX_BROADCAST_ROWS, 0)

    return lower_limits


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given tables. By default, files 1 and 2 match station 101; file 3 has no match."""

    def run_query(name, **tables):
        files = [
            delivery(1, 10.5, 20.5),
            delivery(2, 10.5, 20.5),
            delivery(3, lat=50.5),
        ]
        default_tables = {
            "recordings": files,
            "stations": [make_station(101, 10.5, 20.5)],
        }
        for table, rows in (default_tables | tables).items():
            write_parquet(tmp_path / f"{table}.parquet", table, rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query
