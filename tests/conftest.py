"""Shared fixtures: one local Spark session and DuckDB views of the data."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from clickweave.session import RECOMMENDED_CONF

TABLES = ["visit_actions", "site_users", "analysis_tasks"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="clickweave-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder.master("local[8]").appName("clickweave-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_dir("odd"))
