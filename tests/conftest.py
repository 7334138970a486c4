"""Shared fixtures: one local Spark session, the test data folders and a
DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment.
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("salesmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    names = tables or ["purchases", "shoppers", "products", "stores", "countries", "country_feed",
                       "geo_customers", "profile_changes", "mart_sales"]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df, sql: str, folder: str):
    """The Spark result and the DuckDB statement hold the same rows, in any
    order, with the same column count."""
    got = rows_of_spark(df)
    want = duckdb_rows(sql, folder)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
