"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from deskpulse.sources.schemas import EXTRA_SCHEMAS, SCHEMAS
from deskpulse.sources.tables import HelpdeskTables

ALL_SCHEMAS = {**SCHEMAS, **EXTRA_SCHEMAS}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("deskpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session = builder.config("spark.checkpoint.dir", folder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per helpdesk table of `folder`."""
    con = duckdb.connect()
    for name in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def make_tables(spark: SparkSession, rows: dict[str, list[dict]]) -> HelpdeskTables:
    """A bundle from small hand-written rows; absent columns are NULL, absent tables empty."""
    frames = {}
    for name, schema in ALL_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return HelpdeskTables(**frames)


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded so both engines compare equal."""
    def value(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(value(x) for x in v)
        return v
    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)
