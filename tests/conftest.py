"""Shared fixtures: one local Spark session and DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from racelens.sources.tables import RAW_SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("racelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="racelens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each raw table registered as a view under its name."""
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
