"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "birth_feed", "birth_feed_revised", "feed_batches", "state_catalog", "dim_fecha", "dim_estado", "dim_madre",
    "dim_tipo_parto", "fact_nacimientos", "alloc_weights", "alloc_totals",
]


def data_folder(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small():
    return duck_over(data_folder("sf0.001"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(data_folder("odd"))
