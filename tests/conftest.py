"""Shared fixtures: one local Spark session, the table folders, and a SQL comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "site", "specimen", "specimen_changes", "assay_result", "source_tables",
    "source_columns", "replica_columns", "cluster_config", "instance_listing",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mirrorline-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("mirrorline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    """The sf0.01 tables, and a small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def normalize(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_matches_sql(result, sql: str, sf_dir: str):
    """Compare a Spark DataFrame with a SQL statement run by DuckDB, as bags."""
    got = spark_rows(result)
    want = duck(sf_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalize(got), normalize(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"{a} != {b}"


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
            if pd.Timestamp(x) != pd.Timestamp(y):
                return False
        elif x != y:
            return False
    return True
