"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["policy_src", "policy_tgt", "policy_xml", "survey_src", "survey_tgt", "suite_cases", "contract_cells",
          "orders", "customer", "check_history", "line_changes", "line_history"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("parity-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, on the SQL's columns."""
    rel = con.sql(sql)
    cols = rel.columns
    expected = normalized_rows(rel.fetchall())
    got = normalized_rows(df.select(*[f"`{c}`" for c in cols]).collect())
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"expected but absent: {missing}; unexpected: {extra}")
