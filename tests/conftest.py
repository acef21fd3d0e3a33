"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from flowlab.session import local_session

TABLES = ("flow_records", "capture_lines", "prepared_flows", "reduced_binary", "reduced_multiclass",
          "binary_scores", "class_scores")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, app="flowlab-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="flowlab-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected_rows: list[tuple], columns: list[str]) -> None:
    """Compare a Spark result with expected rows as multisets (floats within 1e-9)."""
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]

    def key(row):
        return tuple((x is None, str(type(x)), _norm(x) if not isinstance(x, float) else round(x, 6))
                     for x in row)

    got.sort(key=key)
    exp = sorted((tuple(r) for r in expected_rows), key=key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(x, y) for x, y in zip(g, e)), f"row {g} != expected {e}"


def assert_matches_sql(spark_df, duck, sql: str) -> None:
    rel = duck.sql(sql)
    cols = list(rel.columns)
    assert sorted(cols) == sorted(spark_df.columns), f"{spark_df.columns} vs {cols}"
    assert_same_rows(spark_df, rel.fetchall(), cols)
