"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them.

The folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy with nulls and
repeats) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="riskfold-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("riskfold-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) and math.isfinite(v) else str(v) if not isinstance(v, (int, float)) else v)) for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) if pd.Timestamp(a).tzinfo else pd.Timestamp(a) == pd.Timestamp(b).tz_localize(None)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key=None, rel=1e-9, abs_=1e-9):
    """Equal as multisets of rows (floats by tolerance, NaN as NULL, ±inf exactly)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    sort_cols = key or cols
    g = sorted(_rows(got, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    w = sorted(_rows(want, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    bad = []
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not same_value(a, b, rel, abs_):
                bad.append((c, a, b, rg[: min(3, len(rg))]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def compare_with_sql(spark_df, root: str, sql: str, key=None, rel=1e-9, abs_=1e-9):
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    assert_frames_match(got, want, key=key, rel=rel, abs_=abs_)
