"""Delivery checks against direct pandas computations and small worked-out tables."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskfold.operators.drift import distribution_distances
from riskfold.plans import delivery
from tests.conftest import assert_frames_match


def _table(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


def test_distances_of_small_tables(spark):
    schema = "a double, b long, c double, d double"
    nan, inf = float("nan"), float("inf")
    first = spark.createDataFrame([(1.0, 5, None, -0.0), (2.0, 5, nan, inf), (2.0, None, None, 1.0), (3.0, 5, None, 1.0)], schema)
    second = spark.createDataFrame([(2.0, 6, 1.0, 0.0), (3.0, 7, 2.0, 1.0)], schema)
    rows = {r.feature: tuple(r)[1:] for r in distribution_distances(first, second, ["a", "b", "c", "d"]).collect()}
    assert rows == {"a": (0, 0, 0.25), "b": (0.25, 0, 1), "c": (1, 0, None), "d": (0, 0, 0.25)}
    rows = distribution_distances(first.limit(0), second, ["a"]).collect()
    assert [tuple(r) for r in rows] == [("a", None, 0, None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_applicant_drift(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.feature: r for r in delivery.applicant_drift_job(spark, root).collect()}
    train, test = (t[t["CODE_GENDER"] != "XNA"] for t in (_table(root, "application_train"), _table(root, "application_test")))
    assert "TARGET" not in got and "SK_ID_CURR" not in got and "PAYMENT_RATE" in got
    for c in ["DAYS_EMPLOYED", "EXT_SOURCE_1", "AMT_INCOME_TOTAL", "FLAG_MOBIL", "CNT_FAM_MEMBERS"]:
        sides = [s[c].astype(float).replace(365243, np.nan) if c == "DAYS_EMPLOYED" else s[c].astype(float) for s in (train, test)]
        a, b = (np.sort(s.dropna()) for s in sides)
        values = np.r_[a, b]
        distance = np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max()
        assert tuple(got[c])[1:] == pytest.approx((sides[0].isna().mean(), sides[1].isna().mean(), distance))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivery_verdicts(spark, request, which, tmp_path):
    root, out = request.getfixturevalue(which), str(tmp_path / "out")
    got = {r.table_name: tuple(r)[1:] for r in delivery.validate_delivery_job(spark, root, out).collect()}
    tables = {name: _table(root, name) for name in got}
    assert len(got) == 8
    for name, df in tables.items():
        repeated = df.duplicated()
        orphaned = pd.Series(False, df.index)
        if name == "bureau_balance":
            orphaned |= ~df["SK_ID_BUREAU"].isin(tables["bureau"]["SK_ID_BUREAU"].dropna())
        elif not name.startswith("application"):
            orphaned |= ~df["SK_ID_CURR"].isin(pd.concat([tables["application_train"], tables["application_test"]])["SK_ID_CURR"].dropna())
            if name not in ("bureau", "previous_application"):
                orphaned |= ~df["SK_ID_PREV"].isin(tables["previous_application"]["SK_ID_PREV"].dropna())
        orphaned &= ~repeated
        assert got[name] == (len(df), repeated.sum(), orphaned.sum(), (~repeated & ~orphaned).sum()), name
        clean = spark.read.parquet(f"{out}/clean/{name}.parquet")
        aside = spark.read.parquet(f"{out}/quarantine/{name}.parquet")
        assert clean.columns == list(df.columns) and clean.count() == got[name][3]
        assert {r.verdict: r["count"] for r in aside.groupBy("verdict").count().collect()} == {k: n for k, n in zip(("repeated", "orphaned"), got[name][1:3]) if n}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_column_dictionary_survives_the_file(spark, request, which):
    root = request.getfixturevalue(which)
    want = _table(root, "column_description")[["Table", "Row", "Description", "Special"]]
    want = want.map(lambda v: v.encode("cp1252", "replace").decode("cp1252") if isinstance(v, str) else v)
    assert_frames_match(delivery.column_dictionary_from_csv_job(spark, root).toPandas(), want)


def test_awkward_dictionary_texts(spark, tmp_path):
    texts = ["", "NA", None, " “x” – é ", 'a,"b"\r\nc\nd', "x" * 70_000, "\u0001", "\\", '\\"']
    root = str(tmp_path)
    # Made-up rows with texts that CSV files often damage.
    df = spark.createDataFrame([("t", str(i), "d", t) for i, t in enumerate(texts)], "Table string, Row string, Description string, Special string")
    df.write.parquet(f"{root}/column_description.parquet")
    got = delivery.column_dictionary_from_csv_job(spark, root).collect()
    assert [r.Special for r in sorted(got, key=lambda r: int(r.Row))] == texts
