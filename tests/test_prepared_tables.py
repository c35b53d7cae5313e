"""Imputed and scaled tables, request bodies and storage types against direct pandas/NumPy."""

import json
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskfold.plans import model_matrix as mm
from tests.conftest import assert_frames_match


def _numeric_frame(root: str) -> tuple[pd.DataFrame, list[str]]:
    df = pq.read_table(os.path.join(root, "application_train.parquet")).to_pandas()
    df = df[~(df["CODE_GENDER"] == "XNA")].copy()
    feats = [c for c in df.columns if c not in ("SK_ID_CURR", "TARGET") and pd.api.types.is_numeric_dtype(df[c])]
    out = df[["SK_ID_CURR", "TARGET"]].copy()
    for c in feats:
        x = df[c].astype("float64")
        if c == "DAYS_EMPLOYED":
            x = x.where(x != 365243)
        out[c] = x.where(np.isfinite(x))
    kept = [c for c in feats if out[c].notna().any()]
    return out[["SK_ID_CURR", "TARGET", *kept]], kept


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_imputed_and_scaled_tables(spark, request, which):
    root = request.getfixturevalue(which)
    frame, kept = _numeric_frame(root)
    imputed = frame.copy()
    for c in kept:
        imputed[c] = imputed[c].fillna(frame[c].median())
    imputed["TARGET"] = imputed["TARGET"].astype("int32")
    assert_frames_match(mm.imputed_table_job(spark, root).toPandas(), imputed, key=["SK_ID_CURR"])
    scaled = imputed.copy()
    for c in kept:
        lo, hi = imputed[c].min(), imputed[c].max()
        scaled[c] = (imputed[c] - lo) / (hi - lo if hi != lo else 1.0)
    got = mm.scaled_training_table_job(spark, root).toPandas()
    assert_frames_match(got, scaled, key=["SK_ID_CURR"], rel=1e-9, abs_=1e-12)
    assert ((got[kept] >= 0) & (got[kept] <= 1)).all().all()


def test_request_bodies_parse_back(spark, sf001):
    m = mm.model_feature_matrix_job(spark, sf001).toPandas().set_index("SK_ID_CURR")
    bodies = mm.encode_scoring_requests_job(spark, sf001).toPandas()
    assert len(bodies) == len(m)
    for key, body in zip(bodies["SK_ID_CURR"], bodies["body"]):
        data = json.loads(body)["data"]
        assert data == {f: m.loc[key, f] for f in data} and len(data) == 10


def test_narrow_types_match_numpy(spark, odd):
    got = {(r.table, r.column): r.narrow_type for r in mm.narrow_column_types_job(spark, odd).collect()}
    for table in ["bureau", "installments_payments", "credit_card_balance"]:
        df = pq.read_table(os.path.join(odd, f"{table}.parquet")).to_pandas()
        for c in df.columns:
            s = df[c]
            if pd.api.types.is_integer_dtype(s) or (s.dtype == object):
                if s.dtype == object:
                    continue
            if pd.api.types.is_float_dtype(s):
                x = s.dropna().to_numpy()
                fin = np.isfinite(x)
                err = np.abs(x[fin] - x[fin].astype(np.float32).astype(np.float64)) if fin.any() else np.array([0.0])
                want = "float" if (err.size == 0 or err.max() <= 5e-4) else "double"
            elif pd.api.types.is_integer_dtype(s):
                lo, hi = s.min(), s.max()
                want = next(t for t, a, b in [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -(2**31), 2**31 - 1), ("bigint", -(2**63), 2**63 - 1)] if a <= lo and hi <= b)
            else:
                continue
            assert got[(table, c)] == want, (table, c)
