"""Neighbour search and rebalancing: brute-force SQL, small worked cases and exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from riskfold.operators import sampling as smp
from riskfold.operators.neighbours import approximate_knn, knn
from riskfold.plans import model_matrix as mm
from riskfold.plans import modelling as md
from riskfold.plans import resampling as rs
from tests.conftest import compare_with_sql


def test_matrix_matches_sql(spark, sf001):
    compare_with_sql(mm.model_feature_matrix_job(spark, sf001), sf001, mm.MODEL_FEATURE_MATRIX_SQL, rel=1e-9, abs_=1e-12)


@pytest.mark.parametrize("job,sql", [
    (rs.nearest_neighbours_job, rs.NEAREST_NEIGHBOURS_SQL),
    (rs.tomek_link_removal_job, rs.TOMEK_LINK_REMOVAL_SQL),
    (rs.edited_nearest_neighbours_job, rs.EDITED_NEAREST_NEIGHBOURS_SQL),
    (rs.train_valid_split_job, rs.TRAIN_VALID_SPLIT_SQL),
    (rs.stratified_folds_job, rs.STRATIFIED_FOLDS_SQL),
    (rs.random_undersample_job, rs.RANDOM_UNDERSAMPLE_SQL),
    (rs.smote_oversample_job, rs.SMOTE_OVERSAMPLE_SQL),
    (rs.smote_then_undersample_job, rs.SMOTE_THEN_UNDERSAMPLE_SQL),
    (rs.smote_tomek_job, rs.SMOTE_TOMEK_SQL),
    (rs.smote_enn_job, rs.SMOTE_ENN_SQL),
])
def test_neighbour_jobs_match_brute_force(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


def _points(spark, pts):
    return spark.createDataFrame([(i + 1, float(x), int(y)) for i, (x, y) in enumerate(pts)], "row_id long, x double, TARGET int")


def test_tomek_worked_case(spark):
    df = _points(spark, [(0, 0), (1, 0), (5, 0), (5.5, 1), (9, 1)])
    kept = {r.x for r in smp.tomek_flags(df, "TARGET", ["x"]).filter("kept").collect()}
    assert kept == {0.0, 1.0, 9.0}


def test_enn_worked_case(spark):
    df = _points(spark, [(0, 0), (1, 0), (2, 0), (3, 0), (3.4, 1), (10, 1), (11, 1), (12, 1), (13, 1)])
    gone = {r.x for r in smp.edited_flags(df, "TARGET", ["x"]).filter(~F.col("kept")).collect()}
    assert gone == {2.0, 3.0, 3.4}


def test_smote_undersample_counts(spark):
    rows = [(i + 1, float(i % 37), 0) for i in range(100)] + [(1000 + i, float(i) + 0.5, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "row_id long, x double, TARGET int").withColumn("synthetic", F.lit(False))
    out = smp.smote_then_undersample(df, "TARGET", ["x"], ratio=0.5, seed=42)
    counts = {(r.TARGET, r.synthetic): r["count"] for r in out.groupBy("TARGET", "synthetic").count().collect()}
    assert counts == {(0, False): 50, (1, False): 10, (1, True): 40}
    # Synthetic rows lie between minority rows and have fresh ids.
    synth = out.filter("synthetic").collect()
    assert all(0.5 <= r.x <= 9.5 for r in synth)
    assert len({r.row_id for r in synth}) == 40 and min(r.row_id for r in synth) > 1009


def test_knn_is_partitioning_independent(spark, sf001):
    m = mm.model_feature_matrix_job(spark, sf001)
    a = knn(m, "SK_ID_CURR", rs.MODEL_FEATURES, 3).collect()
    b = knn(m.repartition(7), "SK_ID_CURR", rs.MODEL_FEATURES, 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_split_and_folds_are_exact_and_repeatable(spark, sf001):
    split = rs.train_valid_split_job(spark, sf001)
    n = split.count()
    assert split.filter("split = 'valid'").count() == math.ceil(0.3 * n)
    folds = rs.stratified_folds_job(spark, sf001)
    per = folds.groupBy("TARGET", "fold").count().collect()
    for t in {r.TARGET for r in per}:
        c = [r["count"] for r in per if r.TARGET == t]
        assert len(c) == 4 and max(c) - min(c) <= 1
    again = rs.stratified_folds_job(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, folds.collect()))


def test_approx_recall(spark, sf001):
    exact = rs.nearest_neighbours_job(spark, sf001).select("SK_ID_CURR", "neighbour_id", "distance")
    approx = rs.approx_nearest_neighbours_job(spark, sf001)
    kth = exact.groupBy("SK_ID_CURR").agg(F.max("distance").alias("kth"))
    hits = approx.join(kth, "SK_ID_CURR").filter(F.col("distance") <= F.col("kth") + 1e-12)
    recall = hits.count() / exact.count()
    assert recall >= 0.9, recall


def _grid_rows(spark):
    # 40 points on a small grid; ids 100-103 repeat earlier points exactly, giving ties at 0.
    rows = [(i, float(i % 7), float((i * 3) % 5)) for i in range(36)]
    rows += [(100 + j, float(j % 7), float((j * 3) % 5)) for j in range(4)]
    return spark.createDataFrame(rows, "id long, x double, y double")


def test_approximate_small_table_equals_exact(spark):
    df = _grid_rows(spark)
    exact = sorted(tuple(r) for r in knn(df, "id", ["x", "y"], 3).collect())
    approx = sorted(tuple(r) for r in approximate_knn(df, "id", ["x", "y"], 3).collect())
    assert approx == exact


def test_approximate_search_in_resamplers(spark, sf001):
    m = smp.with_row_ids(mm.model_feature_matrix_job(spark, sf001), "SK_ID_CURR")
    exact = {r.row_id: r.kept for r in smp.tomek_flags(m, "TARGET", rs.MODEL_FEATURES).collect()}
    approx = {r.row_id: r.kept for r in smp.tomek_flags(m, "TARGET", rs.MODEL_FEATURES, search="approximate").collect()}
    assert exact.keys() == approx.keys()
    agree = sum(exact[i] == approx[i] for i in exact) / len(exact)
    assert agree >= 0.95, agree


def test_smote_tiny_minority(spark):
    rows = [(i + 1, float(i % 50), 0) for i in range(1000)] + [(5001, 0.0, 1), (5002, 10.0, 1), (5003, 20.0, 1)]
    df = spark.createDataFrame(rows, "row_id long, x double, TARGET int").withColumn("synthetic", F.lit(False))
    out = smp.smote(df, "TARGET", ["x"], ratio=0.5, seed=1)
    synth = out.filter("synthetic").collect()
    assert len(synth) == 497 and len({r.row_id for r in synth}) == 497
    assert all(0.0 <= r.x <= 20.0 and r.TARGET == 1 for r in synth)
    one = df.filter("TARGET = 0 OR row_id = 5001")
    assert smp.smote(one, "TARGET", ["x"], ratio=0.5).count() == one.count()


def test_both_cleanings_share_one_search(spark, monkeypatch):
    rows = [(i, int(i % 5 == 0), float(i * i % 97), float(i * 7 % 31)) for i in range(120)]
    matrix = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double, y double")
    space = md.workspace_of(spark, "", matrix, None, ["x", "y"])
    want = {how: smp.resample(smp.with_row_ids(space.train, "SK_ID_CURR"), how, "TARGET", ["x", "y"], seed=md.SEED) for how in ("smote_tomek", "smote_enn")}
    want = {how: sorted(map(tuple, df.select("TARGET", "x", "y").collect())) for how, df in want.items()}
    searches = []
    monkeypatch.setattr(smp, "knn", lambda *args: searches.append(args[3]) or knn(*args))
    for how, rows in want.items():
        assert sorted(map(tuple, space.resampled(how, None).select("TARGET", "x", "y").collect())) == rows
    # One search among the minority for new rows, and one among all rows for both cleanings.
    assert searches == [5, 3]
