"""The missing-value and arithmetic rules on small made-up rows, including odd ones."""

import math

from pyspark.sql import functions as F

from riskfold.functions.expressions import ieee_div, positive_part
from riskfold.operators.metrics import f_beta_of_counts
from riskfold.operators.prepare import exact_medians, finite_ranges, fit_preparation, narrow_types, non_empty_columns
from riskfold.plans.scoring import with_outcomes


def test_ieee_division(spark):
    rows = [(50.0, 100.0), (10.0, 0.0), (0.0, 0.0), (-3.0, 0.0), (2.0, -0.0), (None, 1.0), (float("nan"), 2.0), (float("inf"), float("inf"))]
    got = [r.r for r in spark.createDataFrame(rows, "a double, b double").select(ieee_div("a", "b").alias("r")).collect()]
    assert got[:4] == [0.5, math.inf, None, -math.inf]
    assert got[4] == -math.inf and got[5:] == [None, None, None]


def test_days_late_clamp(spark):
    df = spark.createDataFrame([(-10.0, -7.0), (-10.0, -15.0), (-10.0, None)], "due double, paid double")
    got = df.select(positive_part(F.col("paid") - F.col("due")).alias("dpd"), positive_part(F.col("due") - F.col("paid")).alias("dbd")).collect()
    assert [(r.dpd, r.dbd) for r in got] == [(3.0, 0.0), (0.0, 5.0), (0.0, 0.0)]


def test_median_and_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, 5.0)], "x double, c double")
    assert exact_medians(df, ["x", "c"]) == {"x": 2.5, "c": 5.0}
    prep = fit_preparation(df, ["x", "c"])
    rows = prep.transform(df).collect()
    assert math.isclose(rows[4].x, 1.5 / 9) and all(r.c == 0.0 for r in rows)


def test_medians_and_ranges_of_finite_values_only(spark):
    rows = [(math.inf, None, 3), (1.0, math.nan, None), (4.0, -math.inf, 8), (None, None, 4), (2.0, None, 4)]
    df = spark.createDataFrame(rows, "x double, void double, n int").repartition(3)
    assert exact_medians(df, ["n", "void", "x"]) == {"n": 4.0, "void": None, "x": 2.0}
    assert finite_ranges(df, ["n", "void", "x"]) == {"n": (3.0, 8.0), "x": (1.0, 4.0)}
    assert non_empty_columns(df, ["x", "void", "n"]) == ["x", "n"]


def test_exact_median_large_even_count(spark):
    df = spark.range(0, 20001).select((F.col("id") * 7 % 20001).cast("double").alias("x"))
    assert exact_medians(df, ["x"], accuracy=100)["x"] == 10000.0
    df2 = df.filter("x != 0")
    assert exact_medians(df2, ["x"], accuracy=100)["x"] == 10000.5


def test_narrow_types(spark):
    df = spark.createDataFrame([(1, 300, 0.5, 0.123456789), (2, -5, math.inf, 1e300)], "a long, b long, c double, d double")
    assert narrow_types(df) == {"a": "tinyint", "b": "smallint", "c": "float", "d": "double"}


def test_f2_and_outcomes(spark):
    assert math.isclose(f_beta_of_counts(2, 3, 1), 10 / 23)
    df = spark.createDataFrame([(0, 1), (0, 0), (1, 1), (1, 0)], "TARGET int, predicted int")
    assert [r.result for r in with_outcomes(df).collect()] == ["False Positive", "True Negative", "True Positive", "False Negative"]


def test_exact_median_with_a_hot_value(spark):
    # A third of the rows share one value: the median must still be exact.
    n = 30000
    df = spark.range(0, n).select(F.when(F.col("id") % 3 == 0, F.lit(12345.0)).otherwise((F.col("id") * 7 % 1000).cast("double")).alias("x"))
    import numpy as np

    vals = np.array([12345.0 if i % 3 == 0 else float(i * 7 % 1000) for i in range(n)])
    assert exact_medians(df, ["x"], accuracy=100)["x"] == float(np.median(vals))
