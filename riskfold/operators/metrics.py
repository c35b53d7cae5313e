"""Classification metrics as aggregates: confusion counts, F-beta of class 1 and ROC AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: tp, fn, fp, tn."""
    y, p = F.col(label), F.col(predicted)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def f_beta_expr(tp, fn, fp, beta: float = 2.0):
    """``(1 + b^2) TP / ((1 + b^2) TP + b^2 FN + FP)``, 0 when the denominator is 0."""
    b2 = beta * beta
    num = F.lit(1 + b2) * tp
    den = num + F.lit(b2) * fn + fp
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def f2_table(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: tp, fn, fp, tn and f2 of class 1."""
    c = confusion(df, label, predicted)
    return c.select("tp", "fn", "fp", "tn", f_beta_expr(F.col("tp"), F.col("fn"), F.col("fp")).alias("f2"))


def f2_value(df: DataFrame, label: str, predicted: str) -> float:
    return float(f2_table(df, label, predicted).collect()[0]["f2"])


def f_beta_of_counts(tp: int, fn: int, fp: int, beta: float = 2.0) -> float:
    b2 = beta * beta
    den = (1 + b2) * tp + b2 * fn + fp
    return (1 + b2) * tp / den if den else 0.0


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: positives, negatives and the AUC (ties count one half; NULL when a class is
    empty). The curve is built from every distinct score (``numBins=0``) by MLlib's
    distributed sort, so the result is exact."""
    scored = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score")).filter(
        F.col("label").isNotNull() & F.col("score").isNotNull()
    )
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives")).collect()[0]
    pos, neg = counts["positives"], counts["negatives"]
    auc = None
    if pos and neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(scored))
    return df.sparkSession.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")
