"""Right and wrong decisions at every possible cut-off of a score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import null_nan
from riskfold.operators.metrics import f_beta_expr
from riskfold.session import work_dir


def score_cutoffs(df: DataFrame, label: str, score: str, beta: float = 2.0) -> DataFrame:
    """Per distinct score, taken as the cutoff from which on rows are predicted 1: tp, fp, fn, tn, f2 and best.

    ``best`` marks the greatest F-beta, of equal ones the greatest cutoff. Rows without a label or score
    are left out. Equal scores are counted first; the counts are then summed within ranges of scores, and
    each range adds the totals of those above it, so no task holds all scores.
    """
    spark = df.sparkSession
    # Adding 0.0 turns -0.0 into 0.0.
    rows = df.select((null_nan(score) + F.lit(0.0)).alias("cutoff"), F.col(label).alias("label")).dropna()
    counts = rows.groupBy("cutoff").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") != 1).alias("zeros"))
    path = work_dir(spark, "cutoffs", unique=True)
    counts.repartitionByRange(F.desc("cutoff")).withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    ranges = counts.groupBy("range").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    # One row per range.
    above, whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranges = ranges.select(
        "range", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("ones", "zeros")], *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("ones", "zeros")]
    )
    down_to = Window.partitionBy("range").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = counts.select("range", "cutoff", F.sum("ones").over(down_to).alias("ones"), F.sum("zeros").over(down_to).alias("zeros")).join(ranges, "range")
    tp, fp = F.col("ones") + F.col("ones_above"), F.col("zeros") + F.col("zeros_above")
    table = within.select("cutoff", tp.alias("tp"), fp.alias("fp"), (F.col("all_ones") - tp).alias("fn"), (F.col("all_zeros") - fp).alias("tn"))
    table = table.withColumn("f2", f_beta_expr(F.col("tp"), F.col("fn"), F.col("fp"), beta))
    best = table.agg(F.max(F.struct("f2", "cutoff")).alias("best")).first().best
    return table.withColumn("best", F.col("cutoff") == F.lit(best.cutoff if best else None))
