"""How far the values of two tables differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import null_nan
from riskfold.session import work_dir


def _long_form(df: DataFrame, columns: Sequence[str], first: int) -> DataFrame:
    # Adding 0.0 turns -0.0 into 0.0.
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), (null_nan(c) + F.lit(0.0)).alias("value")) for c in columns])
    return df.select(F.explode(cells).alias("cell")).select("cell.*", F.lit(first).alias("first"), F.lit(1 - first).alias("second"))


def distribution_distances(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: first_null_share, second_null_share and distance.

    ``distance`` is the largest difference between the two cumulative distributions (the
    two-sample Kolmogorov-Smirnov statistic) over the non-null values. NaN counts as null. A share
    of a table without rows is null, and so is the distance if either side has no value.

    Equal values are counted before they are sorted. The sort is by ranges of (feature, value), and
    each range adds the totals of the ranges before it, so no task holds a whole column.
    """
    spark = first.sparkSession
    cells = _long_form(first, columns, 1).union(_long_form(second, columns, 0))
    counts = cells.groupBy("feature", "value").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    path = work_dir(spark, "drift", "value-counts", unique=True)
    counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    sides = ("first", "second")
    present = counts.where("value IS NOT NULL")
    ranges = present.groupBy("feature", "range").agg(*[F.sum(s).alias(f"{s}_range") for s in sides])
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranges.select(
        "feature", "range",
        *[F.coalesce(F.sum(f"{s}_range").over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(f"{s}_range").over(whole).alias(f"{s}_values") for s in sides],
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = present.select("feature", "range", *[F.sum(s).over(up_to).alias(s) for s in sides]).join(ranges, ["feature", "range"])
    shares = [(F.col(s) + F.col(f"{s}_before")) / F.nullif(F.col(f"{s}_values"), F.lit(0)) for s in sides]
    distances = running.groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))

    nulls = counts.groupBy("feature").agg(*[
        (F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)) / F.nullif(F.sum(s), F.lit(0))).alias(f"{s}_null_share") for s in sides
    ])
    features = spark.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(nulls, "feature", "left").join(distances, "feature", "left")
