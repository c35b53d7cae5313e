"""When and how far each due instalment was settled by its payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import null_nan
from riskfold.sources.tables import KEY, read_table

INSTALMENT = ["SK_ID_PREV", KEY, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
# Amounts closer than this are equal: sums of cents are not exact as doubles.
TOLERANCE = 0.0005


def settle_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment: payments, paid, settled_day, days_late and open_amount.

    Equal rows are one payment delivered repeatedly. Rows without an amount are no payments, but their
    instalment still counts. ``settled_day`` is the first day by which the payments cover the instalment;
    payments without a day count in ``paid`` only. NaN is missing.

    Payments are summed per day before the days of an instalment are ordered, so an instalment with very
    many payments gives a task one row per day.
    """
    amount, day = null_nan("AMT_PAYMENT"), null_nan("DAYS_ENTRY_PAYMENT")
    once = payments.select(*INSTALMENT, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT").distinct()
    days = once.groupBy(*INSTALMENT, day.alias("day")).agg(F.count(amount).alias("payments"), F.sum(amount).alias("paid"))
    dated = F.when(F.col("day").isNotNull(), F.col("paid"))
    so_far = F.sum(dated).over(Window.partitionBy(*INSTALMENT).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    covered = F.col("day").isNotNull() & (F.col("payments") > 0) & (null_nan("AMT_INSTALMENT") - so_far < TOLERANCE)
    instalments = days.withColumn("covered", covered).groupBy(*INSTALMENT).agg(
        F.sum("payments").alias("payments"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"), F.min(F.when(F.col("covered"), F.col("day"))).alias("settled_day")
    )
    late = F.col("settled_day") - null_nan("DAYS_INSTALMENT")
    left = null_nan("AMT_INSTALMENT") - F.col("paid")
    return instalments.withColumns({"days_late": F.when(late < 0, 0.0).otherwise(late), "open_amount": F.when(left < TOLERANCE, 0.0).otherwise(left)})


def instalment_settlement_job(spark: SparkSession, root: str) -> DataFrame:
    return settle_instalments(read_table(spark, root, "installments_payments"))


INSTALMENT_SETTLEMENT_SQL = f"""
WITH p AS (SELECT DISTINCT {', '.join(INSTALMENT)}, CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS day,
                  CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS amount, DAYS_ENTRY_PAYMENT, AMT_PAYMENT FROM installments_payments),
i AS (SELECT row_number() OVER () AS id, * FROM (
        SELECT {', '.join(INSTALMENT)}, count(amount)::BIGINT AS payments, coalesce(sum(amount), 0) AS paid, list({{'day': day, 'amount': amount}}) AS items
        FROM p GROUP BY ALL)),
d AS (SELECT id, AMT_INSTALMENT, items, unnest(items).day AS day, unnest(items).amount AS amount FROM i),
s AS (SELECT id, min(day) AS settled_day FROM d
      WHERE amount IS NOT NULL AND AMT_INSTALMENT - list_sum([x.amount FOR x IN items IF x.day <= day]) < {TOLERANCE} GROUP BY id)
SELECT {', '.join(INSTALMENT)}, payments, paid, settled_day,
       CASE WHEN settled_day < DAYS_INSTALMENT THEN 0 ELSE settled_day - DAYS_INSTALMENT END AS days_late,
       CASE WHEN AMT_INSTALMENT - paid < {TOLERANCE} THEN 0 ELSE AMT_INSTALMENT - paid END AS open_amount
FROM i LEFT JOIN s USING (id)
"""
