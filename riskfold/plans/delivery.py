"""Checks of a new delivery: which rows to keep, how applicants have changed, and the column
dictionary as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskfold.functions.expressions import ieee_div, not_equal_keep_null, null_sentinel
from riskfold.operators.drift import distribution_distances
from riskfold.plans.credit_features import APPLICATION_RATIOS
from riskfold.session import run_concurrently, work_dir
from riskfold.sources.csv import read_csv, write_csv
from riskfold.sources.tables import FEATURE_TABLES, KEY, read_table, table_path

# What the rows of each table refer to: column -> tables that hold it. Applications refer to nothing.
_APPLICANT = {KEY: ["application_train", "application_test"]}
_LOAN = _APPLICANT | {"SK_ID_PREV": ["previous_application"]}
REFERENCES = {
    "bureau": _APPLICANT,
    "bureau_balance": {"SK_ID_BUREAU": ["bureau"]},
    "previous_application": _APPLICANT,
    "pos_cash_balance": _LOAN,
    "installments_payments": _LOAN,
    "credit_card_balance": _LOAN,
}


def validate_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """Write the clean rows and the quarantine of one table; returns its counts per verdict."""
    df = read_table(spark, root, name)
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_orphaned", F.lit(False))
    for column, parents in REFERENCES.get(name, {}).items():
        known = read_table(spark, root, parents[0], [column])
        for parent in parents[1:]:
            known = known.union(read_table(spark, root, parent, [column]))
        rows = rows.join(known.distinct().withColumn("_found", F.lit(True)), column, "left")
        rows = rows.withColumn("_orphaned", F.col("_orphaned") | F.col("_found").isNull()).drop("_found")
    rows.write.parquet(f"{out}/checked/{name}")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/checked/{name}")

    rows.where("NOT _orphaned").select(*columns).write.parquet(table_path(f"{out}/clean", name))
    repeated = F.array_repeat(F.lit("repeated"), (F.col("_copies") - 1).cast("int"))
    verdicts = F.concat(repeated, F.when(F.col("_orphaned"), F.array(F.lit("orphaned"))).otherwise(F.array().cast("array<string>")))
    rows.where("_orphaned OR _copies > 1").select(*columns, F.explode(verdicts).alias("verdict")).write.parquet(table_path(f"{out}/quarantine", name))
    total = F.coalesce(F.sum("_copies"), F.lit(0))
    return rows.agg(
        F.lit(name).alias("table_name"), total.alias("rows"), (total - F.count("*")).alias("repeated"),
        F.count_if("_orphaned").alias("orphaned"), F.count_if(~F.col("_orphaned")).alias("kept"),
    )


def validate_delivery_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set aside repeated rows and history rows that refer to nothing; rows per table and verdict.

    Of equal rows one stays. References are looked up in the tables as delivered. ``clean`` under
    the output folder can be given to every other job in place of ``root``; ``quarantine`` holds the
    other rows with their verdict.
    """
    out = out_dir or work_dir(spark, "delivery", unique=True)
    counts = run_concurrently([lambda name=name: validate_table(spark, root, name, out) for name in FEATURE_TABLES], threads=4)
    result = counts[0]
    for other in counts[1:]:
        result = result.union(other)
    return result


def applicant_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric application feature, how far unlabelled applicants differ from labelled ones."""
    sides = []
    for name in ("application_train", "application_test"):
        df = read_table(spark, root, name).where(not_equal_keep_null("CODE_GENDER", "XNA"))
        df = df.withColumn("DAYS_EMPLOYED", null_sentinel(F.col("DAYS_EMPLOYED")))
        sides.append(df.select("*", *[ieee_div(n, d).alias(ratio) for ratio, n, d in APPLICATION_RATIOS]))
    numeric = [{f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)} for df in sides]
    shared = [c for c in sides[0].columns if c != KEY and c in numeric[0] & numeric[1]]
    found = distribution_distances(*sides, shared)
    return found.select("feature", F.col("first_null_share").alias("train_null_share"), F.col("second_null_share").alias("test_null_share"), "distance")


def column_dictionary_from_csv_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The column dictionary read from a headed cp1252 file at ``path``, its texts unchanged.

    Without a path, the file is first written from the dictionary table; characters that cp1252
    lacks become '?'.
    """
    columns = ["Table", "Row", "Description", "Special"]
    dictionary = read_table(spark, root, "column_description", columns)
    if path is None:
        path = work_dir(spark, "csv", "column_description", unique=True)
        write_csv(dictionary, path, encoding="cp1252")
    return read_csv(spark, path, dictionary.schema, encoding="cp1252")
