"""Readers for the loan tables.

Each source table is one Parquet dataset named after the table under a root folder. Reads
select only the columns a job asks for, so Catalyst pushes the projection (and any later
filter) into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight tables the feature build reads, plus the column dictionary and the request logs.
FEATURE_TABLES = [
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
]
PROFILED_TABLES = FEATURE_TABLES + ["column_description", "score_requests", "score_responses"]

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_ordered(spark: SparkSession, root: str, name: str, source_rank: int = 0) -> DataFrame:
    """The table with an explicit order column ``_order`` = (source, file, row in file).

    "First appearance" then means the smallest ``_order``, whatever the partitioning.
    """
    df = spark.read.parquet(table_path(root, name))
    order = F.struct(
        F.lit(source_rank).alias("source"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.select("*", order.alias("_order"))


def applicants(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    """application_train stacked on application_test by column name; TARGET is NULL for test rows."""
    if ordered:
        train = read_ordered(spark, root, "application_train", 0)
        test = read_ordered(spark, root, "application_test", 1)
    else:
        train = read_table(spark, root, "application_train")
        test = read_table(spark, root, "application_test")
    return train.unionByName(test, allowMissingColumns=True)
