"""Profiling jobs over the source tables: the checks run before building features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.profile import (
    duplicate_count,
    null_counts_all,
    repeated_rows_all,
    table_shapes,
    value_shares,
)
from riskfold.sources.tables import KEY, LABEL, PROFILED_TABLES, applicants, read_table

# The ten features the served model uses, in the order requests carry them.
MODEL_FEATURES = [
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
    "OBS_30_CNT_SOCIAL_CIRCLE",
    "OBS_60_CNT_SOCIAL_CIRCLE",
    "AMT_REQ_CREDIT_BUREAU_YEAR",
    "CNT_CHILDREN",
    "CNT_FAM_MEMBERS",
    "FLAG_PHONE",
    "PAYMENT_RATE",
]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in PROFILED_TABLES}


def table_shapes_job(spark: SparkSession, root: str) -> DataFrame:
    return table_shapes(_tables(spark, root))


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return null_counts_all(_tables(spark, root))


def repeated_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_rows_all(_tables(spark, root))


def column_dictionary_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_count(read_table(spark, root, "column_description", ["Row"]), "Row")


def describe_top_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary rows describing the ten model features (a name may be described twice)."""
    d = read_table(spark, root, "column_description", ["Row", "Table", "Description"])
    return d.filter(F.col("Row").isin(MODEL_FEATURES))


def class_balance_job(spark: SparkSession, root: str) -> DataFrame:
    apps = applicants(spark, root).select(F.col(LABEL).cast("int").alias(LABEL))
    return value_shares(apps, LABEL, count_name="applicants", share_name="percent")


def preview_rows_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` labelled applicants by id, all columns (a distributed top-n)."""
    return read_table(spark, root, "application_train").orderBy(KEY).limit(n)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*)::BIGINT AS rows, (SELECT count(*) FROM (DESCRIBE {t}))::INT AS columns FROM {t}"
    for t in PROFILED_TABLES
)

COLUMN_DICTIONARY_DUPLICATES_SQL = """
SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicates, coalesce(sum(n), 0)::BIGINT AS rows
FROM (SELECT "Row", count(*) AS n FROM column_description GROUP BY "Row")
"""

DESCRIBE_TOP_FEATURES_SQL = (
    'SELECT "Row", "Table", "Description" FROM column_description WHERE "Row" IN ('
    + ", ".join(f"'{f}'" for f in MODEL_FEATURES)
    + ")"
)

CLASS_BALANCE_SQL = """
WITH s AS (SELECT TARGET FROM application_train UNION ALL SELECT NULL::INT FROM application_test)
SELECT TARGET::INT AS TARGET, count(*)::BIGINT AS applicants,
       100.0 * count(*) / (SELECT count(*) FROM s) AS percent
FROM s GROUP BY TARGET
"""

PREVIEW_ROWS_SQL = "SELECT * FROM application_train ORDER BY SK_ID_CURR LIMIT 5"

REPEATED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t})::BIGINT AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated"
    for t in PROFILED_TABLES
)

_MISSING_CELL = (
    "sum(CASE WHEN COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT') "
    "AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))) THEN 1 ELSE 0 END)"
)

# Per table and column: NULLs (and NaN in floating columns) and the table's row count.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", \"column\", coalesce(nulls, 0)::BIGINT AS nulls, (SELECT count(*) FROM {t})::BIGINT AS rows "
    f"FROM (UNPIVOT (SELECT {_MISSING_CELL} FROM {t}) ON COLUMNS(*) INTO NAME \"column\" VALUE nulls)"
    for t in PROFILED_TABLES
)
