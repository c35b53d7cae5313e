"""Table profiling: shapes, missing values, repeated rows, class balance.

Each profile is one aggregate per table (all columns in a single pass) and the per-table
results are stacked. Nothing is collected: the outputs are DataFrames whose size is bounded
by the number of tables and columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([table_shape(n, df) for n, df in tables.items()])


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """Per column: rows where the value is NULL, or NaN in a floating column."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        checks.append(F.count_if(missing).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *checks)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").alias("nulls")) for f in df.schema.fields])
    return wide.select(F.lit(name).alias("table"), F.explode(entries).alias("e"), F.col("__rows").alias("rows")).select(
        "table", "e.column", "e.nulls", "rows"
    )


def null_counts_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([null_counts(n, df) for n, df in tables.items()])


def repeated_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL) and their difference.

    The distinct count groups by every column with map-side combining, so repeated copies are
    collapsed before the shuffle.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"),
    )


def repeated_rows_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([repeated_rows(n, df) for n, df in tables.items()])


def duplicate_count(df: DataFrame, column: str) -> DataFrame:
    """Rows that repeat an earlier row's value of ``column`` (NULL counts as a value)."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
    )


def value_shares(df: DataFrame, column: str, count_name: str = "count", share_name: str = "percent", scale: float = 100.0) -> DataFrame:
    """Rows per value of ``column`` (NULL included) and their share of all rows.

    The grouped result has one row per value, so the total is a window over that small result.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(column, count_name, (F.lit(scale) * F.col(count_name) / total).alias(share_name))
