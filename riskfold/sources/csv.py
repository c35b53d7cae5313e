"""Headed CSV files: typed reads, inferred reads with spreadsheet-style missing markers, and
writes that round-trip NULLs, empty strings, infinities and awkward text.

Inferring types with Spark's ``inferSchema`` turns a numeric column holding ``NA`` or ``inf``
into a string column. The inferred read here loads text, nulls the missing markers, and
decides every column's type in one aggregate (the share of values that parse as integers or
as doubles), then casts in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty string is written quoted (``""``) and an unquoted empty field is NULL. On reading,
# a quoted empty field first becomes a private marker, so it is not taken for NULL. Text that
# begins with the marker is written with one more in front; reading removes one from both.
_EMPTY_MARK = "\u0001"
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}

# Text that pandas' CSV reader takes for a missing value by default.
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Text read as positive and negative infinity in numeric columns.
POSITIVE_INFINITY = ["inf", "+inf", "Inf", "+Inf", "INF", "+INF", "infinity", "+infinity", "Infinity", "+Infinity"]
NEGATIVE_INFINITY = ["-inf", "-Inf", "-INF", "-infinity", "-Infinity"]

# Character sets outside Spark's default list, which need the legacy Java charset switch.
_LEGACY_CHARSETS = {"cp1252", "windows-1252", "latin1", "iso-8859-1"}


def _charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower() in _LEGACY_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """A headed CSV folder with no index column; NULL is an empty field, an empty string is
    ``""``, infinities are spelled out, surrounding blanks are kept."""
    _charset(df.sparkSession, encoding)
    df = df.select(*[
        F.when(F.col(f"`{f.name}`").startswith(_EMPTY_MARK), F.concat(F.lit(_EMPTY_MARK), F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])
    df.write.options(**{**CSV_WRITE_OPTIONS, "encoding": encoding}).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a folder written by :func:`write_csv` with an explicit schema."""
    _charset(spark, encoding)
    df = spark.read.options(**{**CSV_READ_OPTIONS, "encoding": encoding}).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f"`{f.name}`").startswith(_EMPTY_MARK), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in schema.fields
    ])


def _as_double(c: Column) -> Column:
    return (
        F.when(c.isin(POSITIVE_INFINITY), F.lit(float("inf")))
        .when(c.isin(NEGATIVE_INFINITY), F.lit(float("-inf")))
        .otherwise(c.try_cast("double"))
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    columns: Sequence[str] | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read a headed CSV with a type per column: bigint when every present value is an
    integer, double when every present value is a number (infinities included), else string.
    Missing markers become NULL in every column; ``columns`` keeps only those columns."""
    _charset(spark, encoding)
    raw = spark.read.options(header="true", quote='"', escape='"', multiLine="true", encoding=encoding).option("inferSchema", "false").csv(path)
    if columns:
        raw = raw.select(*columns)
    cleaned = raw.select(*[F.when(~F.col(f"`{c}`").isin(list(missing)), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    stats = cleaned.agg(*[
        x
        for c in cleaned.columns
        for x in (
            F.count(F.col(f"`{c}`")).alias(f"{c}__n"),
            F.count(F.col(f"`{c}`").try_cast("bigint")).alias(f"{c}__i"),
            F.count(_as_double(F.col(f"`{c}`"))).alias(f"{c}__d"),
        )
    ]).collect()[0]
    out = []
    for c in cleaned.columns:
        n, i, d = stats[f"{c}__n"], stats[f"{c}__i"], stats[f"{c}__d"]
        col = F.col(f"`{c}`")
        if n and i == n:
            out.append(col.try_cast("bigint").alias(c))
        elif n and d == n:
            out.append(_as_double(col).alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(*out)


def read_csv_head(spark: SparkSession, path: str, n: int, order_by: Sequence[str], **kwargs) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n; a bare limit would depend on
    how the file was split)."""
    return read_csv_inferred(spark, path, **kwargs).orderBy(*order_by).limit(n)
