"""Deliveries of headed CSV files whose column orders differ.

The files of a table are parsed once, into a staged table of text fields. Each record's values then
go to the columns that its own file's header names, one type is settled per column over all files,
and records with too few or too many fields are set aside.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import run_concurrently, work_dir
from riskfold.sources.csv import CSV_OPTIONS
from riskfold.sources.tables import FEATURE_TABLES, table_path

_WHOLE = "^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NOT_FINITE = "^([+-]?(?i:inf|infinity)|(?i:nan))$"


def _stage(spark: SparkSession, path: str, encoding: str, multi_line: bool) -> DataFrame:
    """Every record with its fields as text: file, place (its order in the file), fields, broken.

    An empty field is null and a quoted empty field is an empty text. ``broken`` is the whole record
    where its number of fields is not that of the first file's header.
    """
    # The parser gives quoted empty fields this value, which no delivered text holds.
    empty = uuid.uuid4().hex
    reader = spark.read.options(**CSV_OPTIONS | {"header": "false", "encoding": encoding, "multiLine": str(multi_line).lower(), "emptyValue": empty})
    names = [f"c{i}" for i in range(len(reader.csv(path).columns))]
    schema = ", ".join(f"{c} string" for c in [*names, "broken"])
    records = reader.options(columnNameOfCorruptRecord="broken", columnPruning="false").schema(schema).csv(path)
    staged = records.select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
        F.array(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in names]).alias("fields"),
        "broken",
    )
    out = work_dir(spark, "deliveries", "staged", unique=True)
    staged.write.parquet(out)
    return spark.read.schema(staged.schema).parquet(out)


def _as_type(text: Column, kind: str) -> Column:
    return text if kind == "string" else text.cast(kind)


def settle_types(values: DataFrame, names: Sequence[str]) -> list[tuple[str, str, int]]:
    """(column, type, non-null values) for the array column ``values`` holding the columns ``names``.

    A column is bigint if every value is a whole number in its range, written without a point or
    exponent, double if every value is a number (infinities and NaN are) or there is none, else string.
    """
    value = F.col("value")
    whole = value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()
    found = (
        values.select(F.posexplode("values").alias("at", "value")).where("value IS NOT NULL")
        .groupBy("at").agg(F.count("*").alias("filled"), F.count_if(whole).alias("whole"), F.count_if(value.rlike(_NUMBER) | value.rlike(_NOT_FINITE)).alias("numbers"))
    )
    counts = {r.at: r for r in found.collect()}
    out = []
    for i, name in enumerate(names):
        r = counts.get(i)
        kind = "double" if r is None else "bigint" if r.whole == r.filled else "double" if r.numbers == r.filled else "string"
        out.append((name, kind, r.filled if r else 0))
    return out


def accept_files(
    spark: SparkSession, path: str, table: str, broken: str, columns: Sequence[str] | None = None, encoding: str = "UTF-8", multi_line: bool = True
) -> tuple[list[tuple[str, str, int]], int]:
    """Read the CSV files under ``path`` and write their rows to ``table``, their broken records to ``broken``.

    Returns (column, type, non-null values) per column and the number of broken records. All files
    must have the same columns, in any order; another header raises ValueError. ``columns`` keeps only
    those columns. Without ``multi_line``, no text may hold a line break, and large files are read in parts.
    """
    staged = _stage(spark, path, encoding, multi_line)
    # One row per file; the first record of a file is its header.
    headers = staged.groupBy("file").agg(F.min_by(F.struct("fields", "broken"), "place").alias("header"), F.min("place").alias("place"))
    headers = headers.select("file", "place", "header.*")
    first = headers.where("broken IS NULL").orderBy("file").first()
    names = first["fields"] if first else []
    same = F.col("broken").isNull() & (F.array_sort("fields") == F.array(*map(F.lit, sorted(names))))
    other = headers.where(~F.coalesce(same, F.lit(False))).select("file").first()
    if other:
        raise ValueError(f"the header of {other['file']} does not name the columns of the other files")
    wanted = list(columns or names)
    if unknown := set(wanted) - set(names):
        raise ValueError(f"the files have no columns {sorted(unknown)}")

    places = headers.select("file", F.col("place").alias("header_place"), F.array(*[F.array_position("fields", F.lit(c)) for c in wanted]).alias("at"))
    records = staged.join(F.broadcast(places), "file").where("place != header_place")
    rows = records.where("broken IS NULL").select(F.transform("at", lambda i: F.element_at("fields", i.cast("int"))).alias("values"))
    types = settle_types(rows, wanted)
    rows.select(*[_as_type(F.col("values")[i], kind).alias(name) for i, (name, kind, _) in enumerate(types)]).write.parquet(table)
    records.where("broken IS NOT NULL").select("file", F.col("broken").alias("record")).write.parquet(broken)
    return types, spark.read.schema("file string, record string").parquet(broken).count()


def accept_delivery(
    spark: SparkSession, files: str, out: str | None = None, tables: Sequence[str] = FEATURE_TABLES, columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Take in a delivery with one folder of CSV files per table; a row per table and column.

    The rows go to ``tables`` under the output folder, which can then be given to every job, and the
    broken records with their files' names to ``broken``. ``columns`` names the columns to keep of a table.
    """
    out = out or work_dir(spark, "deliveries", "accepted", unique=True)

    def accept(name: str) -> list[tuple]:
        types, broken = accept_files(spark, f"{files}/{name}", table_path(f"{out}/tables", name), table_path(f"{out}/broken", name), (columns or {}).get(name))
        return [(name, *found, broken) for found in types]

    found = run_concurrently([lambda name=name: accept(name) for name in tables], threads=4)
    return spark.createDataFrame([row for rows in found for row in rows], "table_name string, column_name string, type string, filled bigint, broken bigint")
