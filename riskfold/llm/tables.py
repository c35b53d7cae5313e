"""Shared steps of the corpus operators: written intermediate tables, binary files, hot keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import work_dir

# Bytes "P*M\x18" and a zero length: an empty skippable Zstandard frame. Decoders ignore it, so
# it can stand between the pieces of any file made of Zstandard frames.
EMPTY_FRAME = "P*M\x18\0\0\0\0"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """The same rows, written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation of what led here.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, unique=True)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """The current state of an iterative job as a written table: each new state replaces the one before.

    A state is removed only after its successor is complete, and only this object's own tables are.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        self.path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        path = work_dir(self.spark, "llm", self.name, unique=True)
        df.write.parquet(path)
        if self.path:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)


def write_frames(df: DataFrame, name: str) -> str:
    """Write the binary column ``value`` as files, one per partition, rows in partition order.

    The pieces must be Zstandard frames: between them stands an empty skippable frame. Spark's
    own writer commits the files, so retried or speculative tasks leave no half-written ones.
    Returns the folder.
    """
    path = work_dir(df.sparkSession, "llm", name, unique=True)
    df.select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns path and content, one row per file that :func:`write_frames` wrote."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def join_spread(left: DataFrame, right: DataFrame, key: str, spread: Column, copies: int = 16) -> DataFrame:
    """Left join on ``key`` where a few keys may hold a large part of ``left``.

    ``right`` has at most one small row per key; it is copied ``copies`` times, and the rows of a
    key in ``left`` are dealt over the copies by ``spread``, so no task gets a whole hot key.
    """
    dealt = left.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(copies)).cast("int"))
    copied = right.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return dealt.join(copied, [key, "_part"], "left").drop("_part")


def bitmap_of(keys: DataFrame, bits: int) -> np.ndarray:
    """A bit array of fixed size (2**bits) with the bits of a long column's values set.

    Its only use is to skip work: a value whose bit is clear is surely absent. More values than
    bits make it less selective, never larger, so it may be broadcast whatever the input.
    """
    slots = keys.toDF("key").selectExpr(f"key & {(1 << bits) - 1} AS slot")
    rows = (
        slots.selectExpr("CAST(slot >> 6 AS INT) AS word", "shiftleft(1L, CAST(slot & 63 AS INT)) AS bit")
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def in_bitmap(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values.astype(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


class PerWorker:
    """An object that every Python worker builds once from a broadcast text and then keeps.

    Workers keep broadcast values from task to task; the object stays with the value, and with it
    whatever the object has learnt. Only the text is sent.
    """

    def __init__(self, spark: SparkSession, text: str, build) -> None:
        self.sent = spark.sparkContext.broadcast({"text": text})
        self.build = build

    def get(self):
        held = self.sent.value
        if "built" not in held:
            held["built"] = self.build(held["text"])
        return held["built"]
