"""Repeatable exact ranks without a global sort.

A split, a fold assignment or an undersample needs exact counts ("exactly ceil(0.3 n) rows")
and must not depend on partitioning or row order. Ranking all rows with one un-partitioned
window would put a whole class in one task. Instead each row gets a keyed hash; the top bits
of the hash pick one of ``buckets`` ordered buckets; the bucket sizes (a table of at most
groups x buckets rows) give every bucket its starting offset; and rows are ranked only inside
their bucket. Ranks then equal the order of ``(hash, id)`` within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import hash32

DEFAULT_BUCKETS = 4096


def hash_rank(
    df: DataFrame,
    id_col: str,
    seed: int,
    groups: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "_rank",
    size_col: str | None = "_group_size",
) -> DataFrame:
    """Add ``rank_col``: 0-based position of the row within its group in ``(hash, id)`` order,
    and ``size_col``: the number of rows in the group."""
    h = hash32(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))
    width = float(2**32) / buckets
    keyed = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") / F.lit(width)).cast("int"))
    counts = keyed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (group, bucket): bounded by the number of groups times ``buckets``.
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_n").over(Window.partitionBy(*groups))
    offsets = counts.select(*groups, "_b", F.coalesce(before, F.lit(0)).alias("_off"), total.alias("_tot"))
    joined = keyed.join(F.broadcast(offsets), [*groups, "_b"])
    within = F.row_number().over(Window.partitionBy(*groups, "_b").orderBy("_h", id_col)) - 1
    out = joined.withColumn(rank_col, (F.col("_off") + within).cast("bigint"))
    if size_col:
        out = out.withColumnRenamed("_tot", size_col)
    else:
        out = out.drop("_tot")
    return out.drop("_h", "_b", "_off")


def top_k_per_group(df: DataFrame, group: str, order: Sequence[str], k: int, position_col: str = "position", spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with 1-based positions.

    Rows are first cut to ``k`` per (group, hash slice), so no task sees more than its slice
    of a large group; the final ranking only sees ``k * spread`` rows per group.
    """
    slice_ = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(spread))
    w1 = Window.partitionBy(group, "_slice").orderBy(*order)
    pre = df.withColumn("_slice", slice_).withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn(position_col, F.row_number().over(w2)).filter(F.col(position_col) <= k).drop("_slice", "_r")
