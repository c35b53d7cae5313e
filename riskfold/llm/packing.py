"""Packing of documents into training batches with optimal length buckets.

All documents of a batch are padded to the bound of their length bucket. The bounds come from a
dynamic program over the histogram of all lengths, which minimises the padding in total. Inside
a bucket, batches take as many documents as the token budget holds at that length.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import PerWorker, table, written
from riskfold.llm.token_index import SLICE_ROWS, CachedTokenizer

BUCKETS = 12
TOKEN_BUDGET = 65_536
FINE_LENGTHS = 256
GROUP_DOCUMENTS = 20_000
# Less than token shards keep: a worker holds a whole batch of texts beside the cache.
CACHED_CHARACTERS = 8_000_000


def length_bin(n: Column) -> Column:
    """Lengths below FINE_LENGTHS exactly; above, FINE_LENGTHS / 2 bins for every doubling."""
    shift = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(n, F.lit(1)) + 0.5)).cast("int") + 1 - int(np.log2(FINE_LENGTHS)))
    return F.struct(shift.alias("shift"), F.floor(n / F.pow(F.lit(2.0), shift)).cast("long").alias("step"))


def optimal_bounds(histogram: pd.DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``histogram`` has one row per bin in ascending order: longest (length) and documents.
    """
    longest = histogram["longest"].to_numpy(np.float64)
    upto = np.r_[0.0, np.cumsum(histogram["documents"].to_numpy(np.float64))]
    n = len(longest)
    # padded[j]: tokens after padding when the first j bins are covered; the text's own tokens are a constant.
    padded = np.r_[0.0, np.full(n, np.inf)]
    choices = []
    for _ in range(min(buckets, n)):
        best, choice = np.r_[0.0, np.full(n, np.inf)], np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            cost = padded[:j] + (upto[j] - upto[:j]) * longest[j - 1]
            choice[j] = np.argmin(cost)
            best[j] = cost[choice[j]]
        padded = best
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        bounds.append(int(longest[j - 1]))
        j = int(choice[j])
    return sorted(bounds)


def pack_batches(documents: DataFrame, length: str = "n_tokens", buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add bucket (padded length), batch (id) and slot (place in the batch) to every row.

    A document longer than the budget is a batch of its own; nothing is cut or dropped. A null
    length counts as 0. Each bucket is dealt to groups by a hash of its rows, so no task orders a whole
    bucket; only the last batch of a group may be short. Existing columns of these names are replaced.
    """
    rows = documents.drop("bucket", "batch", "slot").withColumn(length, F.coalesce(F.col(length), F.lit(0)).cast("long"))
    histogram = rows.groupBy(length_bin(F.col(length)).alias("bin")).agg(F.max(length).alias("longest"), F.count("*").alias("documents"))
    histogram = histogram.select("longest", "documents").toPandas().sort_values("longest")
    bounds = optimal_bounds(histogram, buckets) or [0]
    held = histogram.groupby(np.searchsorted(bounds, histogram["longest"]))["documents"].sum()
    bucket, groups, room = F.lit(bounds[-1]), F.lit(1), F.lit(1)
    for i in reversed(range(len(bounds))):
        fits = F.col(length) <= bounds[i]
        bucket = F.when(fits, bounds[i]).otherwise(bucket)
        groups = F.when(fits, int(-(-held.get(i, 1) // GROUP_DOCUMENTS))).otherwise(groups)
        room = F.when(fits, max(1, token_budget // max(1, bounds[i]))).otherwise(room)
    columns = [F.col(f"`{c}`") for c in rows.columns]
    group = F.pmod(F.xxhash64(*columns), groups.cast("long"))
    dealt = rows.select(F.struct(*columns).alias("own"), bucket.cast("long").alias("bucket"), group.alias("group"), room.alias("room"))
    order = [F.col(f"own.`{c}`") for c, kind in rows.dtypes if not kind.startswith("map")]
    placed = dealt.withColumn("place", F.row_number().over(Window.partitionBy("bucket", "group").orderBy(*order)) - 1)
    batch = F.concat_ws("-", "bucket", "group", F.floor(F.col("place") / F.col("room")).cast("long"))
    return placed.select("own.*", "bucket", batch.alias("batch"), (F.col("place") % F.col("room")).cast("int").alias("slot"))


def with_token_counts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add n_tokens to every row: the tokenizer's ids of its whole text, without an end mark; a null text has none."""
    with open(tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as lines:
        tokenizer = PerWorker(documents.sparkSession, lines.read(), lambda definition: CachedTokenizer(definition, counts=True, cached_characters=CACHED_CHARACTERS))

    def count(texts: pd.Series) -> pd.Series:
        parts = [tokenizer.get().lengths(pa.array(texts.iloc[at : at + SLICE_ROWS], pa.large_string())) for at in range(0, len(texts), SLICE_ROWS)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="int64")

    return documents.withColumn("n_tokens", F.pandas_udf(count, "long")(F.coalesce("text", F.lit(""))))


def pack_batches_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    lengths = with_token_counts(table(spark, root, "documents").select("doc_id", "text"), tokenizer_path).drop("text")
    return pack_batches(written(lengths, "lengths"))
