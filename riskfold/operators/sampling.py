"""Splits, folds and class rebalancing: SMOTE, random undersampling, Tomek links and edited
nearest neighbours, and their combinations.

All draws come from keyed hashes of a seed and a row id, so the same input always gives the
same rows whatever the partitioning. Frames carry ``row_id`` (the applicant id for original
rows, fresh ids above the largest one for synthetic rows), ``synthetic``, the label and the
features. Class sizes are the only values collected; rows never leave the executors.

Synthetic rows: with ``s`` rows to add and ``m`` minority rows ranked by hash, minority row
``r`` seeds rows ``i = r, r + m, r + 2m, ... < s``; synthetic row ``i`` interpolates between
its seed ``x`` and the seed's ``q``-th nearest other minority row ``y`` as ``x + u * (y - x)``,
with ``q`` and ``u`` drawn from hashes of ``i``. Every minority row seeds ``floor(s / m)`` or
one more rows; the indices ``i`` are a distributed range, so the work spreads over tasks
however few minority rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.expressions import unit_hash
from riskfold.operators.neighbours import approximate_knn, is_vector, knn
from riskfold.operators.ranking import hash_rank

ROW_ID = "row_id"
SYNTHETIC = "synthetic"

# A minority class up to this many rows is broadcast to the tasks generating synthetic rows.
BROADCAST_ROWS = 200_000
# Neighbours that must share a row's label when nearest neighbours are edited.
EDITING_K = 3


def neighbours(df: DataFrame, id_col: str, features: Sequence[str], k: int, search: str = "exact") -> DataFrame:
    """k nearest other rows: exact search, or ``search="approximate"`` where most of them are
    enough (a few cells per row, with exact distances)."""
    if search == "approximate":
        return approximate_knn(df, id_col, features, k)
    if search != "exact":
        raise ValueError(f"unknown neighbour search {search!r}")
    return knn(df, id_col, features, k)


@dataclass(frozen=True)
class Classes:
    majority: int | None
    minority: int | None
    n_major: int
    n_minor: int
    max_id: int | None = None


def class_sizes(df: DataFrame, label: str) -> Classes:
    """Majority and minority label with their counts (the tie goes to the smaller label as
    majority), and the largest row id when the frame has one. One aggregate; one row per label."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if ROW_ID in df.columns:
        aggs.append(F.max(ROW_ID).alias("top"))
    rows = df.groupBy(label).agg(*aggs).collect()
    top = max((r["top"] for r in rows if ROW_ID in df.columns and r["top"] is not None), default=None)
    counts = sorted(((r[label], r["n"]) for r in rows if r[label] is not None), key=lambda t: (-t[1], t[0]))
    if not counts:
        return Classes(None, None, 0, 0, top)
    if len(counts) == 1:
        return Classes(counts[0][0], None, counts[0][1], 0, top)
    return Classes(counts[0][0], counts[-1][0], counts[0][1], counts[-1][1], top)


def with_row_ids(df: DataFrame, key: str) -> DataFrame:
    """Original rows: ``row_id`` = key, ``synthetic`` false, placed first."""
    return df.select(F.col(key).cast("bigint").alias(ROW_ID), "*", F.lit(False).alias(SYNTHETIC))


def train_valid_split(df: DataFrame, key: str, valid_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(valid_share * n)`` rows are 'valid', the first rows in
    ``(hash(seed, key), key)`` order; the rest are 'train'."""
    ranked = hash_rank(df, key, seed)
    cut = F.ceil(F.lit(valid_share) * F.col("_group_size") - F.lit(1e-9))
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, F.lit("valid")).otherwise(F.lit("train"))).drop("_rank", "_group_size")


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 4, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1: within each label, rows in hash order are dealt round-robin,
    so the folds' counts of each label differ by at most one."""
    ranked = hash_rank(df, key, seed + 1, groups=[label])
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(folds)).cast("int")).drop("_rank", "_group_size")


def keep_per_class(df: DataFrame, label: str, keep: dict, seed: int, id_col: str = ROW_ID) -> DataFrame:
    """Keep the first ``keep[c]`` rows of class ``c`` in hash order (all rows of classes not in
    ``keep``); drawn without replacement."""
    ranked = hash_rank(df, id_col, seed, groups=[label], size_col=None)
    cond = F.lit(True)
    for c, n in keep.items():
        cond = F.when(F.col(label) == F.lit(c), F.col("_rank") < F.lit(int(n))).otherwise(cond)
    return ranked.filter(cond).drop("_rank")


def random_undersample(df: DataFrame, label: str, seed: int = 42, id_col: str = ROW_ID) -> DataFrame:
    """Cut the majority class to the minority's size."""
    c = class_sizes(df, label)
    if c.minority is None:
        return df
    return keep_per_class(df, label, {c.majority: min(c.n_minor, c.n_major)}, seed, id_col)


def smote(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    ratio: float = 1.0,
    k: int = 5,
    seed: int = 42,
    classes: Classes | None = None,
    search: str = "exact",
) -> DataFrame:
    """``df`` plus ``floor(ratio * majority - minority)`` synthetic minority rows (none when
    that is not positive or the minority has fewer than two rows). ``features`` are number columns,
    or one array column."""
    c = classes or class_sizes(df, label)
    if c.minority is None or c.n_minor < 2:
        return df
    s = math.floor(ratio * c.n_major - c.n_minor + 1e-9)
    if s <= 0:
        return df
    m = c.n_minor
    k_eff = min(k, m - 1)
    max_id = c.max_id if c.max_id is not None else df.agg(F.max(ROW_ID)).collect()[0][0]
    # Read three times below (search, seeds, partners): cut its lineage once.
    minority = df.filter(F.col(label) == F.lit(c.minority)).select(ROW_ID, *features).checkpoint(eager=True)
    nn = neighbours(minority, ROW_ID, features, k_eff, search).checkpoint(eager=True)
    ranked = hash_rank(minority, ROW_ID, seed + 2, size_col=None).select(ROW_ID, "_rank")
    # Synthetic row i is seeded by the minority row ranked i mod m. The indices come from a
    # distributed range, so a small minority with many rows to add never loads one task; the
    # minority side (one row per minority row, or k for the neighbour lists) is broadcast only
    # when the class is below a fixed size.
    small = m <= BROADCAST_ROWS
    side = F.broadcast if small else (lambda x: x)
    spark = df.sparkSession
    parts = max(1, min(spark.sparkContext.defaultParallelism * 4, -(-s // 50_000)))
    idx = spark.range(0, s, numPartitions=parts).select(F.col("id").alias("_i"), (F.col("id") % F.lit(m)).alias("_rank"))
    seeds = idx.join(side(ranked), "_rank")
    seeds = seeds.withColumn("rank", (F.floor(unit_hash(F.col("_i"), F.lit("neighbour"), seed=seed) * F.lit(k_eff)) + 1).cast("int"))
    seeds = seeds.withColumn("_u", unit_hash(F.col("_i"), F.lit("gap"), seed=seed))
    with_nb = seeds.join(side(nn.select(ROW_ID, "rank", "neighbour_id")), [ROW_ID, "rank"])
    x = minority.select(F.col(ROW_ID), *[F.col(f).alias(f"_x_{f}") for f in features])
    y = minority.select(F.col(ROW_ID).alias("neighbour_id"), *[F.col(f).alias(f"_y_{f}") for f in features])
    joined = with_nb.join(side(x), ROW_ID).join(side(y), "neighbour_id")
    synth_cols = {
        ROW_ID: (F.lit(max_id + 1) + F.col("_i")).cast("bigint"),
        label: F.lit(c.minority).cast(df.schema[label].dataType),
        SYNTHETIC: F.lit(True),
    }
    out_cols = []
    for name in df.columns:
        if name in synth_cols:
            out_cols.append(synth_cols[name].alias(name))
        elif name in features:
            xv = F.col(f"_x_{name}")
            between = lambda a, b: a + F.col("_u") * (b - a)
            yv = F.col(f"_y_{name}")
            out_cols.append((F.zip_with(xv, yv, between) if is_vector(df, features) else between(xv, yv)).alias(name))
        else:
            out_cols.append(F.lit(None).cast(df.schema[name].dataType).alias(name))
    return df.unionByName(joined.select(*out_cols))


def smote_then_undersample(df: DataFrame, label: str, features: Sequence[str], ratio: float = 0.5, k: int = 5, seed: int = 42, search: str = "exact") -> DataFrame:
    """Oversample the minority to ``ratio`` of the majority, then keep as many original majority
    rows as there are minority rows (original and synthetic)."""
    c = class_sizes(df, label)
    over = smote(df, label, features, ratio, k, seed, classes=c, search=search)
    if c.minority is None:
        return over
    s = max(0, math.floor(ratio * c.n_major - c.n_minor + 1e-9)) if c.n_minor >= 2 else 0
    return keep_per_class(over, label, {c.majority: min(c.n_major, c.n_minor + s)}, seed + 3)


def nearest_rows(df: DataFrame, features: Sequence[str], k: int, id_col: str = ROW_ID, search: str = "exact") -> DataFrame:
    """``(id, rank, neighbour_id)`` of each row's ``k`` nearest other rows, searched once however often they are read."""
    return neighbours(df.select(id_col, *features), id_col, features, k, search).select(id_col, "rank", "neighbour_id").checkpoint(eager=True)


def tomek_flags(
    df: DataFrame, label: str, features: Sequence[str], id_col: str = ROW_ID, search: str = "exact", nearest: DataFrame | None = None
) -> DataFrame:
    """Add ``kept``: false for both rows of every mutual-nearest pair with different labels.
    ``nearest``, when known, are the rows' :func:`nearest_rows` for any ``k``."""
    nn = (nearest or nearest_rows(df, features, 1, id_col, search)).where("rank = 1").drop("rank")
    labels = df.select(id_col, label)
    a = nn.join(labels, id_col)
    b = nn.select(F.col(id_col).alias("_b"), F.col("neighbour_id").alias("_b_nb")).join(
        labels.select(F.col(id_col).alias("_b"), F.col(label).alias("_b_label")), "_b"
    )
    linked = a.join(b, (F.col("neighbour_id") == F.col("_b")) & (F.col("_b_nb") == F.col(id_col))).filter(
        F.col(label) != F.col("_b_label")
    )
    gone = linked.select(id_col).distinct().withColumn("_gone", F.lit(True))
    return df.join(gone, id_col, "left").withColumn("kept", F.col("_gone").isNull()).drop("_gone")


def edited_flags(
    df: DataFrame, label: str, features: Sequence[str], k: int = EDITING_K, id_col: str = ROW_ID, search: str = "exact", nearest: DataFrame | None = None
) -> DataFrame:
    """Add ``kept``: true when every one of the row's ``k`` nearest other rows has its label.
    ``nearest``, when known, are the rows' :func:`nearest_rows` for at least this ``k``."""
    nn = (nearest or nearest_rows(df, features, k, id_col, search)).where(F.col("rank") <= k).drop("rank")
    labels = df.select(id_col, label)
    nb_labels = labels.select(F.col(id_col).alias("neighbour_id"), F.col(label).alias("_nb_label"))
    votes = nn.join(nb_labels, "neighbour_id").join(labels, id_col).groupBy(id_col).agg(
        F.bool_and(F.col("_nb_label") == F.col(label)).alias("_agree")
    )
    return df.join(votes, id_col, "left").withColumn("kept", F.coalesce(F.col("_agree"), F.lit(True))).drop("_agree")


def smote_tomek(df: DataFrame, label: str, features: Sequence[str], k: int = 5, seed: int = 42, search: str = "exact") -> DataFrame:
    """SMOTE up to one-to-one, then flag the Tomek links of the combined rows."""
    combined = smote(df, label, features, 1.0, k, seed, search=search).checkpoint(eager=True)
    return tomek_flags(combined, label, features, search=search)


def smote_enn(df: DataFrame, label: str, features: Sequence[str], k: int = 5, seed: int = 42, search: str = "exact") -> DataFrame:
    """SMOTE up to one-to-one, then flag rows whose three nearest neighbours disagree."""
    combined = smote(df, label, features, 1.0, k, seed, search=search).checkpoint(eager=True)
    return edited_flags(combined, label, features, search=search)


def smote_cleaned(df: DataFrame, label: str, features: Sequence[str], k: int = 5, seed: int = 42, search: str = "exact") -> dict[str, DataFrame]:
    """The rows that :func:`smote_tomek` and :func:`smote_enn` keep, by sampler name. Both clean the same
    combined rows, so these are made once and one neighbour search serves both."""
    combined = smote(df, label, features, 1.0, k, seed, search=search).checkpoint(eager=True)
    nearest = nearest_rows(combined, features, EDITING_K, search=search)
    flagged = {"smote_tomek": tomek_flags(combined, label, features, nearest=nearest), "smote_enn": edited_flags(combined, label, features, nearest=nearest)}
    return {how: rows.filter("kept").drop("kept") for how, rows in flagged.items()}


# Sampler names used by the model runs.
SAMPLERS = ("smote_undersample", "smote_tomek", "smote_enn", "none")


def resample(df: DataFrame, how: str, label: str, features: Sequence[str], seed: int = 42, search: str = "exact") -> DataFrame:
    """The rows a model is fitted on after the named rebalancing (unknown names use the
    default, oversampling then undersampling)."""
    if how == "none":
        return df
    if how == "smote_tomek":
        return smote_tomek(df, label, features, seed=seed, search=search).filter("kept").drop("kept")
    if how == "smote_enn":
        return smote_enn(df, label, features, seed=seed, search=search).filter("kept").drop("kept")
    return smote_then_undersample(df, label, features, seed=seed, search=search)
