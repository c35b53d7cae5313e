"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document's set is its distinct shingles of ``width`` words. Two documents are linked when
their sets' Jaccard similarity reaches ``percent`` / 100; the components of these links are the
groups of near duplicates.

1. Equal sets are merged first, so a text delivered a million times is one node.
2. Each set gets ``CHUNKS * CHUNK`` MinHash values of 16 bits. Signatures that differ in fewer
   than ``2 * CHUNKS`` values have, by the pigeonhole principle, a chunk with at most one
   differing value; each chunk is therefore emitted once for every value left out, and any
   such pair meets under an equal key.
3. In each key's bucket all sets are checked against one central set only (the one that shares
   most with others). This joins a group of copies with as many checks as it has members.
4. Buckets that still hold several components may hide links between members that are not
   linked to the centre. Their sets are compared by an exact prefix join: ordered by rarity, two
   sets that overlap enough share one of their first few shingles. Only pairs from different
   components are checked.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.graph import components
from riskfold.llm.tables import bitmap_of, in_bitmap, join_spread, table, written
from riskfold.llm.words import WordHasher, mix, slices

CHUNKS, CHUNK = 7, 5
BITMAP_BITS = 26
SIZE_STEP = 1.05


def _text_sets(texts: pa.Array, width: int):
    """(row, sorted distinct shingle hashes) of each text; texts with fewer words are one shingle."""
    hasher = WordHasher()
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for row, data, offsets in slices(texts):
        words, starts = hasher.hashes(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        for i in range(len(offsets) - 1):
            w = words[bounds[i] : bounds[i + 1]]
            if len(w) >= width:
                n = len(w) - width + 1
                w = mix(sum(w[j : n + j] * factors[j] for j in range(width)))
            elif len(w):
                w = mix(np.sum(w * factors[: len(w)], keepdims=True) + np.uint64(len(w)))
            yield row + i, np.unique(w)


def _fingerprint(s: np.ndarray) -> np.int64:
    return np.sum(mix(s ^ np.uint64(len(s))), dtype=np.uint64).astype(np.int64)


def _signature_keys(s: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per chunk and left-out value."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(s), 4096):
        low = np.minimum(low, (factors[:, None] * s[None, at : at + 4096]).min(axis=1))
    values = ((low >> np.uint64(24)) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK)
    keys = np.empty((CHUNKS, CHUNK), np.uint64)
    for out in range(CHUNK):
        kept = np.delete(values, out, axis=1)
        keys[:, out] = kept[:, 0] | kept[:, 1] << np.uint64(16) | kept[:, 2] << np.uint64(32) | kept[:, 3] << np.uint64(48)
    return mix(keys.ravel() + mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64))).view(np.int64)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, content (hash of the text), n_shingles, the set's fingerprint (null if empty) and signature keys."""

    def run(batches):
        factors = mix(np.arange(101, 101 + CHUNKS * CHUNK, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            sizes, prints, keys = [], [], []
            for _, s in _text_sets(batch.column(1), width):
                sizes.append(len(s))
                prints.append(_fingerprint(s) if len(s) else None)
                keys.append(_signature_keys(s, factors) if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "content", "n_shingles", "node", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content")).mapInArrow(run, "doc_id long, content long, n_shingles long, node long, keys array<long>")


def shingle_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full sets (node, shingles) of the nodes in ``wanted`` (node, doc_id)."""
    chosen = documents.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select(F.xxhash64("doc_id")), BITMAP_BITS))

    def run(batches):
        for batch in batches:
            hit = pa.array(in_bitmap(chosen.value, batch.column(2).to_numpy(zero_copy_only=False)))
            batch = batch.filter(hit)
            sets = [s for _, s in _text_sets(batch.column(1), width)]
            nodes = [_fingerprint(s) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "node", "shingles"])

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.col("doc_id").cast("long")).alias("slot"))
    found = rows.mapInArrow(run, "doc_id long, node long, shingles array<long>")
    return found.join(wanted, ["node", "doc_id"], "left_semi").dropDuplicates(["node"]).select("node", "shingles")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose full sets are similar enough."""
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a")
    both = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    return both.where(common * (100 + percent) >= percent * (F.size("in_a") + F.size("in_b"))).select(*pairs.columns)


def _prefix_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, node): any two sets similar enough share a key.

    Sets of sizes m and n must share percent * (m + n) / (100 + percent) shingles, so in any common
    order they share one of the first ``size - overlap + 1``. The order puts rare shingles first.
    Keys name the two sets' size classes, which keeps the prefixes as short as the sizes allow.
    """
    one = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    ranked = one.join(one.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
    longest = F.greatest(F.lit(1), (F.col("n") - F.ceil(F.col("n") * (percent / 100) - 1e-6) + 1).cast("int"))
    firsts = ranked.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("order")).select("node", "n", F.slice("order", 1, longest).alias("order"))
    size_class = lambda x: F.floor(F.log(x) / math.log(SIZE_STEP) + 1e-9).cast("int")
    smallest = F.ceil(F.col("n") * (percent / 100) - 1e-6)
    classes = F.sequence(size_class(smallest.cast("double")), size_class(F.col("n") * (100 / percent) + 1e-6))
    least = F.greatest(smallest.cast("double"), F.pow(F.lit(SIZE_STEP), F.col("other")) - 1e-6)
    overlap = F.ceil((F.col("n") + least) * (percent / (100 + percent)) - 1e-6)
    reach = F.greatest(F.lit(1), (F.col("n") - overlap + 1).cast("int"))
    spread = firsts.select("*", size_class(F.col("n").cast("double")).alias("own"), F.explode(classes).alias("other"))
    return spread.select("node", "own", "other", F.explode(F.slice("order", 1, reach)).alias("first")).select(
        F.xxhash64("first.shingle", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "node", (F.col("own") > F.col("other")).alias("upper"), (F.col("own") == F.col("other")).alias("level")
    )


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The result of :func:`group_near_duplicates` with content, the hash of each row's text."""
    sig = written(signatures(documents, width), "signatures")
    nodes = sig.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys"))
    nodes = written(nodes, "distinct-sets")

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(keyed.join(sizes, "key"), "shared-keys")
    sets = written(shingle_sets(documents, nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "doc_id"), width), "shingle-sets")

    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    centres = shared.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre")).select("key", F.col("centre.node").alias("a"))
    stars = join_spread(shared, centres, "key", F.col("node")).select("a", F.col("node").alias("b")).where("a <> b").distinct()
    member = components(confirmed(stars, sets, percent))

    labelled = written(shared.join(member, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")), "labelled-keys")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    open_nodes = labelled.join(mixed, "key", "left_semi").select("node", "component").distinct()
    open_sets = sets.join(open_nodes, "node", "left_semi")
    prefix = written(_prefix_keys(open_sets, percent).join(open_nodes, "node"), "prefix-keys")
    several = prefix.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    rest = written(prefix.join(several, "key", "left_semi"), "open-keys")
    left, right = (rest.select("key", F.col("node").alias(n), F.col("component").alias(f"{n}_component"), F.col("upper").alias(f"{n}_upper"), "level") for n in "ab")
    across = left.join(right, ["key", "level"]).where("a_component < b_component AND (level OR a_upper <> b_upper)").select("a", "b", "a_component", "b_component").distinct()
    merged = components(confirmed(across, sets, percent).select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))

    groups = nodes.select("node", "doc_id").join(member, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("part"))
    groups = join_spread(groups, merged.withColumnRenamed("node", "part"), "part", F.col("node")).select("node", "doc_id", F.coalesce("component", "part").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = join_spread(groups, lowest, "component", F.col("node")).select("node", "component_id")
    result = join_spread(sig.select("doc_id", "content", "n_shingles", "node"), groups, "node", F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "content", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def group_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Columns doc_id, n_shingles, component_id, kept for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks that document.
    Texts that are null or have no word have no shingles and link with nothing. Rows that repeat
    a doc_id are judged each by their text; rows without a doc_id stay unlinked, have no component_id and are
    kept. Other columns of the input are ignored.
    """
    return _grouped(documents, width, percent).drop("content")


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows that :func:`group_near_duplicates` keeps, with all their columns.

    A row is known by its doc_id and text, on which alone the verdict depends; so rows without a
    doc_id stay, and of rows that repeat one only those go whose own text is a near duplicate.
    """
    kept = _grouped(documents, width, percent).where("kept").select(F.col("doc_id").alias("_id"), F.col("content").alias("_content")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(documents["text"]) == kept["_content"]), "left_semi")


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table on shingles of four words."""
    return group_near_duplicates(table(spark, root, "documents"), width=4)
