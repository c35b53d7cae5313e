"""Near-duplicate lines across documents by a join of deletion neighbourhoods.

Two lines are near duplicates when they are equal or one word was replaced, added or left out
(A-Z count as a-z, white space does not matter). In short lines one word changes what is said, so
those must be equal. Every longer line emits the hash of each variant with one word deleted. Lines with an equal variant from the same place differ in that word; a variant
equal to a whole line means that one word was added. The place is part of the key, so the join
itself confirms the distance. A line is removed when an earlier document has a near duplicate.

One edit leaves the first or the second half of a line as it was. Variants are therefore only
made for lines that share a half with a different line; a bit map of fixed size tells which.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.quality import without_lines
from riskfold.llm.tables import bitmap_of, in_bitmap, join_spread, table, written
from riskfold.llm.words import WordHasher, mix, slices

MIN_WORDS = 8
BITMAP_BITS = 26
_U = np.uint64


class _Lines:
    """The lines of a slice of texts with at least ``min_words`` words, and hashes of their parts."""

    def __init__(self, hasher: WordHasher, data: np.ndarray, offsets: np.ndarray, min_words: int) -> None:
        words, starts = hasher.hashes(data, offsets)
        breaks = np.flatnonzero(data == 10)
        # Every text and every line break begins a line.
        edges = np.sort(np.r_[offsets[:-1], breaks + 1])
        bounds = np.searchsorted(starts, np.r_[edges, len(data)])
        text = np.searchsorted(offsets, edges, "right") - 1
        # An edge at the start of an empty text belongs to that text, not to a later one at the same byte.
        number = np.searchsorted(breaks, edges - 1, "right") - np.searchsorted(breaks, offsets[np.minimum(text, len(offsets) - 2)])
        size = np.diff(bounds)
        keep = size >= min_words
        self.text, self.number, self.first, self.size = text[keep], number[keep], bounds[:-1][keep], size[keep]
        hasher._grow(len(words) + 1)
        self.up, self.down = hasher.up, hasher.down
        self.total = np.r_[_U(0), np.cumsum(words * self.up[: len(words)], dtype=np.uint64)]

    def part(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words from start to stop, whatever stands around them."""
        return (self.total[stop] - self.total[start]) * self.down[start]

    def whole(self) -> np.ndarray:
        return mix(self.part(self.first, self.first + self.size) + self.size.astype(np.uint64))

    def halves(self) -> np.ndarray:
        """Four keys a line. Lines one edit apart share a first or last half in one of two lengths."""
        last = self.first + self.size
        keys = []
        for half in (self.size // 2, (self.size + 1) // 2):
            length = half.astype(np.uint64) * _U(2)
            keys += [mix(self.part(self.first, self.first + half) ^ mix(length)), mix(self.part(last - half, last) ^ mix(length + _U(1)))]
        return np.stack(keys, axis=1)

    def variants(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of line i without each of its words; and the same bound to the word's place."""
        first, size = int(self.first[i]), int(self.size[i])
        at = np.arange(first, first + size)
        rest = self.part(np.full(size, first), at) + self.part(at + 1, np.full(size, first + size)) * self.up[: size]
        return mix(rest + _U(size - 1)), mix(mix(rest + _U(size)) ^ mix(np.arange(1, size + 1, dtype=np.uint64)))


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _line_table(rows: DataFrame, min_words: int) -> DataFrame:
    """Per line with a word: doc_id, line, whole, halves, and whether the document has the line before.

    Lines with fewer than ``min_words`` words have no halves.
    """

    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in slices(batch.column(1)):
                lines = _Lines(hasher, data, offsets, 1)
                whole, halves = lines.whole(), lines.halves()
                long = lines.size >= min_words
                seen = np.ones(len(whole), bool)
                seen[np.unique(np.stack([lines.text.astype(np.uint64), whole]), axis=1, return_index=True)[1]] = False
                halves = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(4 * long)].astype(np.int32)), _signed(halves[long].ravel()))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(lines.text + row)), pa.array(lines.number.astype(np.int32)), _signed(whole), halves, pa.array(seen)], ["doc_id", "line", "whole", "halves", "again"])

    return rows.mapInArrow(run, "doc_id long, line int, whole long, halves array<long>, again boolean")


def _neighbourhoods(rows: DataFrame, shared_halves: DataFrame, min_words: int) -> DataFrame:
    """(whole, shorter, replaced): the variants of each line that shares a half with another line."""
    chosen = rows.sparkSession.sparkContext.broadcast(bitmap_of(shared_halves, BITMAP_BITS))

    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            for _, data, offsets in slices(batch.column(1)):
                lines = _Lines(hasher, data, offsets, min_words)
                whole = lines.whole()
                hit = np.flatnonzero(in_bitmap(chosen.value, lines.halves()).any(axis=1))
                hit = hit[np.unique(whole[hit], return_index=True)[1]]
                made = [lines.variants(i) for i in hit]
                lists = [pa.array([m[k].view(np.int64) for m in made], pa.list_(pa.int64())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([_signed(whole[hit]), *lists], ["whole", "shorter", "replaced"])

    return rows.mapInArrow(run, "whole long, shorter array<long>, replaced array<long>").dropDuplicates(["whole"])


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, lines): numbers of the lines that an earlier document, or an earlier line of the
    same document, has already. Documents without such lines are absent."""
    rows = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    lines = written(_line_table(rows, min_words), "lines")
    firsts = written(lines.where("NOT again").groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "distinct-lines")

    halves = lines.select(F.explode("halves").alias("key"), "whole").groupBy("key").agg(F.min("whole").alias("a"), F.max("whole").alias("b"))
    near = written(_neighbourhoods(rows, halves.where("a <> b").select("key"), min_words).join(firsts.select("whole", "first"), "whole"), "neighbourhoods")
    replaced = near.select("whole", "first", F.explode("replaced").alias("key"))
    earliest = replaced.groupBy("key").agg(F.min("first").alias("low"), F.count("*").alias("n")).where("n > 1").select("key", "low")
    by_place = join_spread(replaced, earliest, "key", F.col("whole")).where("low IS NOT NULL").select("whole", "low")
    longer = near.select(F.col("whole").alias("long"), F.col("first").alias("long_first"), F.explode(F.array_distinct("shorter")).alias("whole"))
    added = longer.join(near.select("whole", "first"), "whole")
    links = by_place.union(added.select("whole", F.col("long_first"))).union(added.select("long", "first"))

    known = firsts.where("first < last").select("whole", F.col("first").alias("low")).union(links).groupBy("whole").agg(F.min("low").alias("low"))
    judged = join_spread(lines.select("doc_id", "line", "whole", "again"), written(known, "earliest-lines"), "whole", F.col("doc_id"))
    return judged.where("again OR low < doc_id").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and n_removed, the number cut.

    Lines with fewer than ``min_words`` words are only cut when an equal line came before, not one that
    differs in a word. Blank lines stay. Earlier means a smaller doc_id; rows that repeat a doc_id count as
    one document. Null texts and rows without a doc_id pass unchanged. All other columns are kept, except an earlier n_removed.
    """
    gone = repeated_lines(documents, min_words)
    columns = [c for c in documents.columns if c != "n_removed"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("own"))
    joined = rows.join(gone, F.col("own.doc_id") == F.col("doc_id"), "left")
    text = F.when(F.col("lines").isNull(), F.col("own.text")).otherwise(without_lines(F.col("own.text"), F.col("lines")))
    removed = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in columns], removed.alias("n_removed"))


def remove_repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
