"""How far the sources of each language differ in their words.

The counts of all terms in all sources of a language form a large, mostly empty matrix. It is dealt to
tiles, and each tile becomes a K^2-tree (K = 2): quadrants that hold a count are divided further, down
to leaves of 8 x 8 cells. Two sources are compared by walking their trees together. Where both have an
empty quadrant, every term costs the same, so the whole quadrant is priced at once; only leaves with
counts are compared cell by cell.

Prices are smoothed shares in whole billionths, and all sums are integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import table, written

LEAF = 8
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
TILE_CELLS = 200_000
TILE_SOURCES = 512
HELD_TERMS = 500_000
LEAVES_AT_ONCE = 2_000
# A-Z become a-z; all other characters outside the letters of ASCII, up to 0x7F, separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that hold the term); several rows per key."""

    def rows(held):
        for (lang, source), (n, documents) in held.items():
            terms = list(n)
            size = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()), pa.array(map(documents.__getitem__, terms), pa.int64())],
                ["lang", "source", "term", "n", "documents"],
            )

    def run(batches):
        held = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                n, documents = held[lang, source]
                size -= len(n)
                n.update(terms)
                documents.update(set(terms))
                size += len(n)
                if size > HELD_TERMS:
                    yield from rows(held)
                    held.clear()
                    size = 0
        yield from rows(held)

    texts = documents.select("lang", "source", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, documents long")


def price(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 terms)), in decimals, so that no count is too large."""
    shares = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", shares, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(19,0)")) + 1


class CountTree:
    """K^2-tree over the cells (row, column, price); ``blank`` is each row's price of a term without counts."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, prices: np.ndarray, blank: np.ndarray, height: int) -> None:
        self.rows = len(blank)
        self.blank = np.ones((-(-self.rows // LEAF) * LEAF), np.int64)
        self.blank[: self.rows] = blank
        leaf = (rows // LEAF) << 32 | columns // LEAF
        #: Codes (row quadrant, column quadrant) of the quadrants with counts, from the leaves up.
        self.levels = [np.unique(leaf)]
        for _ in range(height):
            low = self.levels[-1]
            self.levels.append(np.unique((low >> 33) << 32 | (low & 0xFFFFFFFF) >> 1))
        place = np.searchsorted(self.levels[0], leaf)
        self.leaves = np.repeat(self.blank.reshape(-1, LEAF)[self.levels[0] >> 32][:, :, None], LEAF, axis=2)
        self.leaves[place, rows % LEAF, columns % LEAF] = prices

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Places of quadrants among those of a level; -1 for empty ones."""
        codes = self.levels[level]
        if not len(codes):
            return np.full(len(row), -1)
        wanted = row << 32 | column
        at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        return np.where(codes[at] == wanted, at, -1)

    def cells(self, place: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The cells of leaves; an empty one has its rows' blank prices."""
        out = np.repeat(self.blank.reshape(-1, LEAF)[row][:, :, None], LEAF, axis=2)
        out[place >= 0] = self.leaves[place[place >= 0]]
        return out


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_rows(a: CountTree, b: CountTree, columns: int) -> np.ndarray:
    """Sum of the differences over all columns, for every row of ``a`` and row of ``b``.

    Of a tree with itself, only pairs with the smaller row first are sure to be filled in.
    """
    sums = np.zeros((len(a.blank), len(b.blank)), np.int64)
    # How many columns were priced as empty, by pair of row quadrants.
    empty = np.zeros((len(a.blank) // LEAF, len(b.blank) // LEAF), np.int64)
    row_a = row_b = column = np.zeros(1, np.int64)
    for level in reversed(range(len(a.levels))):
        side = LEAF << level
        real = (row_a * side < len(a.blank)) & (row_b * side < len(b.blank)) & (column * side < columns)
        if a is b:
            real &= row_a <= row_b
        row_a, row_b, column = row_a[real], row_b[real], column[real]
        in_a, in_b = a.find(level, row_a, column), b.find(level, row_b, column)
        blank = (in_a < 0) & (in_b < 0)
        widths = np.minimum(columns - column * side, side)
        priced = np.zeros((-(-len(a.blank) // side), -(-len(b.blank) // side)), np.int64)
        np.add.at(priced, (row_a[blank], row_b[blank]), widths[blank])
        empty += priced.repeat(1 << level, axis=0).repeat(1 << level, axis=1)[: empty.shape[0], : empty.shape[1]]
        row_a, row_b, column, in_a, in_b = (x[~blank] for x in (row_a, row_b, column, in_a, in_b))
        if level:
            half = lambda x, bit: (x[:, None] * 2 + (np.arange(8) >> bit & 1)).ravel()
            row_a, row_b, column = half(row_a, 0), half(row_b, 1), half(column, 2)
    tiles = sums.reshape(len(a.blank) // LEAF, LEAF, len(b.blank) // LEAF, LEAF).transpose(0, 2, 1, 3)
    for at in range(0, len(column), LEAVES_AT_ONCE):
        part = slice(at, at + LEAVES_AT_ONCE)
        p, q = a.cells(in_a[part], row_a[part]), b.cells(in_b[part], row_b[part])
        inside = column[part, None] * LEAF + np.arange(LEAF) < columns
        found = (difference(p[:, :, None, :], q[:, None, :, :]) * inside[:, None, None, :]).sum(axis=3)
        np.add.at(tiles, (row_a[part], row_b[part]), found)
    sums += empty.repeat(LEAF, axis=0).repeat(LEAF, axis=1) * difference(a.blank[:, None], b.blank)
    return sums[: a.rows, : b.rows]


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Differences of all pairs of sources of a tile's two bands, over the terms that either band has.

    With each comes what a term costs that neither source has, and how many terms were compared.
    """
    marked = tile["term"].is_null()
    marks, cells = tile.filter(marked).sort_by("row"), tile.filter(pc.invert(marked))
    term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    # Terms that many sources use come first, so that the empty cells lie together.
    uses = np.bincount(term)
    number = np.empty(len(uses), np.int64)
    number[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    height = max(0, int(np.ceil(np.log2(max(1, len(uses), len(marks)) / LEAF))))
    band, row, price = (cells[c].to_numpy() for c in ("band", "row", "price"))
    bands = []
    for own in np.unique(marks["band"].to_numpy()):
        inside = band == own
        names = marks.filter(pc.equal(marks["band"], own))
        rows = row[inside].astype(np.int64) - names["row"][0].as_py()
        bands.append((names["source"].combine_chunks(), CountTree(rows, number[term[inside]], price[inside], names["price"].to_numpy(), height)))
    (names, a), (others, b) = bands[0], bands[-1]
    sums = compare_rows(a, b, len(uses))
    i, j = np.triu_indices(len(names), 1) if a is b else (x.ravel() for x in np.indices(sums.shape))
    return pa.table(
        {
            "lang": pa.repeat(marks["lang"][0], len(i)),
            "source": names.take(pa.array(i)),
            "item": others.take(pa.array(j)),
            "value": sums[i, j],
            "blank": difference(a.blank[i], b.blank[j]),
            "compared": pa.repeat(pa.scalar(len(uses), pa.int64()), len(i)),
        }
    )


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source, its difference from every other source and the terms it overuses most.

    Columns: lang, source, part ('pair' or 'term'), item (other source or term), value and rank. A
    language keeps the terms that stand in at least ``least_documents`` of its documents. A term's value
    compares the source with the language as a whole. Null lang, source and text count as ''. Repeated
    rows are documents of their own; other columns, doc_id included, are not read.
    """
    named = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = count_terms(named).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counted = written(counted, "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).drop("documents")
    cells = written(counted.drop("documents").join(kept, ["lang", "term"]), "term-cells")

    # One row per source; a source without any kept term has none in cells.
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    sources = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    place = Window.partitionBy("lang").orderBy("source")
    whole = Window.partitionBy("lang")
    sources = sources.select(
        "*",
        (F.row_number().over(place) - 1).alias("row"),
        F.floor((F.row_number().over(place) - 1) / TILE_SOURCES).cast("int").alias("band"),
        F.ceil(F.count("*").over(whole) / TILE_SOURCES).cast("int").alias("bands"),
        F.greatest(F.lit(1), F.ceil(F.sum("cells").over(whole) / TILE_CELLS)).cast("int").alias("blocks"),
    )
    sources = written(sources, "sources")
    priced = cells.join(sources, ["lang", "source"]).withColumn("price", price(F.col("n"), F.col("total"), F.col("terms")))

    # Every tile holds one block of terms for two bands of sources, with a mark for each source.
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    inside = priced.select("lang", F.lit(None).cast("string").alias("source"), "row", "band", "bands", "term", "price", block.alias("block"))
    blank = price(F.lit(0), F.col("total"), F.col("terms"))
    marks = sources.select("lang", "source", "row", "band", "bands", F.lit(None).cast("string").alias("term"), blank.alias("price"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    tiles = inside.unionByName(marks).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
    tiles = tiles.groupBy("lang", "block", F.least("band", "other").alias("low"), F.greatest("band", "other").alias("high"))
    sums = tiles.applyInArrow(_compare_tile, "lang string, source string, item string, value long, blank long, compared long")
    # Terms of other bands only were in none of the pair's tiles.
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.max("blank").alias("blank"), F.sum("compared").alias("compared"))
    sums = sums.join(langs, "lang", "left").withColumn("value", F.col("value") + F.col("blank") * (F.coalesce("terms", F.lit(0)) - F.col("compared")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    p, q = F.col("price"), price(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    overused = priced.withColumn("q", q).where(p > F.col("q"))
    value = F.call_function("div", (p - F.col("q")) * (p - F.col("q")), p + F.col("q"))
    terms = overused.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    return source_divergence(table(spark, root, "documents"))
