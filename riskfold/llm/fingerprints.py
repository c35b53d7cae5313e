"""Document fingerprints: Merkle trees over the pieces, paragraphs and sections of a text.

Sections are separated by a blank line, paragraphs by a line break; a paragraph's leaves are its
sentences, cut at 32 characters. Each inner node hashes its children, so equal roots mean equal
texts, and where two roots differ the differing branches lead to the edited pieces. The written
form is the root followed by the leaves, with ';' between sections and ',' between paragraphs.
Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.quality import let
from riskfold.llm.tables import table, written

PIECE = "[^.!?]{0,32}+[.!?]++|[^.!?]{1,32}+"
IDS_PER_RANGE = 256


def tree_of(text: Column) -> Column:
    """The sections of a text: array<struct<hash, paragraphs: array<struct<hash, leaves: array<leaf hash>>>>>."""
    leaves = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))
    paragraph = lambda x: let(leaves(x), lambda own: F.struct(F.xxhash64(own, F.size(own)).alias("hash"), own.alias("leaves")))
    section = lambda x: let(F.transform(F.split(x, "\n"), paragraph), lambda own: F.struct(F.xxhash64(own["hash"], F.size(own)).alias("hash"), own.alias("paragraphs")))
    return F.transform(F.split(text, "\n\n"), section)


def fingerprint(tree: Column) -> Column:
    short = lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
    root = F.xxhash64(tree["hash"], F.size(tree))
    body = F.array_join(F.transform(tree, lambda section: F.array_join(F.transform(section["paragraphs"], lambda paragraph: F.array_join(F.transform(paragraph["leaves"], short), "")), ",")), ";")
    return F.concat(F.lpad(F.lower(F.hex(root)), 16, "0"), F.lit(":"), body)


def differences(a: Column, b: Column) -> Column:
    """Where two trees differ: array<struct<section, paragraph, pieces>>, all numbers counted from 0.

    Only sections with different hashes are entered, and in them only such paragraphs; ``pieces`` are
    the places of the differing leaves. A branch that one tree lacks differs from any.
    """
    places = lambda x, y: F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y), F.lit(1)) - 1)
    unequal = lambda x, y: F.filter(places(x, y), lambda i: ~F.get(x["hash"], i).eqNullSafe(F.get(y["hash"], i)))
    pieces = lambda x, y: F.filter(places(x, y), lambda i: ~F.get(x, i).eqNullSafe(F.get(y, i)))

    def inside(section: Column) -> Column:
        x, y = F.get(a, section)["paragraphs"], F.get(b, section)["paragraphs"]
        place = lambda i: F.struct(section.alias("section"), i.alias("paragraph"), pieces(F.get(x, i)["leaves"], F.get(y, i)["leaves"]).alias("pieces"))
        return F.transform(unequal(x, y), place)

    return F.flatten(F.transform(unequal(a, b), inside))


def leaves_of(tree: Column) -> Column:
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda section: section["paragraphs"]["leaves"]))))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two trees have in common, 0 to 1; texts without leaves are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def with_next(documents: DataFrame) -> DataFrame:
    """Add next_text, the text of the next higher doc_id; the highest is followed by the lowest.

    Documents are dealt to ranges of ids, so a range holds at most as many documents as ids. The
    first document of each range is also copied to the end of the range before it.
    Rows without a doc_id have no next text.
    """
    low, high, n = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) * IDS_PER_RANGE // max(1, n)))
    ranged = F.floor((F.col("doc_id").cast("decimal(20,0)") - F.lit(low or 0)) / F.lit(width)).cast("long")
    rows = documents.withColumn("range", F.coalesce(ranged, -1 - F.pmod(F.xxhash64("text"), F.lit(4096))))
    heads = written(rows.where("doc_id IS NOT NULL").groupBy("range").agg(F.min("doc_id").alias("doc_id")), "range-heads")
    heads = heads.selectExpr("doc_id", "coalesce(lag(range) OVER (ORDER BY range), max(range) OVER ()) AS into")
    copies = documents.join(heads, "doc_id").select("doc_id", "text", F.col("into").alias("range"), F.lit(True).alias("copy"))
    # A copy follows all documents of its range, also where the highest id wraps to the lowest.
    both = rows.select("doc_id", "text", "range", F.lit(False).alias("copy")).union(copies)
    following = F.expr("lead(text) OVER (PARTITION BY range ORDER BY copy, doc_id, text)")
    return both.select("doc_id", "text", "copy", F.when(F.col("doc_id").isNotNull(), following).alias("next_text")).where("NOT copy").drop("copy")


def compare_with_edit(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and its edit: the last half replaced by the start of the next document.

    Null texts count as empty. Rows that repeat a doc_id follow each other in the order of their
    texts. Rows without a doc_id have a fingerprint, but no edit and no likeness.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next(texts).select("doc_id", size.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))

    def described(trees: Column) -> Column:
        own, changed, following = trees["own"], trees["changed"], trees["following"]
        leaves = F.struct(leaves_of(own).alias("own"), leaves_of(changed).alias("changed"), leaves_of(following).alias("following"))
        near = let(leaves, lambda x: F.struct(likeness(x["own"], x["changed"]).alias("edited"), likeness(x["own"], x["following"]).alias("next")))
        return F.struct(fingerprint(own).alias("own"), fingerprint(changed).alias("changed"), near.alias("near"))

    trees = F.struct(tree_of(F.col("text")).alias("own"), tree_of(F.col("edited")).alias("changed"), tree_of(F.col("next_text")).alias("following"))
    return pairs.select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), let(trees, described).alias("d"), F.col("edited").isNotNull().alias("placed")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("d.own").alias("fingerprint"),
        F.col("d.changed").alias("edited_fingerprint"),
        F.when(F.col("placed"), F.col("d.near.edited")).alias("near_edited"),
        F.when(F.col("placed"), F.col("d.near.next")).alias("near_next"),
    )


def compare_with_edit_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_with_edit(table(spark, root, "documents"))
