"""Quality verdicts on documents: text measures and lines that many documents of a host share.

Lines that recur over many different texts of one host are navigation, notices and other
boilerplate, however long. A document that is mostly made of them is depleted and rejected; the
others can be had without those lines.
Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.tables import join_spread, table, written

SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than space and the controls 0x09-0x0D."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once."""
    windows = lambda w: F.transform(F.slice(w, 1, F.size(w) - 2), lambda first, i: F.xxhash64(first, w[i + 1], w[i + 2]))

    def covered(hashes):
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | ((i < F.size(s) - 1) & (F.get(s, i + 1)["h"] == x["h"]))
        starts = let(placed, lambda s: F.filter(s, lambda x, i: same(s, x, i)))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    some = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows(words), some))


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text without nulls."""
    return let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers, counted from 0."""
    kept = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), numbers), lambda i: x[i])
    return let(F.split(text, "\n"), lambda x: F.array_join(kept(x), "\n"))


def _judged(documents: DataFrame, carried: list[str], host: str, min_documents: int, max_share: float, min_left: float) -> DataFrame:
    """Per row of ``documents``: own (a struct of the ``carried`` columns), m (measures), base_failed, kept, frequent_lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    line_words = lambda line: F.size(words_of(line))
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line"), F.lower(F.btrim(line, F.lit(SPACE))).alias("text"))),
        lambda x: x["text"] != "",
    )
    hashed = F.transform(lines, lambda x: F.struct(x["line"].alias("line"), F.xxhash64(F.col(host), x["text"]).alias("key"), line_words(x["text"]).alias("words")))
    rows = written(
        documents.select(F.struct(*carried).alias("own"), F.xxhash64(F.col(host)).alias("host"), F.xxhash64(text).alias("content"), measures(text).alias("m"), hashed.alias("lines")).withColumn("row", F.monotonically_increasing_id()),
        "measures",
        compression="zstd",  # the carried columns may hold whole texts
    )
    placed = rows.select("row", "host", "content", F.explode("lines").alias("x")).select("row", "host", "content", "x.*")
    texts = rows.groupBy("host").agg(F.count_distinct("content").alias("texts"))
    counts = placed.groupBy("key", "host").agg(F.count_distinct("content").alias("uses")).where(F.col("uses") > min_documents)
    frequent = counts.join(texts, "host").where(F.col("uses") > max_share * F.col("texts")).select("key", F.lit(True).alias("frequent"))
    lost = join_spread(placed, frequent, "key", F.col("row")).where("frequent").groupBy("row").agg(F.sum("words").alias("lost"), F.sort_array(F.collect_list("line")).alias("frequent_lines"))
    n_words = F.col("m.n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    left = n_words - F.coalesce("lost", F.lit(0))
    return (
        rows.select("row", "own", "m")
        .join(lost, "row", "left")
        .select("own", "m", failed.alias("base_failed"), (~failed & (left >= min_left * n_words)).alias("kept"), F.coalesce("frequent_lines", F.array().cast("array<int>")).alias("frequent_lines"))
    )


def quality_verdicts(documents: DataFrame, host: str = "source", min_documents: int = 20, max_share: float = 0.01, min_left: float = 0.5) -> DataFrame:
    """Per row of ``documents`` (doc_id, text and the host column): measures and verdict.

    A line is frequent when, ignoring case and outer blanks, it stands in more than
    ``min_documents`` different texts of its host and in more than ``max_share`` of them. ``kept`` is
    false when the base rules fail, or when less than ``min_left`` of the words remain without
    frequent lines; ``frequent_lines`` lists the line numbers.
    A null text has no words. Rows without a host count as one host; repeated rows are judged
    each, but count once as a text. Copies of a text never make its lines frequent.
    """
    return _judged(documents, ["doc_id"], host, min_documents, max_share, min_left).select("own.doc_id", "m.*", "base_failed", "kept", "frequent_lines")


def good_documents(documents: DataFrame, host: str = "source", min_documents: int = 20, max_share: float = 0.01, min_left: float = 0.5) -> DataFrame:
    """The rows that :func:`quality_verdicts` keeps, with all their columns, and ``text`` without its frequent lines."""
    kept = _judged(documents, documents.columns, host, min_documents, max_share, min_left).where("kept")
    text = F.when(F.size("frequent_lines") == 0, F.col("own.text")).otherwise(without_lines(F.col("own.text"), F.col("frequent_lines")))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in documents.columns])


def quality_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_verdicts(table(spark, root, "documents"))
