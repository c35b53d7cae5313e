"""The corpus pipeline: from raw documents to training batches.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written and read again as
the docs of the next one. Run it with ``run(spark, folder)``; the folder holds documents.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.line_dedup import remove_repeated_lines
from riskfold.llm.near_duplicates import without_near_duplicates
from riskfold.llm.packing import pack_batches, with_token_counts
from riskfold.llm.quality import good_documents
from riskfold.llm.tables import table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and from the others the lines frequent on their host."""
    return good_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that earlier documents have; documents with nothing else go."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a batch of its length bucket; the documents keep all their columns.

    The table between the two steps holds all texts, so it is written with strong compression.
    """
    return pack_batches(written(with_token_counts(docs), "lengths", compression="zstd"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
