"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import join_spread, written


def _link_to_smallest(pairs: DataFrame) -> DataFrame:
    """Columns node, other -> every pair with the smallest of node and its others as ``low``."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return join_spread(pairs, lowest, "node", F.col("other")).withColumn("low", F.least("node", "low"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none."""
    ends = links.select(F.explode(F.array(F.struct("node", F.lit(1).alias("up")), F.struct(F.col("other").alias("node"), F.lit(0).alias("up")))).alias("e"))
    return ends.groupBy("e.node").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least")).where("ups > 1 OR (ups = 1 AND least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Columns node, component (its smallest node) for every node of the edges (a, b).

    Alternates two steps until only stars are left: link each larger neighbour to the smallest
    neighbour, then each node and its smaller neighbours to the smallest. The edge count never
    grows, and the number of rounds grows with the logarithm of the longest chain.
    """
    links = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node <> other").distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select(F.col("other"), F.col("node")))
        large = _link_to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _link_to_smallest(large)
        small = small.select(F.explode(F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e")).select("e.*")
        links = written(small.where("node <> other").distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(roots)
