"""k-means over integer vectors with exact, incrementally updated distances.

Every vector keeps its dot products with all centroids. When centroids move, only their changed
components are multiplied again, the products are corrected by that much, and each vector's nearest
centroid follows from them. All arithmetic is in integers, so the result does not depend on how the
vectors are spread over partitions.

The driver holds the centroids and one sum per centroid and component, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.tables import Scratch, table

CENTROIDS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
SEED = 2


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """id and vector (array<long>): floor(scale * x) of every component of the complete vectors.

    Vectors that are null, of another length, or have a null, NaN or infinite component are left out.
    Scaled components whose exact distances would not fit 64 bits (beyond 2^27 with 64 components) raise an error.
    """
    # A missing component must fail the test, not make it unknown.
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.abs(x) <= math.isqrt((1 << 60) // components))
    rows = vectors.where((F.size(vector_col) == components) & finite).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    return rows.withColumn("vector", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("vector components too large for exact distances"))))


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:id``; of repeated ids the smaller vector, null ids last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def assigned(vectors: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None) -> DataFrame:
    """``vectors`` with products (dot products with all centroids), cluster and distance (squared).

    Given the centroids that the column products belongs to as ``before``, each centroid's products are
    corrected by its changed components only. Equal distances go to the smaller cluster.
    """
    count, width = centroids.shape
    change = centroids if before is None else centroids - before
    # Of each moved centroid: its number, the components that changed, and by how much.
    moved = [(k, np.flatnonzero(row), row[row != 0]) for k, row in enumerate(change) if row.any()]
    norms = (centroids**2).sum(axis=1)

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            products = np.zeros((len(x), count), np.int64) if before is None else _matrix(batch.column("products"), count).copy()
            by_component = np.ascontiguousarray(x.T)
            for k, changed, step in moved:
                products[:, k] += step @ by_component[changed]
            distances = norms - 2 * products
            cluster = distances.argmin(axis=1)
            distance = distances[np.arange(len(x)), cluster] + (x**2).sum(axis=1)
            offsets = pa.array(np.arange(0, products.size + 1, count), pa.int32())
            columns = [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(offsets, products.ravel()), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "products", "cluster", "distance"])

    return vectors.mapInArrow(run, "id long, vector array<long>, products array<long>, cluster int, distance long")


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean, by component; a cluster without vectors keeps its centroid."""
    width = centroids.shape[1]
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)]
    out = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        out[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return out


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (id, vector array<long>) after ``rounds`` moves: (id, cluster, distance) and the centroids.

    With fewer vectors than ``count``, every vector starts a cluster. Rows with null or repeated ids are
    vectors like any other. Without vectors the result is empty. Other columns are left out.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance"), centroids
    state = scratch.write(assigned(vectors, centroids))
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(state, centroids)
        # Once nothing moves, nothing will.
        if np.array_equal(before, centroids):
            break
        state = scratch.write(assigned(state, centroids, before))
    return state.select("id", "cluster", "distance"), centroids


def cluster_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Per complete embedding: its cluster, squared distance, the cluster's and the total sum of these, and the centroid's SHA-256."""
    rows, centroids = cluster_vectors(scaled_vectors(table(spark, root, "embeddings"), "vec_id", "embedding"))
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()
    total = sum(r["distance"] for r in sums)
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(r["cluster"], r["distance"], total, digest(r["cluster"])) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return rows.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
