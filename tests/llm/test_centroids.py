"""Incremental k-means against a plain computation with Python integers. All vectors are made up for the tests."""

import hashlib
import math
import random

import pytest

from riskfold.llm import centroids

TABLE = "vec_id long, embedding array<float>, cluster string"


def _brute_force(rows, count, rounds, seed):
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    draw = lambda i: (i is None, "" if i is None else hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    means = [v for _, v in sorted(vectors, key=lambda r: (draw(r[0]), r[1]))[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(means))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(near(v)[1], []).append(v)
        for k, own in groups.items():
            means[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted(((i, near(v)[1], near(v)[0]) for i, v in vectors), key=str), means


@pytest.mark.parametrize("copies", [1, 400])
def test_clusters_equal_brute_force(spark, copies):
    rng = random.Random(copies)
    f32 = lambda: round(rng.gauss(0, 0.3) * 1024) / 1024
    rows = [(i, [f32() for _ in range(6)]) for i in range(300)]
    rows += [(None, rows[0][1]), (7, rows[9][1]), rows[3]] + [(1000 + i, [0.25] * 6) for i in range(copies)]
    bad = [(2000, None), (2001, [0.1] * 5), (2002, [0.1] * 5 + [None]), (2003, [0.1] * 5 + [float("nan")]), (2004, [0.1] * 5 + [float("inf")]), (2005, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + bad], TABLE).repartition(5)
    got, means = centroids.cluster_vectors(centroids.scaled_vectors(table, "vec_id", "embedding", components=6), count=9, rounds=4)
    want, want_means = _brute_force(rows, 9, 4, centroids.SEED)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert means.tolist() == want_means


def test_few_and_no_vectors(spark):
    vectors = lambda rows: centroids.scaled_vectors(spark.createDataFrame(rows, TABLE), "vec_id", "embedding", components=2)
    got, means = centroids.cluster_vectors(vectors([(1, [0.5, -0.5], "x"), (2, [1.0, 0.0], "x")]))
    assert len(means) == 2 and {r.distance for r in got.collect()} == {0}
    got, means = centroids.cluster_vectors(vectors([]))
    assert got.count() == 0 and got.columns == ["id", "cluster", "distance"]
