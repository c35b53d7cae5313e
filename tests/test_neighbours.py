"""Neighbour search over many cells and blocks against brute force. All rows are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskfold.operators import neighbours as nb

NAMES = ["a", "b", "c", "d"]


def _points(n, seed):
    """Clusters of different density, a dense line of copies, and a few rows far from all others."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * rng.choice([0.02, 0.3, 1.0], (n, 1)) + rng.integers(0, 4, (n, 1))
    x[: n // 4] = np.round(x[: n // 4], 1)
    x[n // 4 : n // 3] = x[0]
    x[-5:] *= 1000
    return x


def _table(spark, x):
    return spark.createDataFrame([(i * 3, *map(float, row)) for i, row in enumerate(x)], "id long, a double, b double, c double, d double")


def _brute_force(x, rows, k):
    for i in rows:
        d = np.zeros(len(x))
        for j in range(x.shape[1]):
            d += (x[i, j] - x[:, j]) ** 2
        d = np.sqrt(d)
        order = [j for j in np.lexsort((np.arange(len(x)), d)) if j != i][:k]
        yield from ((i * 3, rank + 1, int(j) * 3, float(d[j])) for rank, j in enumerate(order))


@pytest.mark.parametrize(("block", "cell", "k"), [(60, 20, 5), (25, 200, 3), (40, 3, 8)])
def test_exact_search_equals_brute_force(spark, monkeypatch, block, cell, k):
    monkeypatch.setattr(nb, "BLOCK_ROWS", block)
    monkeypatch.setattr(nb, "CELL_ROWS", cell)
    x = _points(700, k)
    got = sorted(map(tuple, nb.knn(_table(spark, x).repartition(3), "id", NAMES, k).collect()))
    assert got == list(_brute_force(x, range(len(x)), k))


def test_rows_visit_few_cells(spark):
    """Copies per row must grow far more slowly than the number of cells."""
    copies = []
    for n in (4_000, 64_000):
        x = np.random.default_rng(1).uniform(size=(n, 3))
        rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, x array<double>")
        pivots = nb._pivots(rows, n, 7)
        cells = nb._in_cells(rows, pivots)
        stats = {r["cell"]: r for r in cells.groupBy("cell").agg(F.count("*").alias("n"), F.min("radius").alias("inner"), F.max("radius").alias("outer")).collect()}
        sizes, inner, outer = (np.array([stats[c][name] for c in range(len(pivots))]) for name in ("n", "inner", "outer"))
        bounded = cells.select("id", "x", "cell", F.lit(0).alias("block"), F.lit(1.2 * (5 / n) ** (1 / 3)).alias("bound"))
        copies.append((len(pivots), nb._visits(bounded, pivots, sizes, inner, outer, 5).agg(F.avg(F.size("visited"))).first()[0]))
    (cells, few), (more_cells, more) = copies
    assert more_cells > 10 * cells and more < 2 * few and more < 12


def test_graph_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nb, "BLOCK_ROWS", 200)
    monkeypatch.setattr(nb, "CELL_ROWS", 40)
    x = _points(6_000, 9)
    got = nb.approximate_knn(_table(spark, x), "id", NAMES, 5).collect()
    assert len(got) == 5 * len(x) and len({(r.id, r.neighbour_id) for r in got}) == len(got)
    distance = {(r.id, r.rank): r.distance for r in got}
    sample = range(0, len(x), 20)
    hits = [distance[i, rank] <= d + 1e-12 for i, rank, _, d in _brute_force(x, sample, 5)]
    assert all(distance[i, rank] >= d - 1e-12 for i, rank, _, d in _brute_force(x, sample, 5))
    assert np.mean(hits) >= 0.9


def test_approximate_search_copies_a_row_to_few_cells(spark):
    """With many features nearly every cell may hold a neighbour; the approximate search takes the nearest ones."""
    x = np.random.default_rng(2).uniform(size=(500, 12))
    pivots, sizes = x[:40], np.full(40, 12)
    rows = spark.createDataFrame([(i, row.tolist(), i % 40, 0, 5.0) for i, row in enumerate(x)], "id long, x array<double>, cell int, block int, bound double")
    every, few = (nb._visits(rows, pivots, sizes, np.zeros(40), np.full(40, 2.0), 5, most).collect() for most in (None, 3))
    assert min(len(r.visited) for r in every) > 20
    assert {len(r.visited) for r in few} == {4} and all(r.cell in r.visited for r in few)


def test_a_search_of_large_groups_needs_little_memory():
    rng = np.random.default_rng(3)
    n, held = 10_000, 2_048
    x = pa.array(list(rng.uniform(size=(n, 10))), pa.list_(pa.float64()))
    group = pa.table({"id": np.arange(n), "x": x, "bound": np.full(n, np.inf), "asks": np.where(np.arange(n) < held, 0, 1)})
    tracemalloc.start()
    found = nb._search(1)(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == n - held and peak < 60_000_000


def test_a_group_is_prepared_once_for_all_its_parts(monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.uniform(size=(300, 70))
    made = []
    terms = nb._terms
    monkeypatch.setattr(nb, "_terms", lambda b: made.append(len(b)) or terms(b))
    monkeypatch.setattr(nb, "PAIRS", 3_000)
    group = pa.table({"id": np.arange(300), "x": pa.array(list(x), pa.list_(pa.float64())), "bound": np.full(300, np.inf), "asks": np.full(300, 2)})
    found = nb._search(1)(group)
    apart = nb._distances(x, x) + np.diag(np.full(300, np.inf))
    assert made == [300] and found["nid"].to_pylist() == apart.argmin(axis=1).tolist()


@pytest.mark.parametrize(("size", "kind"), [(1.0, np.float32), (1e-24, np.float32), (1e18, np.float64)])
def test_distances_are_estimated_in_single_precision_where_squares_fit(size, kind):
    """Estimates only rule pairs out, so neighbours and distances stay exact, near ones far from the origin included."""
    x = np.random.default_rng(5).uniform(size=(400, 6)) * size
    x[:40] = x[0] + np.arange(40)[:, None] * size * 1e-9
    group = pa.table({"id": np.arange(400), "x": pa.array(list(x), pa.list_(pa.float64())), "bound": np.full(400, np.inf), "asks": np.full(400, 2)})
    found = nb._search(3)(group)
    apart = nb._distances(x, x) + np.diag(np.full(400, np.inf))
    assert nb._terms(x).dtype == kind
    assert found["nid"].to_pylist() == np.argsort(apart, axis=1, kind="stable")[:, :3].ravel().tolist()
    assert found["distance"].to_pylist() == np.sort(apart, axis=1)[:, :3].ravel().tolist()
