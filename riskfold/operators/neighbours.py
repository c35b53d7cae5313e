"""k-nearest-neighbour search over rows of numeric features (Euclidean distance).

Both searches start from a pivot index: a few rows serve as pivots, and every row belongs to the cell
of its nearest pivot. Cells are searched as groups that Spark schedules, in blocks of bounded size.

* :func:`knn` is exact. The rows near a row in its own block bound how far its neighbours can be. By the
  triangle inequality, most other cells have nothing within that distance, and the row is only
  copied to the cells that may.
* :func:`approximate_knn` only looks into the most promising of these cells, so a row has a fixed most
  number of copies, however many rows are near it.

Ties are broken by the smaller neighbour id; a row is never its own neighbour, but rows with
equal values are neighbours at distance 0. Distances are computed as the square root of
the sum of squared differences added in column order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskfold.functions.expressions import hash32

# Most rows of a block, fewest rows a cell should have, and most pivots (all are sent to every task).
BLOCK_ROWS = 2048
CELL_ROWS = 256
PIVOTS = 4096
# Most cells besides its own that an approximate search copies a row to, and most blocks of each.
VISITED_CELLS = 12
VISITED_BLOCKS = 4
# Pairs that a task compares at once, and parts of a block that give a first limit.
PAIRS = 1_000_000
PARTS = 64
# Candidates per wanted neighbour from which a closer limit is worth its time.
CROWDED = 8
# Bounds are widened by this much, as sums of squares are rounded.
SLACK = 1e-9
# Squared lengths up to this are estimated in single precision.
LARGE = 1e30

FOUND = "qid long, nid long, distance double"

# The search functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, squared differences added in column order."""
    acc = np.zeros((len(a), len(b)))
    for j in range(min(a.shape[1], b.shape[1])):
        diff = a[:, j : j + 1] - b[:, j][None, :]
        acc += diff * diff
    return np.sqrt(acc)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _terms(b: np.ndarray) -> np.ndarray:
    """What :func:`_estimates` multiplies with, made once for all parts of a group: -2 b and, below it, b's squared lengths."""
    squares = (b * b).sum(axis=1)
    return np.vstack([-2.0 * b.T, squares]).astype(np.float32 if squares.max(initial=0) < LARGE else np.float64)


def _estimates(a: np.ndarray, squares: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs, less the squared length of the row of ``a``, within :func:`_rounding`."""
    kind = terms.dtype if squares.max(initial=0) < LARGE else np.float64
    return np.column_stack([a, np.ones(len(a))]).astype(kind) @ terms.astype(kind, copy=False)


def _rounding(squares: np.ndarray, terms: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How far estimates of distances up to the squared ``limit`` may be off."""
    kind = np.finfo(terms.dtype)
    return (8 + 2 * len(terms)) * (float(kind.eps) * (squares + float(terms[-1].max(initial=0)) + limit) + float(kind.tiny))


def _not_above(estimate: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Where squares overflow, the estimate is not a number and the pair stays."""
    with np.errstate(over="ignore"):
        return ~(estimate > limit.astype(estimate.dtype))


def _places(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the true values; ``np.nonzero`` is several times slower in two dimensions."""
    return np.divmod(np.flatnonzero(near), near.shape[1])


def _candidates(a: np.ndarray, terms: np.ndarray, same: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of all pairs that may be one of the ``k`` nearest of its row of ``a``, within its bound.

    Distances are estimated by a matrix product; the limits allow for its rounding. ``same`` holds, for each
    row of ``a``, the first column and the number of columns that are the row itself.
    """
    squares, count = (a * a).sum(axis=1), terms.shape[1]
    estimate = _estimates(a, squares, terms)
    for i in range(same[:, 1].max(initial=0)):
        row = np.flatnonzero(same[:, 1] > i)
        estimate[row, same[row, 0] + i] = np.inf
    limit = bound * bound
    near = _not_above(estimate, (limit - squares + _rounding(squares, terms, limit))[:, None])
    width = count // PARTS
    if width > 1 and k <= PARTS and np.count_nonzero(near) > CROWDED * k * len(a):
        # The k-th smallest of the parts' nearest distances is never below that of all distances.
        least = estimate[:, : width * PARTS].reshape(len(a), width, PARTS).min(axis=1)
        limit = np.fmin(limit, np.partition(least, k - 1, axis=1)[:, k - 1] + squares + _rounding(squares, terms, 0.0))
        near = _not_above(estimate, (limit - squares + _rounding(squares, terms, np.maximum(limit, 0)))[:, None])
    return _places(near)


def _search(k: int):
    """Of a group (id, x, bound, asks), the ``k`` nearest rows with asks <> 1 of every row with asks <> 0.

    Nothing beyond a row's bound is returned.
    """

    def run(group: pa.Table) -> pa.Table:
        order = np.argsort(group["id"].to_numpy(), kind="stable")
        ids, x, asks = group["id"].to_numpy()[order], _matrix(group["x"]), group["asks"].to_numpy()[order]
        ask, hold = np.flatnonzero(asks != 0), np.flatnonzero(asks != 1)
        qid, qx, qbound, rid, rx = ids[ask], x[order[ask]], group["bound"].to_numpy()[order[ask]], ids[hold], x[order[hold]]
        first = np.searchsorted(rid, qid)
        same = np.stack([first, np.searchsorted(rid, qid, "right") - first], axis=1)
        # Near the origin, the estimates lose fewer digits.
        centre = rx.mean(axis=0) if len(rx) else 0.0
        terms = _terms(rx - centre)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        step = max(1, PAIRS // max(1, len(rid)))
        for at in range(0, len(qid) if len(rid) else 0, step):
            part = slice(at, at + step)
            r, c = _candidates(qx[part] - centre, terms, same[part], qbound[part], k)
            r += at
            total = np.zeros(len(r))
            for j in range(qx.shape[1]):
                diff = qx[r, j] - rx[c, j]
                total += diff * diff
            distance = np.sqrt(total)
            keep = (distance <= qbound[r]) & np.isfinite(distance) & (qid[r] != rid[c])
            r, c, distance = r[keep], c[keep], distance[keep]
            best = np.lexsort((c, distance, r))
            r, c, distance = r[best], c[best], distance[best]
            keep = np.arange(len(r)) - np.searchsorted(r, r) < k
            found.append((qid[r[keep]], rid[c[keep]], distance[keep]))
        return pa.table(dict(zip(("qid", "nid", "distance"), (np.concatenate(c) for c in zip(*found)))))

    return run


def _nearest(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("distance", "nid"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _draw(seed: int) -> Column:
    return hash32(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")))


def _block_rows(width: int) -> int:
    """Most rows of a block. Rows of hundreds of features are near many cells, so larger blocks spare copies of them."""
    return BLOCK_ROWS * min(8, max(1, width // 64))


def _pivots(rows: DataFrame, n: int, seed: int, cell_rows: int | None = None) -> np.ndarray:
    """About the square root of ``n`` different rows, at most PIVOTS; fewer if cells would get small."""
    count = max(1, min(PIVOTS, math.isqrt(n - 1) + 1, -(-n // (cell_rows or CELL_ROWS))))
    return np.unique(np.array([r["x"] for r in rows.orderBy(_draw(seed), "id").limit(count).select("x").collect()], float), axis=0)


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with cell, the number of the nearest pivot, and radius, the distance to it.

    Of pivots that are equally near but for rounding, any may be taken.
    """
    step = max(1, PAIRS // len(pivots))
    centre = pivots.mean(axis=0)
    terms = _terms(pivots - centre)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                x = _matrix(part["x"])
                near = x - centre
                cell = _estimates(near, (near * near).sum(axis=1), terms).argmin(axis=1)
                radius = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([part["id"], part["x"], pa.array(cell, pa.int32()), pa.array(radius)], ["id", "x", "cell", "radius"])

    return rows.mapInArrow(run, "id long, x array<double>, cell int, radius double")


def _pieces(cells: DataFrame, count: int, size: int) -> np.ndarray:
    """How many parts of ``size`` rows each of ``count`` cells needs; one row per cell reaches the driver."""
    pieces = np.ones(count, np.int64)
    for r in cells.groupBy("cell").count().collect():
        pieces[r["cell"]] = -(-r["count"] // size)
    return pieces


def _of_cell(values: np.ndarray) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])[F.col("cell")]


def _dealt(pieces: np.ndarray, seed: int) -> Column:
    """The part of its cell that a row belongs to."""
    return F.pmod(_draw(seed), F.greatest(_of_cell(pieces), F.lit(1))).cast("int")


def _each(pieces: np.ndarray) -> Column:
    return F.explode(F.sequence(F.lit(0), _of_cell(pieces) - 1))


def is_vector(df: DataFrame, features: Sequence[str]) -> bool:
    """Whether the features are one array column, which suits tables of hundreds of them."""
    return len(features) == 1 and isinstance(df.schema[features[0]].dataType, ArrayType)


def _rows(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    x = F.col(features[0]) if is_vector(df, features) else F.array(*[F.col(c).cast("double") for c in features])
    return df.select(F.col(id_col).cast("long").alias("id"), x.alias("x"))


def _visits(rows: DataFrame, pivots: np.ndarray, sizes: np.ndarray, inner: np.ndarray, outer: np.ndarray, k: int, most: int | None = None) -> DataFrame:
    """``rows`` (id, x, cell, block, bound) with visited, the cells that may hold one of the ``k`` nearest rows,
    or the ``most`` that begin nearest to the row.

    ``sizes``, ``inner`` and ``outer``: rows of each cell, and their smallest and greatest distance to its pivot.
    """
    step = max(1, PAIRS // len(pivots))
    centre = pivots.mean(axis=0)
    terms = _terms(pivots - centre)

    def twice_apart() -> np.ndarray:
        """Twice the distances between pivots, never too small."""
        p = pivots - centre
        squares = (p * p).sum(axis=1)
        apart = _estimates(p, squares, terms)
        apart += (squares + _rounding(squares, terms, squares)).astype(apart.dtype)[:, None]
        return 2 * np.sqrt(np.maximum(apart, 0, out=apart), out=apart)

    def run(batches):
        apart = twice_apart()
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                cell, bound = part["cell"].to_numpy(), part["bound"].to_numpy()
                x = _matrix(part["x"]) - centre
                squares = (x * x).sum(axis=1)
                estimate = _estimates(x, squares, terms)
                own = estimate[np.arange(len(x)), cell].astype(float)
                # Rows of another cell lie beyond the plane between the two pivots, but for rounding when they were placed.
                shift = own + 4 * _rounding(squares, terms, bound * bound)
                reach = apart[cell]
                reach *= np.where(np.isfinite(bound), bound * (1 + SLACK) + SLACK, 0).astype(reach.dtype)[:, None]
                reach += shift.astype(reach.dtype)[:, None]
                row, visited = _places(~(estimate > reach) & (sizes > 0))
                pair, rounding = estimate[row, visited].astype(float), _rounding(squares, terms, 0.0)
                longest = np.sqrt(np.maximum(pair + (squares + rounding)[row], 0))
                shortest = np.sqrt(np.maximum(pair + (squares - rounding)[row], 0))
                # A cell with more than k rows has that many neighbours no farther than its far side.
                far = np.where(sizes[visited] > k, longest + outer[visited], np.inf)
                np.fmin.at(bound := bound.copy(), row, far)
                bound = bound * (1 + SLACK) + SLACK
                shift = own + 4 * _rounding(squares, terms, bound * bound)
                home = visited == cell[row]
                plane = (pair - shift[row]) / np.where(home, 1, apart[cell[row], visited])
                least = np.fmax(np.fmax(shortest - outer[visited], inner[visited] - longest), np.where(home, 0, plane))
                near = ~(least > bound[row])
                row, visited, least = row[near], visited[near], np.where(home, -np.inf, least)[near]
                if most:
                    order = np.lexsort((least, row))
                    row, visited = row[order], visited[order]
                    near = np.arange(len(row)) - np.searchsorted(row, row) <= most
                    row, visited = row[near], visited[near]
                offsets = pa.array(np.searchsorted(row, np.arange(len(x) + 1)), pa.int32())
                cells = pa.ListArray.from_arrays(offsets, pa.array(visited, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["id"], part["x"], part["cell"], part["block"], pa.array(bound), cells], ["id", "x", "cell", "block", "bound", "visited"])

    return rows.mapInArrow(run, "id long, x array<double>, cell int, block int, bound double, visited array<int>")


def _indexed_search(df: DataFrame, id_col: str, features: Sequence[str], k: int, seed: int, most_cells: int | None = None, most_blocks: int | None = None) -> DataFrame:
    rows = _rows(df, id_col, features).checkpoint(eager=True)
    n = rows.count()
    search = _search(k)
    free = F.lit(math.inf).alias("bound")
    named = lambda found: _nearest(found, k).select(F.col("qid").alias(id_col), F.col("rank").cast("int"), F.col("nid").alias("neighbour_id"), "distance")
    if n <= BLOCK_ROWS:
        return named(rows.select("id", "x", free, F.lit(2).alias("asks")).groupBy().applyInArrow(search, FOUND))
    block_rows = _block_rows(len(rows.first()["x"]))
    pivots = _pivots(rows, n, seed, block_rows if block_rows > BLOCK_ROWS else CELL_ROWS)
    cells = _in_cells(rows, pivots).checkpoint(eager=True)
    stats = {r["cell"]: r for r in cells.groupBy("cell").agg(F.count("*").alias("n"), F.min("radius").alias("inner"), F.max("radius").alias("outer")).collect()}
    sizes, inner, outer = (np.array([stats[c][name] if c in stats else 0 for c in range(len(pivots))]) for name in ("n", "inner", "outer"))
    blocks = -(-sizes // block_rows)
    placed = cells.withColumn("block", _dealt(blocks, seed + 1))

    # Neighbours within the own block, and the distance of the k-th as a bound for all others.
    own = placed.select("id", "x", "cell", "block", free, F.lit(2).alias("asks")).groupBy("cell", "block").applyInArrow(search, FOUND).checkpoint(eager=True)
    bounds = own.groupBy("qid").agg(F.max("distance").alias("bound"), F.count("*").alias("held")).where(F.col("held") == k).select(F.col("qid").alias("id"), "bound")
    bounded = placed.join(bounds, "id", "left").select("id", "x", "cell", "block", F.coalesce("bound", F.lit(math.inf)).alias("bound"))
    visits = _visits(bounded, pivots, sizes, inner, outer, k, most_cells).checkpoint(eager=True)

    # Each visited block is a group. Where many rows visit a cell, they are dealt to copies of its blocks.
    each = visits.select("id", "x", "bound", F.col("cell").alias("home"), F.col("block").alias("home_block"), F.explode("visited").alias("cell"))
    copies = _pieces(each, len(pivots), max(4 * BLOCK_ROWS, block_rows))
    visited_blocks = np.minimum(blocks, most_blocks) if most_blocks else blocks
    asking = each.withColumns({"copy": _dealt(copies, seed + 2), "block": _each(visited_blocks)}).where("cell <> home OR block <> home_block")
    asking = asking.select("id", "x", "bound", "cell", "block", "copy", F.lit(1).alias("asks"))
    held = placed.select("id", "x", free, "cell", "block", _each(copies).alias("copy"), F.lit(0).alias("asks"))
    others = held.unionByName(asking).groupBy("cell", "block", "copy").applyInArrow(search, FOUND)
    return named(own.unionByName(others))


def knn(df: DataFrame, id_col: str, features: Sequence[str], k: int, seed: int = 7) -> DataFrame:
    """For each row, its ``k`` nearest other rows: ``(id, rank, neighbour_id, distance)``, rank
    1..k by ``(distance, neighbour_id)``. Features are columns of finite numbers, or one array column of them."""
    return _indexed_search(df, id_col, features, k, seed)


def approximate_knn(df: DataFrame, id_col: str, features: Sequence[str], k: int, seed: int = 11) -> DataFrame:
    """Most of each row's ``k`` nearest other rows, as :func:`knn` returns them, with exact distances.

    A row is compared with those of its own cell and of the VISITED_CELLS that begin nearest to it.
    """
    return _indexed_search(df, id_col, features, k, seed, VISITED_CELLS, VISITED_BLOCKS)
