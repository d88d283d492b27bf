"""Nearest vectors by inner product, found through a few stable projections and checked exactly.

Adding one component makes all vectors equally long, so that the largest inner products become the
smallest distances.  Normally distributed projections to a few dimensions keep distances up to a
chi-square factor.  A kd-tree over the projections deals vectors to cells.  A query takes projected
neighbours cell by cell and leaf by leaf, nearest first, and computes their exact inner products.
It stops when a vector nearer than its worst answer would, with the wanted probability, have been
projected nearer than what is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import written

#: Vectors in one cell and queries in one block: what a task holds at once.
CELL_ROWS, QUERY_ROWS = 4096, 2048
_LEAF_ROWS = 64


def chi_square_limit(probability: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays under."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if below < probability else (low, x)
    return high


@dataclass
class Cells:
    """A kd-tree of median splits: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    axes: np.ndarray
    at: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Cells:
        axes, at = np.zeros(2**depth, dtype=np.int64), np.zeros(2**depth)
        parts = {0: sample}
        for node in range(2**depth - 1):
            rows = parts.pop(node)
            axes[node] = np.argmax(np.ptp(rows, axis=0)) if len(rows) else 0
            values = rows[:, axes[node]]
            at[node] = np.median(values) if len(rows) else 0
            parts[2 * node + 1], parts[2 * node + 2] = rows[values <= at[node]], rows[values > at[node]]
        return cls(axes, at, depth)

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.at[node])
        return node - (2**self.depth - 1)


def _leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers in the leaves of a kd-tree over projected points."""
    if len(rows) <= _LEAF_ROWS:
        return [rows]
    values = points[rows]
    order = np.argsort(values[:, np.argmax(np.ptp(values, axis=0))], kind="stable")
    half = len(rows) // 2
    return _leaves(points, rows[order[:half]]) + _leaves(points, rows[order[half:]])


def _outside(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


class Cell:
    """The vectors of one cell, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray):
        leaves = _leaves(projected, np.arange(len(ids)))
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.starts = self.ends - [len(leaf) for leaf in leaves]
        self.low = np.array([projected[leaf].min(axis=0) for leaf in leaves])
        self.high = np.array([projected[leaf].max(axis=0) for leaf in leaves])

    def search(self, own: int, query: np.ndarray, projected: np.ndarray, k: int, worst: float, reach) -> tuple:
        """The best ``k`` ids and inner products here, but for those that the stopping test rules out.

        ``worst`` is the ``k``-th inner product known so far, and ``reach`` gives the squared
        projected distance within which anything better must lie.
        """
        bounds = _outside(self.low, self.high, projected)
        order = np.argsort(bounds, kind="stable")
        ids, scores, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(order) and bounds[order[at]] <= reach(query, worst):
            leaves = order[at : at + step]
            rows = np.concatenate([np.arange(self.starts[leaf], self.ends[leaf]) for leaf in leaves])
            rows = rows[self.ids[rows] != own]
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, self.vectors[rows] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                worst = max(worst, scores[-1])
            at, step = at + step, step * 2
        return ids, scores


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: vectors with only finite components, not all zero, of the most frequent length."""
    clean = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")
    ).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    )
    sizes = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("v") == (sizes.n if sizes else 0))


def nearest(
    vectors: DataFrame, every: int, k: int = 20, dimensions: int = 12, probability: float = 0.97, sample_rows: int = 100_000, seed: int = 11
) -> DataFrame:
    """The ``k`` nearest found of every vector whose ``vec_id`` is divisible by ``every``.

    ``query_id, rank`` (from 1)``, vec_id, score``: other vectors by falling inner product, ties to
    the smaller ``vec_id``.  Each true neighbour is found with about ``probability`` or more.  Null,
    zero and non-finite vectors take no part, and neither do vectors of another length than most.
    The cells' boundaries come from at most about ``sample_rows`` rows; every row is indexed.
    """
    clean = usable_vectors(vectors)
    about = clean.agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"), F.max(F.size("v")).alias("size")
    ).first()
    answer = "query_id long, rank int, vec_id long, score double"
    if not about.n:
        return vectors.sparkSession.createDataFrame([], answer)
    longest = about.longest
    directions = np.random.default_rng(seed).normal(size=(about.size + 1, dimensions))
    limit = chi_square_limit(probability, dimensions)

    def reach(query: np.ndarray, worst: float) -> float:
        return limit * max(0.0, query @ query + longest - 2 * worst) * (1 + 1e-9) + 1e-9 if worst > -np.inf else np.inf

    def project(v: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, longest - (v * v).sum(axis=1)))
        return v @ directions[:-1] + rest[:, None] * directions[-1]

    share = min(1.0, sample_rows / about.n)
    sample = clean.select("v").sample(share, seed=seed).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array(list(project(_matrix(b["v"]))))], names=["p"]) for b in batches if b.num_rows),
        "p array<double>",
    ).toArrow()["p"].combine_chunks()
    depth = max(0, math.ceil(math.log2(min(about.n / CELL_ROWS, max(1, len(sample) / 8)))))
    cells = Cells.fit(_matrix(sample) if len(sample) else np.zeros((0, dimensions)), depth)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch["v"])
                p = project(v)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["v"], pa.array(list(p)), pa.array(cells.of(p))], names=["vec_id", "v", "p", "cell"]
                )

    placed = written(clean.mapInArrow(assign, "vec_id long, v array<double>, p array<double>, cell long"), "placed-vectors")
    sides = [f(F.col("p")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(dimensions)]
    boxes = placed.groupBy("cell").agg(F.count("*").alias("n"), *sides).collect()  # a row per cell
    numbers = np.array([b.cell for b in boxes])
    low, high = (np.array([[b[f"{side}{i}"] for i in range(dimensions)] for b in boxes]) for side in ("low", "high"))
    # A cell with too many rows, such as copies of one vector, is dealt to several parts.
    parts = np.array([math.ceil(b.n / (2 * CELL_ROWS)) for b in boxes])
    queries = placed.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "v")

    def visits(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, targets, pieces = [], [], []
                for row, query in enumerate(_matrix(batch["v"]) if batch.num_rows else ()):
                    bounds = _outside(low, high, query @ directions[:-1])
                    home = int(np.argmin(bounds))
                    worst = -np.inf if first else batch["worst"][row].as_py()
                    for cell in [home] if first else np.flatnonzero(bounds <= reach(query, worst)):
                        if first or cell != home:
                            rows += [row] * int(parts[cell])
                            targets += [int(numbers[cell])] * int(parts[cell])
                            pieces += range(int(parts[cell]))
                chosen = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [chosen["query_id"], chosen["v"], chosen["worst"], pa.array(targets, pa.int64()), pa.array(pieces, pa.int64())],
                    names=["query_id", "v", "worst", "cell", "part"],
                )

        return run

    deal = vectors.sparkSession.createDataFrame([(int(c), int(n)) for c, n in zip(numbers, parts)], "cell long, parts long")
    stored = placed.join(deal, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            cell = Cell(left["vec_id"].to_numpy(), _matrix(left["v"].combine_chunks()), _matrix(left["p"].combine_chunks()))
            asked = _matrix(right["v"].combine_chunks())
            for own, query, worst in zip(right["query_id"].to_pylist(), asked, right["worst"].to_pylist()):
                ids, scores = cell.search(own, query, query @ directions[:-1], k, worst, reach)
                found += [(own, int(i), float(s)) for i, s in zip(ids, scores)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    def answers(asked: DataFrame, first: bool) -> DataFrame:
        requests = written(
            asked.mapInArrow(visits(first), "query_id long, v array<double>, worst double, cell long, part long"), "visits"
        )
        blocks = requests.groupBy("cell", "part").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("long").alias("blocks"))
        requests = requests.join(blocks, ["cell", "part"]).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
        copies = stored.join(blocks, ["cell", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        keys = ["cell", "part", "block"]
        found = copies.select(*keys, "vec_id", "v", "p").groupBy(*keys).cogroup(
            requests.select(*keys, "query_id", "v", "worst").groupBy(*keys)
        ).applyInArrow(search, "query_id long, vec_id long, score double")
        return written(found, "neighbours")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = answers(queries.withColumn("worst", F.lit(float("-inf"))), True)
    worst = ranked(near).where(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
    further = queries.join(worst, "query_id", "left").withColumn("worst", F.coalesce("worst", F.lit(float("-inf"))))
    return ranked(near.union(answers(further, False))).select("query_id", "rank", "vec_id", "score")
