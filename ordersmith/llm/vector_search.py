"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves that are quantised separately, so two small
codebooks of K centroids span K x K cells. A query walks through the pairs of
centroids by the sum of their two distances, with a heap, until the cells it
has passed hold a wanted share of all vectors. The vectors in those cells are
then ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# Vectors that the codebooks are trained on, taken by the hash of their id.
TRAINING = 20_000
# Vectors for each cell that the number of centroids aims at, and its limit.
CELL_SIZE, MOST_CENTROIDS = 40, 256
# Share of all vectors that a query ranks. Embeddings with little structure
# need most of it for a recall of 0.9; well clustered ones far less.
SHARE = 0.75
# Queries that are sent to the executors at once, and vectors ranked at once.
QUERIES_AT_ONCE, RANKED_AT_ONCE = 4_000, 256


def _centroids(x: np.ndarray, k: int, seed: int, turns: int = 12) -> np.ndarray:
    random = np.random.default_rng(seed)
    means = x[random.choice(len(x), k, replace=False)].copy()
    for _ in range(turns):
        nearest = _distances(x, means).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, x)
        means[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return means


def _distances(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ means.T + (means**2).sum(axis=1)[None]


def _units(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Both codebooks, the number of vectors in each cell, and the table of
    unit vectors by cell (cell: int, vec_id: long, unit: array<double>)."""

    size: int
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    cells: DataFrame | None

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of vectors to the centroids of each half."""
        cut = self.size // 2
        return _distances(x[:, :cut], self.first), _distances(x[:, cut:], self.second)

    def walk(self, first: np.ndarray, second: np.ndarray, wanted: float) -> list[int]:
        """Cells by the sum of the two distances, until they hold ``wanted`` vectors."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, passed, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(second) + int(b[j])
            held += int(self.counts[cell])
            cells.append(cell)
            for place in ((i + 1, j), (i, j + 1)):
                if place[0] < len(a) and place[1] < len(b) and place not in passed:
                    passed.add(place)
                    heapq.heappush(heap, (first[a[place[0]]] + second[b[place[1]]], *place))
        return cells


def _valid(vectors: DataFrame) -> DataFrame:
    """Vectors with an id, of finite components that are not all zero."""
    number = F.col("embedding").cast("array<double>")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, seed: int = 3) -> MultiIndex:
    """Index ``vectors`` (vec_id: long, embedding: array of numbers).

    Left out are rows without an id, null, empty and zero vectors, those with
    null or non-finite components, and those whose length is not the most
    common one. Other columns are ignored. The codebooks come from TRAINING
    vectors at most; every vector is indexed. Ranges of cells are cut by id
    as well, so a cell with very many vectors spreads over several tasks.
    """
    valid = _valid(vectors)
    lengths = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return MultiIndex(0, np.empty((0, 0)), np.empty((0, 0)), np.empty(0), None)
    size, count = lengths
    valid = valid.where(F.size("embedding") == size)
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING).select("embedding").toArrow()
    x = _units(sample.column(0).combine_chunks(), size)
    k = max(1, min(round((count / CELL_SIZE) ** 0.5), MOST_CENTROIDS, len(x)))
    cut = size // 2
    index = MultiIndex(size, _centroids(x[:, :cut], k, seed), _centroids(x[:, cut:], k, seed + 1), np.empty(0), None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(1), size)
                first, second = index.halves(units)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.argmin(axis=1) * k + second.argmin(axis=1), pa.int32()), batch.column(0),
                     pa.array(list(units), pa.list_(pa.float64()))], ["cell", "vec_id", "unit"])

    assigned = valid.mapInArrow(assign, "cell int, vec_id long, unit array<double>")
    cells = stored(assigned.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id"), "vector_cells")
    counts = np.zeros(k * k, np.int64)
    for cell, n in cells.groupBy("cell").count().collect():
        counts[cell] = n
    return MultiIndex(size, index.first, index.second, counts, cells)


def _ranked(batches: Iterator[pa.RecordBatch], size: int, ids: np.ndarray, units: np.ndarray, visits: np.ndarray,
            k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors of this task for each query."""
    best = np.full((len(ids), k), -np.inf)
    names = np.full((len(ids), k), np.iinfo(np.int64).max)
    for batch in batches:
        cells = batch.column(0).to_numpy()
        vec_ids, vectors = batch.column(1).to_numpy(), _units(batch.column(2), size) if batch.num_rows else None
        edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1)) if len(cells) else []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            asking = np.flatnonzero(visits[:, cells[start]])
            for at in range(start, end, RANKED_AT_ONCE):
                stop = min(at + RANKED_AT_ONCE, end)
                # Rounded so that equal vectors tie, whatever the order of the sums.
                scores = np.round(units[asking] @ vectors[at:stop].T, 12)
                scores[ids[asking][:, None] == vec_ids[None, at:stop]] = -np.inf
                scores = np.concatenate([best[asking], scores], axis=1)
                found = np.concatenate([names[asking], np.broadcast_to(vec_ids[at:stop], (len(asking), stop - at))], axis=1)
                order = np.lexsort((found, -scores), axis=1)[:, :k]
                best[asking] = np.take_along_axis(scores, order, axis=1)
                names[asking] = np.take_along_axis(found, order, axis=1)
    rows, places = np.nonzero(np.isfinite(best))
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[rows]), pa.array(names[rows, places]), pa.array(best[rows, places])], ["query_id", "vec_id", "score"])


def search(index: MultiIndex, queries: DataFrame, k: int = 5, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest indexed vectors of each row of ``queries`` (vec_id,
    embedding), its own id left out.

    Returns query_id, rank (from 1), vec_id and score, the cosine, nearest
    first and ties to the smaller vec_id. Queries that could not be indexed
    give no rows; where there are fewer candidates than ``k``, all are
    returned. Queries go to the executors in blocks of QUERIES_AT_ONCE, each
    of which reads the cells once; only the best of each task are shuffled.
    """
    spark = queries.sparkSession
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if index.cells is not None:
        asked = _valid(queries).where(F.size("embedding") == index.size).dropDuplicates(["vec_id"])
        block: list[tuple[int, list[float]]] = []
        for row in asked.toLocalIterator():
            block.append((row.vec_id, row.embedding))
            if len(block) == QUERIES_AT_ONCE:
                found = found.unionByName(_search_block(index, block, k, share))
                block = []
        if block:
            found = found.unionByName(_search_block(index, block, k, share))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search_block(index: MultiIndex, block: list[tuple[int, list[float]]], k: int, share: float) -> DataFrame:
    ids = np.array([i for i, _ in block], np.int64)
    units = _units(pa.array([v for _, v in block], pa.list_(pa.float64())), index.size)
    visits = np.zeros((len(ids), len(index.counts)), np.bool_)
    for place, halves in enumerate(zip(*index.halves(units), strict=True)):
        visits[place, index.walk(*halves, share * index.counts.sum())] = True
    shared = index.cells.sparkSession.sparkContext.broadcast((ids, units, visits))
    size = index.size
    return index.cells.mapInArrow(lambda batches: _ranked(batches, size, *shared.value, k),
                                  "query_id long, vec_id long, score double")
