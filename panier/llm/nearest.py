"""Approximate nearest neighbours by an inverted multi-index.

Two codebooks quantise the two halves of every vector; a pair of centroids is
a cell of the index. A query goes through the cells in ascending order of
their summed distance, which a heap finds without sorting them all, until
they hold the wanted share of the index. The entries of these cells are then
compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panier.sources.sinks import stage

from .vector_blocks import ENTRY_ROWS, QUERY_ROWS, distinct_vectors, matrix, pack, query_rows, search, top_entries, usable_vectors

CENTROIDS = 64
SAMPLE_ROWS = 20_000
# Vectors of many independent dimensions have neighbours in many cells. On such
# data 0.3 of the index gives a recall of 0.88, 0.6 of it over 0.95.
VISITED_SHARE = 0.6


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square over- or underflows.
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1))


class Codebooks:
    """Centroids of the two halves of unit vectors, fitted by k-means."""

    def __init__(self, sample: np.ndarray, centroids: int, rounds: int = 12):
        self.cut = sample.shape[1] // 2
        self.halves = [self._fit(half, centroids, rounds) for half in self._split(sample)]

    def _split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.cut], vectors[:, self.cut :]]

    def _fit(self, points: np.ndarray, centroids: int, rounds: int) -> np.ndarray:
        chosen = np.random.default_rng(0).permutation(len(points))[:centroids]
        centres = points[chosen]
        for _ in range(rounds):
            nearest = _distances(points, centres).argmin(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            counts = np.bincount(nearest, minlength=len(centres))[:, None]
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        return centres

    @property
    def cells(self) -> int:
        return len(self.halves[0]) * len(self.halves[1])

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (_distances(h, c).argmin(axis=1) for h, c in zip(self._split(vectors), self.halves, strict=True))
        return first * len(self.halves[1]) + second

    def visits(self, vectors: np.ndarray, counts: np.ndarray, enough: float) -> np.ndarray:
        """For each vector (row), which cells (column) it visits."""
        out = np.zeros((len(vectors), self.cells), bool)
        near = [_distances(h, c) for h, c in zip(self._split(vectors), self.halves, strict=True)]
        width = len(self.halves[1])
        for row, (first, second) in enumerate(zip(*near, strict=True)):
            a, b = np.argsort(first), np.argsort(second)
            da, db, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
            heap, covered = [(da[0] + db[0], 0, 0)], 0
            while heap and covered < enough:
                _, i, j = heapq.heappop(heap)
                cell = a[i] * width + b[j]
                out[row, cell] = True
                covered += counts[cell]
                # (i, j) follows (i, j - 1), and (i, 0) follows (i - 1, 0).
                if j + 1 < len(db):
                    heapq.heappush(heap, (da[i] + db[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(da):
                    heapq.heappush(heap, (da[i + 1] + db[0], i + 1, 0))
        return out


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 5, share: float = VISITED_SHARE, centroids: int = CENTROIDS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The `k` nearest rows found for each query row, by cosine.

    table: vec_id and embedding. queries: which rows of (vec_id, vector) ask.
    share: part of the index that each query visits; 1 compares everything.
    The codebooks are fitted on at most `sample_rows` distinct vectors; every
    vector is indexed. Returns query_id, rank from 1, vec_id and score, the
    cosine in double precision. Ties go to the smaller vec_id. Zero vectors
    and those that `usable_vectors` leaves out take no part. With fewer than
    `k` other vectors, all are returned.
    """
    usable = usable_vectors(table).where(F.exists("vector", lambda x: x != 0))
    vectors = stage(usable, "vectors")
    entries = stage(distinct_vectors(vectors, k + 1), "distinct-vectors")
    sample = entries.orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    books = Codebooks(_unit(matrix(sample.column("vector").combine_chunks())), centroids)

    def by_cell(block: np.ndarray) -> tuple[np.ndarray, bytes]:
        cells = books.cell_of(_unit(block))
        order = np.argsort(cells, kind="stable")
        return order, cells[order].astype(np.int32).tobytes()

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = books.cell_of(_unit(matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=[*batch.schema.names, "cell"])

    placed = stage(entries.mapInArrow(with_cell, "vector array<double>, ids array<long>, cell long"), "cells")
    counts = np.zeros(books.cells, np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        counts[cell] = n
    # Blocks of few cells each; a large cell spreads over several tasks.
    near = placed.repartitionByRange("cell", F.xxhash64("vector")).sortWithinPartitions("cell")
    index = stage(pack(near, ENTRY_ROWS, by_cell), "multi-index")
    # A query's own vector is one of the entries, so k others take k + 1.
    enough = max(share * counts.sum(), k + 1)

    def visited(block: np.ndarray) -> tuple[np.ndarray, bytes]:
        return np.arange(len(block)), np.packbits(books.visits(_unit(block), counts, enough), axis=1).tobytes()

    def best_of(asked: np.ndarray, visits: bytes, block: np.ndarray, cells: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        visit = np.unpackbits(np.frombuffer(visits, np.uint8).reshape(len(asked), -1), axis=1).astype(bool)
        asked, block, cell = _unit(asked), _unit(block), np.frombuffer(cells, np.int32)
        scores = np.full((len(asked), len(block)), -np.inf)
        bounds = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            asking = np.flatnonzero(visit[:, cell[lo]])
            scores[asking, lo:hi] = asked[asking] @ block[lo:hi].T
        for query in range(len(asked)):
            top = top_entries(scores[query], k + 1)
            top = top[scores[query, top] > -np.inf]
            yield query, top, scores[query, top]

    asking = pack(query_rows(vectors, queries), QUERY_ROWS, visited)
    return search(index, stage(asking, "queries"), k, best_of, "double")
