"""Exact top-k search by inner product with an impact-ordered index.

Components are whole numbers. Each block of the index keeps its vectors'
components as postings in segments of descending quantised impact: the number
of bits of the impact. A search adds up one segment after the other. What the
segments to come can still add to a vector is at most the norm of its open
components times the norm of the query. Once this proves that few vectors can
be among the best, the search stops and scores those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panier.sources.sinks import stage

from .vector_blocks import ENTRY_ROWS, QUERY_ROWS, distinct_vectors, pack, query_rows, search, top_entries, usable_vectors

SCALE = 1024
# Scoring a vector anew costs about as much as this share of a segment.
RESCORED_SHARE = 0.04
# Bounds exclude few vectors while more than this share of the squares is open,
# so the segments up to there are added up at once.
OPEN_SHARE = 3e-3


def impact_order(block: np.ndarray) -> bytes:
    """The postings of a block's vectors, highest impact first: each is the
    place of a component in the block, as an unsigned 32-bit integer."""
    places = np.flatnonzero(block)
    return places[np.argsort(-_level(block, places), kind="stable")].astype("<u4").tobytes()


def _level(block: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The quantised impact of the components at `places`."""
    return np.frexp(np.abs(block.ravel()[places]))[1].astype(np.int16)


def possible_members(asked: np.ndarray, block: np.ndarray, postings: np.ndarray, k: int) -> np.ndarray:
    """For each query (row), which entries (column) may be among its `k` best."""
    size = len(block)
    sums, possible = np.zeros((len(asked), size)), np.ones((len(asked), size), bool)
    if size <= k:
        return possible
    norms = np.linalg.norm(asked, axis=1)
    open_squares = (block**2).sum(axis=1)
    added = np.cumsum([0.0, *block.ravel()[postings] ** 2])
    ends = np.flatnonzero(np.diff(_level(block, postings))) + 1
    bounds = [0, *ends[added[-1] - added[ends] <= OPEN_SHARE * added[-1]].tolist(), len(postings)]
    active = np.arange(len(asked))
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        impacts = np.zeros_like(block)
        impacts.ravel()[postings[lo:hi]] = block.ravel()[postings[lo:hi]]
        sums[active] += asked[active] @ impacts.T
        open_squares -= (impacts**2).sum(axis=1)
        # The small part on top covers what rounding may have lost.
        slack = norms[active, None] * np.sqrt(np.maximum(open_squares, 0)) * (1 + 1e-9) + 1e-9 * norms[active, None] + 0.5
        sure = np.partition(sums[active] - slack, -k, axis=1)[:, -k, None]
        possible[active] = sums[active] + slack >= sure
        active = active[possible[active].sum(axis=1) > max(k, RESCORED_SHARE * size)]
        if not len(active):
            break
    return possible


def top_scores(table: DataFrame, queries: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The `k` rows with the highest inner product for each query row.

    table: vec_id and embedding; components x count as floor(scale * x).
    queries: which rows of (vec_id, vector) ask. Returns query_id, rank from
    1, vec_id and score. The result is exact for components up to a million
    in size. Ties go to the smaller vec_id. Rows that `usable_vectors` leaves
    out take no part; zero vectors do. With fewer than `k` other vectors, all
    are returned.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = stage(usable_vectors(table).withColumn("vector", whole), "vectors")

    def best_of(asked: np.ndarray, _: bytes, block: np.ndarray, extra: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        possible = possible_members(asked, block, np.frombuffer(extra, "<u4"), k + 1)
        weights, entries = asked.astype(np.int64), block.astype(np.int64)
        for query, row in enumerate(possible):
            members = np.flatnonzero(row)
            scores = entries[members] @ weights[query]
            top = top_entries(scores, k + 1)
            yield query, members[top], scores[top]

    index = pack(distinct_vectors(vectors, k + 1), ENTRY_ROWS, lambda block: (np.arange(len(block)), impact_order(block)))
    asking = pack(query_rows(vectors, queries), QUERY_ROWS, lambda block: (np.arange(len(block)), b""))
    # Blocks go straight to their searches: reading them from files would put
    # a hundred or more at once into the memory of every task.
    return search(index, stage(asking, "queries"), k, best_of, "long")
