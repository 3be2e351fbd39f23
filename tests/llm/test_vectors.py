from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panier.llm.nearest import nearest_neighbours
from panier.llm.top_scores import top_scores
from panier.llm.vector_blocks import QUERY_ROWS, pack, query_rows


def _rows(vectors, first=0):
    return [(first + k, [float(x) for x in v]) for k, v in enumerate(vectors)]


def _best(vectors, asked, k, similarity):
    out = {}
    for query in asked:
        scores = [(-similarity(vectors[query], v), i) for i, v in vectors.items() if i != query]
        out[query] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    some = rng.normal(size=(300, 6)).round(2)
    some[100:180] = some[7]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (None, [1.0] * 6), (905, [])]
    table = spark.createDataFrame(_rows(some) + [(7, some[7].tolist())] + odd, "vec_id long, embedding array<float>")
    return table, {i: np.float32(v).astype(float) for i, v in enumerate(some)}


def test_top_scores_are_exact(vectors):
    table, known = vectors
    whole = {i: np.floor(v * 1024).astype(int) for i, v in known.items()}
    got = _found(top_scores(table, F.col("vec_id") % 10 == 0, k=10))
    assert got == _best(whole, range(0, 300, 10), 10, lambda a, b: int(a @ b))


def test_visiting_every_cell_is_exact(vectors):
    table, known = vectors
    got = _found(nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5, share=1.0))
    want = _best(known, range(0, 300, 10), 5, lambda a, b: round(a @ b / np.linalg.norm(a) / np.linalg.norm(b), 12))
    assert {q: [i for i, _ in r] for q, r in got.items()} == {q: [i for i, _ in r] for q, r in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-11 for q in want for a, b in zip(got[q], want[q], strict=True))


def test_recall_of_the_index(spark, sf01):
    table = spark.read.parquet(os.path.join(sf01, "embeddings.parquet"))
    asked = F.col("vec_id") % 10 == 0
    exact, found = (_found(nearest_neighbours(table, asked, share=s)) for s in (1.0, 0.6))
    hits = sum(len({i for i, _ in exact[q]} & {i for i, _ in found[q]}) for q in exact)
    assert hits >= 0.9 * sum(map(len, exact.values()))


@pytest.mark.parametrize("search", [nearest_neighbours, top_scores])
def test_few_or_no_vectors(spark, search):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search(none, F.lit(True)).count() == 0
    two = spark.createDataFrame(_rows([[1.0, 2.0], [2.0, 1.0]]), "vec_id long, embedding array<float>")
    assert {q: [i for i, _ in r] for q, r in _found(search(two, F.lit(True))).items()} == {0: [1], 1: [0]}


@pytest.mark.parametrize("size", range(3, 9))
def test_small_tables_fill_the_ranks(spark, size):
    table = spark.createDataFrame(_rows(np.random.default_rng(size).normal(size=(size, 4))), "vec_id long, embedding array<float>")
    got = _found(nearest_neighbours(table, F.lit(True), k=5))
    assert {q: len(r) for q, r in got.items()} == dict.fromkeys(range(size), min(5, size - 1))


@pytest.mark.parametrize("search", [nearest_neighbours, top_scores])
def test_queries_are_not_broadcast(vectors, search):
    found = search(vectors[0], F.col("vec_id") % 10 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_query_blocks_are_filled_and_the_index_is_not_read_from_files(vectors):
    spread = vectors[0].where("vec_id < 300").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).repartition(40)
    blocks = pack(query_rows(spread, F.lit(True)), QUERY_ROWS, lambda block: (np.arange(len(block)), b""))
    assert blocks.count() == 1
    found = top_scores(vectors[0], F.col("vec_id") % 10 == 0)
    assert not [path for path in found.inputFiles() if "index" in path]
