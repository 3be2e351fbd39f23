"""Grouping, classifying and mixing documents. The texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panier.llm import languages, mixing, quality, queries
from panier.llm.near_duplicates import BANDS, estimated_similarity, near_duplicates, registers, shingle_set

DOCS = "doc_id long, source string, text string"


def _sets(text, words):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    n = min(words, len(w))
    return frozenset(tuple(w[k : k + n]) for k in range(len(w) - n + 1)) if w else frozenset()


def _components(docs, words):
    parent = {d: d for d, _ in docs}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(d, _sets(t, words)) for d, t in docs]
    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                lo, hi = sorted((root(a), root(b)))
                parent[hi] = lo
    return {d: (len(s), root(d), root(d) == d) for d, s in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs(spark, words):
    rng = random.Random(words)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one  Two\n", "É two", "é two"]
    for size in (4, 9, 60, 150):
        for _ in range(6):
            base = [rng.choice(vocabulary) for _ in range(size)]
            texts += [" ".join(w if rng.random() > edits else rng.choice(vocabulary) for w in base) for edits in (0, 0, 0.01, 0.03, 0.05, 0.1)]
    crowd = [rng.choice(vocabulary) for _ in range(100)]
    texts += [" ".join(w if rng.random() > 0.04 else rng.choice(vocabulary) for w in crowd) for _ in range(150)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=words)
    assert {r[0]: (r[1], r[2], r[3]) for r in got.collect()} == _components(docs, words)


def test_links_with_low_estimates(spark):
    docs = []
    for k in range(0, 20_000, 2):
        pair = [" ".join(f"w{k}x{i}" for i in range(n)) for n in (4, 5)]
        same = np.equal(*(registers(shingle_set(text, 1)) for text in pair))
        if estimated_similarity(same.mean(), 4, 5) < 0.7 and same.reshape(BANDS, -1).all(axis=1).any():
            docs += zip((k, k + 1), pair, strict=True)
    assert len(docs) >= 4
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=1)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {d: d - d % 2 for d, _ in docs}


def test_odd_rows_in_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (4, "a b c"), (5, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True), (4, 1, 1, False), (5, 0, 5, True)], key=str)


def test_targets_reshare_what_is_cut_off(spark):
    sizes = {"a": 10, "b": 1000, "c": 400, "d": 5, None: 90}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2, 3, 1), strict=True))
    want, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        total = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / total > 2 * sizes[s]}
        if not above:
            want |= {s: left * weights[s] / total for s in open_sources}
            break
        want |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2.0 * sizes[s] for s in above)
        open_sources -= above
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(want)


def test_mix_meets_targets_and_repeats(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    assert {tuple(r) for r in rows} == {tuple(r) for r in mixing.mix(docs.repartition(5)).collect()}
    by_target = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_target.setdefault((r["target"], r["source_size"]), []).append(r["taken"])
    for (target, _), taken in by_target.items():
        assert sum(taken) == pytest.approx(target, rel=0.1)


def test_mixed_documents_keep_their_columns(spark):
    rows = [(k, None if k % 5 == 0 else f"s{k % 2}", "a b" * (k % 7), k) for k in range(60)] + [(None, "s1", None, 1)]
    docs = spark.createDataFrame(rows, DOCS + ", copies int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_of_their_own_are_mixed_alone(spark):
    rows = [((None, 1, k)[k % 3], f"s{k % 2}", " ".join(["w"] * (k % 40 + 1))) for k in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    words = lambda df: {r["source"]: r["words"] for r in df.groupBy("source").agg(F.sum(mixing.word_count()).alias("words")).collect()}
    taken = words(mixing.mixed_documents(docs))
    targets = {r["source"]: r["target"] for r in mixing.mix(docs).select("source_size", "target").distinct().join(
        docs.groupBy("source").agg(F.sum(mixing.word_count()).alias("source_size")), "source_size").collect()}
    assert taken == pytest.approx(targets, rel=0.01)


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return spark.read.parquet(os.path.join(os.path.dirname(sf01), "sf0.1", "documents.parquet"))


def test_languages_of_held_out_documents(spark, documents):
    got = languages.identify(documents.where(queries.held_out()), queries.language_model(documents))
    right, total = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.98 * total


def test_code_lengths_are_those_of_a_distribution(spark, documents):
    trees = queries.language_model(documents.limit(200))
    known, costs = trees.tables
    assert known.max() * 256 + 255 < len(costs)
    # Escapes leave some probability unused, and never make it exceed 1.
    totals = np.exp2(-costs.astype(float)).reshape(-1, 256, len(trees.languages)).sum(axis=1)
    assert totals.max() < 1 + 1e-4
    whole = trees.code_lengths(["the text of this", "", None])
    assert (whole[0] > 0).all() and (whole[1:] == 0).all()


def test_texts_without_language(spark, documents):
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 % ½ ² ①", "x"), (4, "la casa de la mesa", "x")], "doc_id long, text string, score string")
    got = {r["doc_id"]: r for r in languages.identify(odd, queries.language_model(documents.limit(500))).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3
    assert got[4]["lang_pred"] != "und" and 0 <= got[4]["score"] <= 1
    nothing = languages.train(documents.limit(0))
    assert {r["lang_pred"] for r in languages.identify(odd, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf01, documents):
    root = os.path.join(os.path.dirname(sf01), "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).where(queries.held_out())
    scored = quality.score_quality(documents, queries.quality_model(spark, root)).join(labels, "doc_id")
    rows = scored.select("quality", "predicted").toPandas()
    assert (rows[rows.quality == 1].predicted == 1).mean() >= 0.98
    assert (rows[rows.quality == 0].predicted == 0).mean() >= 0.7


def test_quality_without_labels(spark, documents):
    model = quality.train(documents.limit(5), spark.createDataFrame([], "doc_id long, quality int"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], "doc_id long, text string")
    assert [r["score"] for r in quality.score_quality(odd, model).collect()] == [0.5] * 3


def test_usual_costs_come_from_all_documents(spark):
    # Made-up texts: 500 repeat what was learned, 700 others are foreign to it.
    texts = ["the cat sat on the mat and ate"] * 500 + ["QXJZ 0193 %& KWV 7725 #@"] * 700
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    trees = languages.train(docs.where("doc_id < 400"))
    foreign = trees.code_lengths(texts[-1:])[0, 0] / len(texts[-1])
    halves = [languages.usual_costs(d, trees)[0] for d in (docs, docs.where("doc_id < 500"))]
    assert abs(halves[0] - foreign) < 0.001 and halves[1] < foreign / 2
