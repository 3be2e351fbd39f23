"""Stages from raw documents to training sequences. The added texts are made up."""

from __future__ import annotations

import base64
import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_only_known_languages_stay(spark, sf01, scratch):
    root = os.path.join(os.path.dirname(sf01), "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    encoded = base64.b64encode(bytes(range(256)) * 4).decode()
    odd = spark.createDataFrame([(-1, encoded, None), (-2, "12 %", None), (-3, None, None)], documents.schema)
    kept = corpus_pipeline.known_language(spark, documents.unionByName(odd), root)
    assert kept.schema == documents.schema
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(r["doc_id"] for r in documents.select("doc_id").collect())
    # Texts of a few words are too short to tell.
    documents.where("lang <> 'es'").write.parquet(f"{scratch}/documents.parquet")
    unnamed = documents.where("lang = 'es'")
    assert corpus_pipeline.known_language(spark, unnamed, scratch).count() <= 0.05 * unnamed.count()


def test_all_stay_if_no_language_is_named(spark, scratch):
    docs = spark.createDataFrame([(k, f"some text {k}") for k in range(20)], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.known_language(spark, docs, scratch).count() == 20


def test_one_row_of_each_group_stays(spark):
    first, second = (" ".join(f"{w}{k}" for k in range(30)) for w in "ab")
    third = first.upper() + " and so on " * 9
    rows = [(1, first), (1, second), (1, second), (2, first), (3, second + " more"), (None, first), (None, third), (None, third), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (1, second), (None, third), (4, None), (4, "")], key=str)
