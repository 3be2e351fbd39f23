"""From raw documents to training sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps with the
columns of `docs`; the last returns packed sequences. `run` writes every
stage's result as Parquet and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm import languages, mixing, packing, quality, queries
from panier.llm.near_duplicates import near_duplicates
from panier.llm.tokens import tokenizer_json
from panier.sources.sinks import stage


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that no column of `docs` can
    clash with what an operator adds."""
    return docs.select(F.struct("*").alias("doc"), "text")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier accepts."""
    scored = quality.score_quality(_whole(docs), queries.quality_model(spark, sf_dir))
    return scored.where("predicted = 1").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in the languages that the corpus names. Very short texts
    hold too little to tell and stay, if they have a letter."""
    corpus = queries.table(spark, sf_dir, "documents")
    trees = queries.language_model(corpus)
    return languages.in_known_language(docs, trees, languages.usual_costs(corpus.where(queries.held_out()), trees))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that of the least
    doc_id, or one without a doc_id if no other is in the group. Every row is
    a document of its own. Texts without words all stay."""
    numbered = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")), "numbered")
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("number"), "component_id")
    order = numbered.select("number", F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc.doc_id", F.xxhash64("doc.text").alias("hash"), "number").alias("order"))
    kept = groups.join(order, "number").groupBy("component_id").agg(F.min("order")["number"].alias("number"))
    return numbered.join(kept, "number", "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as the sources' target weights ask for."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences that all hold the same mixture."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
