"""The corpus operators applied to the standard tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.sources.sinks import scratch_path

from . import alignment, archive, attribution, fill_in_middle, languages, mixing, near_duplicates, nearest, packing, quality, repeated_passages, token_files, top_scores
from .tokens import tokenizer_json


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokenizer_json(), end_id=1, special_tokens=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Positions, lengths and checksums of all documents, read from token files."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_json(), end_id=0, metadata=("source", "lang"), special_tokens=True)
    return token_files.with_checksums(token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "tokens"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archive of all pages holds, read back from it."""
    path = scratch_path(spark, "archive")
    archive.write_archive(table(spark, sf_dir, "pages"), path, captured_at="2025-01-01T00:00:00Z")
    return archive.record_summary(archive.read_archive(spark, path))


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return attribution.section_tokens(table(spark, sf_dir, "documents"), tokenizer_json())


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each document."""
    return mixing.mix(table(spark, sf_dir, "documents")).drop("copies")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return nearest.nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def highest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one."""
    return top_scores.top_scores(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), words=2)


def held_out() -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_model(docs: DataFrame) -> languages.ContextTrees:
    return languages.train(docs.where(~held_out()))


def quality_model(spark: SparkSession, sf_dir: str) -> quality.CompressionModel:
    return quality.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out()))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    docs = table(spark, sf_dir, "documents")
    asked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return languages.identify(asked, language_model(docs)).drop("text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document."""
    asked = table(spark, sf_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return quality.score_quality(asked, quality_model(spark, sf_dir)).drop("text")


def unique_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur twice."""
    kept = repeated_passages.without_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    pieces = alignment.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return alignment.link_summary(table(spark, sf_dir, "documents"), tokenizer_json(), pieces)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in the form that teaches a model to fill in a middle."""
    both = fill_in_middle.restored(fill_in_middle.fill_in_middle(table(spark, sf_dir, "documents")))
    hashes = (F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
    return both.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)
