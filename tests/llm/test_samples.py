"""Bounded samples are those that sorting all rows would give."""

from __future__ import annotations

from pyspark.sql import functions as F

from panier.llm.samples import SLACK, has_low_hash


def test_lowest_hashes_pass(spark):
    rows = spark.range(20_000).withColumn("hash", F.xxhash64("id"))
    low = rows.where(has_low_hash("id", 50, F.lit(20_000)))
    assert low.orderBy("hash").limit(50).collect() == rows.orderBy("hash").limit(50).collect()
    assert 50 < low.count() < 2 * SLACK * 50


def test_small_tables_pass_whole(spark):
    assert spark.range(100).where(has_low_hash("id", 50, F.lit(100))).count() == 100
