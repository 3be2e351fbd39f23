"""Mixing sources to target weights by systematic sampling.

A source's target over its size is the number of copies each of its documents
is expected to have. Along the source's documents, ordered by size, the sum
of expected copies rises steadily; shifted by one random offset per source,
it crosses whole numbers, and a document is taken once for each that it
crosses. So every document gets its expected copies rounded down or up, and
documents of all sizes are taken alike, which keeps the words taken close to
the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panier.sources.sinks import stage

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17
# Random offsets drawn for each source; the one that comes nearest to the
# target is used. One alone can miss it by a long document's words.
OFFSETS = 16


def word_count(text: str | Column = "text") -> Column:
    """Number of words, which are runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Splits a share of all words over the sources.

    sizes: one row per source (source, source_size). Sources in code-point
    order, null last, take `weights` in turn. A target stops at `max_repeats`
    times its source's size, and what is cut off goes to the others by weight
    until none is above. Adds `target` as double.

    Sources reach their limit in the order of limit over weight. Going down
    that order, the first source whose limit is not below the level that the
    rest of the total gives it and all later ones sets the level for them.
    """
    turn = F.array(*map(F.lit, map(float, weights)))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limits = sizes.withColumns(
        {"weight": F.element_at(turn, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")), "limit": max_repeats * F.col("source_size")}
    )
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = limits.withColumn("level", level)
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Decides how often each document enters the mix.

    docs: doc_id, source and text. Returns one row per document: doc_id, size
    in words, source_size, the source's target, `copies`, and `taken`, the
    words of all its copies. The same rows and seed give the same mix. Null
    text has size 0; null sources form a source; documents without words are
    spread like the others and take nothing; repeated rows are documents of
    their own.
    """
    order = [F.col("source").asc_nulls_last(), "size", "doc_id"]
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    # Tasks hold ranges of the order, so the position in it is known from the
    # task and the row, and a large source spreads over many tasks.
    placed = stage(sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "mix-order")
    task = F.shiftright("place", 33)
    parts = placed.groupBy("source", task.alias("task")).agg(F.count("*").alias("n"), F.min("place").alias("first"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage(parts.withColumn("rank", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_repeats)
    known = parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = known.select("p.source", "p.task", (F.col("rank") - F.col("first")).alias("shift"), "source_size", "target", expected.alias("expected"))
    joined = placed.alias("d").join(known.alias("k"), F.expr("d.source <=> k.source AND shiftright(d.place, 33) = k.task"))
    ranked = joined.select("d.*", "source_size", "target", "expected", (F.col("shift") + F.col("place")).alias("rank"))

    def copies(offset: Column) -> Column:
        return F.floor(offset + (F.col("rank") + 1) * F.col("expected")) - F.floor(offset + F.col("rank") * F.col("expected"))

    draws = [F.pmod(F.xxhash64("source", F.lit(seed + k)), F.lit(1 << 32)) / F.lit(float(1 << 32)) for k in range(OFFSETS)]
    missed = [F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")).alias(f"m{k}") for k, o in enumerate(draws)]
    misses = ranked.groupBy("source").agg(*missed)
    chosen = misses.select("source", F.least(*(F.struct(F.col(f"m{k}").alias("missed"), o.alias("offset")) for k, o in enumerate(draws)))["offset"].alias("offset"))
    drawn = ranked.alias("r").join(chosen.alias("c"), F.expr("r.source <=> c.source"))
    taken = drawn.select("doc_id", "size", "source_size", "target", copies(F.col("offset")).cast("long").alias("copies"))
    return taken.withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """`docs` with every document as often as the mix takes it. Every row is a
    document of its own, also where rows share a doc_id or have none."""
    rows = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "mix-rows")
    # Equal rows alone are told apart by their place.
    key = F.struct("doc.doc_id", F.xxhash64("doc.text").alias("hash"), "row").alias("doc_id")
    copies = mix(rows.select(key, "doc.source", "doc.text"), **options).where("copies > 0").select(F.col("doc_id.row").alias("row"), "copies")
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
