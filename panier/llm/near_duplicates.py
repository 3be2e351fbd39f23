"""Near-duplicate documents by HyperMinHash.

A document is its set of word shingles. Each register of its signature keeps
the least of a hash over the set in 16 bits: the count of leading zeros and
the mantissa bits that follow. Documents that agree on all registers of a band
become candidates; the registers estimate the Jaccard similarity, corrected
for values that agree by chance; and the full sets confirm each link.

A group of near copies is joined in two steps instead of by all its pairs.
First each document of a band's bucket is compared with one leader. Then only
buckets that still hold documents of several components are looked at again,
and there only pairs of different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panier.functions.components import connected_components
from panier.sources.sinks import stage

from .words import mixed, word_hashes

WORDS = 5
SIMILAR_PERCENT = 80
# At a similarity of 0.8, 32 bands of 5 registers miss 3 pairs in a million.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Estimates stray by 0.03 at a similarity of 0.8. At 6 times that, they keep all but 5 in a billion links for the full sets to confirm.
MARGIN = 0.2
LEADERS = 3
BUCKET_ROWS = 512

_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, (2, REGISTERS), dtype=np.uint32) | np.uint32(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of `words` words. A text with
    fewer words is one shingle, a text without words has none."""
    w = word_hashes((text or "").encode("utf-8", "surrogatepass"), fold_case=True)
    if not len(w):
        return w
    n = min(words, len(w))
    out = np.zeros(len(w) - n + 1, np.uint64)
    for k in range(n):
        out = mixed(out + w[k : len(w) - n + 1 + k])
    return np.unique(out)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash signature of a set as 16-bit registers."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 2048):
        a, b = low[at : at + 2048, None], high[at : at + 2048, None]
        least = np.minimum(least, (a * _FACTORS[0] + b * _FACTORS[1]).min(axis=0))
    mantissa, length = np.frexp(least.astype(np.float64))
    zeros = (32 - length).astype(np.uint16)
    return (zeros << MANTISSA_BITS) | ((mantissa * (2 << MANTISSA_BITS)).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def estimated_similarity(same: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers.

    Two different minima fall on one register value with the probability of
    meeting in a cell of width 0.72 / 2**bits of their size, on average.
    """
    total = size_a + size_b
    chance = 0.7213 / (1 << MANTISSA_BITS) * (size_a / total) * (size_b / total) * 2
    return (same - chance) / (1 - chance)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                rows, out = batch.slice(lo, 1000), []
                for text in rows.column("text"):
                    s = shingle_set(text.as_py(), words)
                    out.append((len(s), hashlib.blake2b(s, digest_size=16).digest(), registers(s).tobytes()) if len(s) else (0, None, None))
                size, digest, signature = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(signature, pa.binary())],
                    names=["doc_id", "n_shingles", "digest", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, digest binary, signature binary")


def _band_keys() -> Column:
    """One row per band: its number and its registers' bytes."""
    width = 2 * BAND_REGISTERS
    return F.posexplode(F.array(*(F.substring("signature", 1 + k * width, width) for k in range(BANDS)))).alias("band", "key")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents whose doc_id is wanted."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                rows = batch.slice(lo, 1000)
                shingles = [shingle_set(text.as_py(), words).tobytes() for text in rows.column("text")]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(shingles, pa.binary())], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stage(texts.mapInArrow(sets, "doc_id long, shingles binary"), "shingles")


def _similar(x: pa.Scalar, y: pa.Scalar, percent: int) -> bool:
    """Whether two sets, given as their sorted hashes, are similar enough."""
    both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [_similar(x, y, percent) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    first, second = (sets.select(F.col("doc_id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    return stage(pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "similar")


def _estimated(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose signatures (sa, sb) promise at least this similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sa", "sb"))
            guess = estimated_similarity((x == y).mean(axis=1), *(batch.column(c).to_numpy() for c in ("na", "nb")))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(guess >= least))

    return pairs.select("a", "b", "sa", "sb", "na", "nb").mapInArrow(compare, "a long, b long")


def _open_pairs(members: DataFrame, least: float) -> DataFrame:
    """What may still connect different components, by bucket.

    members: band, key, n (rows of the bucket), doc_id, component, n_shingles
    and signature. Large buckets are cut into slices, and every two slices
    meet in a row of their own. Returns a row for each meeting with pairs that
    may be similar, the likeliest first: `meeting`, the documents `ids` and
    their `components`, and `pairs` of positions in these. A pair counts in
    the first band it shares.
    """
    slices = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), slices).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
    fields = F.struct("doc_id", "component", "n_shingles", "signature", "own")
    groups = dealt.groupBy("band", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")).agg(F.collect_list(fields).alias("rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for band, lo, hi, rows in zip(*(batch.column(c) for c in ("band", "lo", "hi", "rows")), strict=True):
                columns = rows.values
                ids, component, size, part = (columns.field(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "own"))
                if (component == component[0]).all():
                    continue
                signature = np.frombuffer(b"".join(columns.field("signature").to_pylist()), np.uint16).reshape(-1, REGISTERS)
                crossing, pairs, guesses = lo.as_py() != hi.as_py(), [], []
                for row in range(len(ids)):
                    others = np.flatnonzero((component > component[row]) & ((part != part[row]) | (not crossing)))
                    same = signature[others] == signature[row]
                    guess = estimated_similarity(same.mean(axis=1), size[others], size[row])
                    near = np.flatnonzero(guess >= least)
                    near = near[same[near].reshape(len(near), BANDS, BAND_REGISTERS).all(axis=2).argmax(axis=1) == band.as_py()]
                    pairs.append(np.column_stack([np.full(len(near), row), others[near]]))
                    guesses.append(guess[near])
                pairs = np.concatenate(pairs)[np.argsort(-np.concatenate(guesses), kind="stable")]
                if len(pairs):
                    used, at = np.unique(pairs, return_inverse=True)
                    out.append((ids[used].tolist(), component[used].tolist(), at.astype(np.int32).tobytes()))
            columns = zip(*out, strict=True) if out else ([], [], [])
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["ids", "components", "pairs"])

    found = groups.mapInArrow(compare, "ids array<long>, components array<long>, pairs binary")
    return stage(found.withColumn("meeting", F.monotonically_increasing_id()), "open-pairs")


def _connecting(sets: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs of components (a, b) that a confirmed link connects. A pair that
    others of its meeting have connected already needs no look."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for ids, components, pairs, found in zip(*(batch.column(c) for c in ("ids", "components", "pairs", "found")), strict=True):
                shingles = dict(zip(found.values.field("doc_id").to_pylist(), found.values.field("shingles"), strict=True))
                ids, components = ids.as_py(), components.as_py()
                joined = {c: c for c in components}
                for x, y in np.frombuffer(pairs.as_py(), np.int32).reshape(-1, 2).tolist():
                    a, b = joined[components[x]], joined[components[y]]
                    if a != b and _similar(shingles[ids[x]], shingles[ids[y]], percent):
                        links.append((a, b))
                        joined = {c: a if j == b else j for c, j in joined.items()}
            a, b = zip(*links, strict=True) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    wanted = meetings.select("meeting", F.explode("ids").alias("doc_id")).join(sets, "doc_id")
    found = wanted.groupBy("meeting").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("found"))
    return meetings.join(found, "meeting").select("ids", "components", "pairs", "found").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups documents whose shingle sets are linked.

    docs: doc_id and text. Two documents are linked if their sets of
    `words`-word shingles share at least `percent` hundredths of their union.
    Returns one row per document: doc_id, n_shingles, component_id (the least
    doc_id reachable over links) and kept (whether that is its own).

    A text without words is linked with nothing. Rows that share a doc_id
    count as one document if they share their text too; a null doc_id is
    linked with nothing and kept, with a null component_id.
    """
    signed = stage(_signatures(docs, words), "signatures")
    real = signed.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    alike = real.groupBy("digest", "n_shingles", "signature").agg(F.min("doc_id").alias("doc_id"))
    sets = stage(alike, "distinct-sets")
    bands = sets.select("doc_id", _band_keys())
    order = F.struct(F.xxhash64("doc_id").alias("h"), "doc_id")
    buckets = stage(bands.groupBy("band", "key").agg(F.min(order)["doc_id"].alias("leader"), F.count("*").alias("n")).where("n > 1"), "buckets")
    members = stage(bands.join(buckets, ["band", "key"]), "members")

    least = percent / 100 - MARGIN
    # Of its leaders, a document tries those that it shares most bands with.
    # What these do not connect is left to the second step.
    shared = members.where("doc_id <> leader").groupBy("doc_id", "leader").agg(F.count("*").alias("bands"))
    closest = Window.partitionBy("doc_id").orderBy(F.desc("bands"), "leader")
    tried = shared.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= LEADERS)
    led = tried.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    first, second = (sets.select(F.col("doc_id").alias(i), F.col("signature").alias(f"s{i}"), F.col("n_shingles").alias(f"n{i}")) for i in "ab")
    full = _shingle_sets(docs, members.select("doc_id").distinct(), words)
    components = connected_components(_confirmed(full, _estimated(led.join(first, "a").join(second, "b"), least), percent))

    placed = sets.join(components, sets["doc_id"] == components["node"], "left")
    placed = stage(placed.select("doc_id", "n_shingles", "signature", F.coalesce("component", "doc_id").alias("component")), "placed")
    named = members.select("band", "key", "n", "doc_id").join(placed.select("doc_id", "component"), "doc_id")
    unsettled = named.groupBy("band", "key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    again = members.select("band", "key", "n", "doc_id").join(unsettled.select("band", "key"), ["band", "key"]).join(placed, "doc_id")
    merged = connected_components(_connecting(full, _open_pairs(again, least), percent))
    joined = placed.join(merged.select(F.col("node").alias("component"), F.col("component").alias("least")), "component", "left")
    joined = joined.select("doc_id", F.coalesce("least", "component").alias("component"))
    groups = sets.select("digest", "doc_id").join(joined, "doc_id").select("digest", "component")
    out = signed.join(groups, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == component, F.lit(True))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
