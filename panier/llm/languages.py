"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte's
probability comes from the longest context in which it was seen in training;
every shorter step pays that context's escape probability. With the statistics
frozen, a text's code length in each language is a sum over its bytes, and the
language that codes it shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .samples import has_low_hash

UNDETERMINED = "und"
SAMPLE_DOCS = 400
MAX_CONTEXTS = 1 << 14
# A text's evidence counts as if it were at most this long, as neighbouring
# bytes tell much the same.
EVIDENCE_BYTES = 64
# Encoded data take 7 times a language's usual bits per byte, most texts of other
# languages 3 times as many. Mixed languages, capitals and codes within a text
# take up to twice as many; in short texts more, but few bits in all.
FOREIGN_RATIO = 2.5
FOREIGN_SLACK_BITS = 512
# Bits per byte, a power of two.
COST_STEP = 2**-10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def has_letter(text: str | None) -> bool:
    """Whether the text has a letter of any script; `½` and `²` are none."""
    return any(map(str.isalpha, text or ""))


def byte_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z lower-cased, each byte's three predecessors
    as one number, and the texts' starts. Every text follows three zeros."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b"".join(b"\0\0\0" + r for r in raw), np.uint8)]
    starts = np.cumsum([0] + [len(r) + 3 for r in raw])
    wide = data.astype(np.uint32)
    before = np.zeros(len(data), np.uint32)
    before[3:] = (wide[:-3] << 16) | (wide[1:-2] << 8) | wide[2:-1]
    own = np.ones(len(data), bool)
    for k in range(3):
        own[starts[:-1] + k] = False
    return data[own], before[own], starts - 3 * np.arange(len(starts))


class ContextTrees:
    """Code lengths of bytes in their contexts, for each language.

    grams: three context bytes and the byte itself as one number, with its
    count, for each language. Of the contexts of three bytes, the
    `MAX_CONTEXTS` most frequent are kept; others end at two.
    """

    def __init__(self, languages: list[str], grams: list[tuple[np.ndarray, np.ndarray]]):
        self.languages, self.grams = languages, grams

    def __getstate__(self):
        return {"languages": self.languages, "grams": self.grams}

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """For every three bytes the number of their context, and the bits of
        each byte after each context (row) in each language (column)."""
        everything = np.concatenate([g for g, _ in self.grams])
        weight = np.concatenate([n for _, n in self.grams])
        contexts = [np.zeros(1, np.int64)]
        for length in (1, 2, 3):
            seen, at = np.unique((everything >> 8) & ((1 << 8 * length) - 1), return_inverse=True)
            frequent = np.argsort(-np.bincount(at, weight, minlength=len(seen)), kind="stable")[:MAX_CONTEXTS]
            contexts.append(np.sort(seen[frequent]).astype(np.int64))
        costs = np.stack([self._bits(g.astype(np.int64), n, contexts) for g, n in self.grams], axis=-1)
        node, base = np.zeros(1, np.int32), 1
        for length in (1, 2, 3):
            node = np.tile(node, 256)
            node[contexts[length]] = base + np.arange(len(contexts[length]), dtype=np.int32)
            base += len(contexts[length])
        return node, costs.reshape(-1, len(self.languages))

    @staticmethod
    def _bits(grams: np.ndarray, counts: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        levels, above, above_contexts = [], np.full((1, 256), 1 / 256), contexts[0]
        for length, known in enumerate(contexts):
            context = (grams >> 8) & ((1 << 8 * length) - 1)
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            here = known[at] == context
            seen = np.bincount(at[here] * 256 + (grams[here] & 255), counts[here], minlength=len(known) * 256).reshape(-1, 256)
            total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
            shorter = known & ((1 << 8 * max(0, length - 1)) - 1)
            # A frequent context's shorter form is as frequent, but ties may have cut it.
            parent = np.minimum(np.searchsorted(above_contexts, shorter), len(above_contexts) - 1)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            above = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * above[parent])
            above_contexts = known
            levels.append(above)
        return -np.log2(np.concatenate(levels)).astype(np.float32)

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits of each text (row) in each language (column)."""
        node, costs = self.tables
        data, before, starts = byte_runs(texts)
        out = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        for at in range(0, len(data), 1 << 18):
            here = slice(at, at + (1 << 18))
            bits = costs[node[before[here]].astype(np.int64) * 256 + data[here]]
            texts_here, first = np.unique(owner[here], return_index=True)
            out[texts_here] += np.add.reduceat(bits, first, axis=0, dtype=np.float64)
        return out


def _sample(docs: DataFrame, sample_docs: int) -> DataFrame:
    """At most `sample_docs` documents of each language, by a hash of doc_id."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    # One row per language; a shuffle would bring a common language to one task.
    low = known.select("lang", "doc_id").join(F.broadcast(sizes), "lang").where(has_low_hash("doc_id", sample_docs, F.col("size")))
    chosen = low.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample_docs)
    return known.join(F.broadcast(chosen.select("lang", "doc_id").distinct()), ["lang", "doc_id"], "left_semi")


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Learns from at most `sample_docs` documents of each language, chosen by
    a hash of doc_id. docs: doc_id, text and lang; null langs are left out.
    Without any, every text is undetermined."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in sorted(set(languages)):
                data, before, _ = byte_runs(texts[languages == lang].tolist())
                grams, n = np.unique((before.astype(np.int64) << 8) | data, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    counted = _sample(docs, sample_docs).select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow().to_pandas().sort_values(["lang", "gram"])
    learned = {lang: (rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)) for lang, rows in table.groupby("lang")}
    return ContextTrees(list(learned), list(learned.values()))


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Adds `lang_pred` and `score` (0 to 1) to `docs`, from `text` alone.

    Null texts and texts without a letter are "und" with score 0. Columns of
    those names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = kept.sparkSession.sparkContext.broadcast(trees)

    def labelled(rows: pa.RecordBatch, named: list[str], score: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(named, pa.string()), pa.array(score)], names=[*rows.schema.names, "lang_pred", "score"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                texts = rows.column("text").to_pylist()
                real = np.array([bool(trees.languages) and has_letter(t) for t in texts])
                if not real.any():
                    yield labelled(rows, [UNDETERMINED] * len(texts), np.zeros(len(texts)))
                    continue
                bits = trees.code_lengths(texts)
                sizes = np.array([max(1, len(t or "")) for t in texts])
                best = bits.argmin(axis=1)
                behind = (bits - bits.min(axis=1, keepdims=True)) * np.minimum(1, EVIDENCE_BYTES / sizes)[:, None]
                score = 1 / np.exp2(-np.minimum(behind, 1000)).sum(axis=1)
                named = [trees.languages[k] if r else UNDETERMINED for k, r in zip(best, real, strict=True)]
                yield labelled(rows, named, np.where(real, score, 0.0))

    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)


def _byte_counts(texts: list[str | None]) -> np.ndarray:
    return np.array([len((t or "").encode("utf-8", "surrogatepass")) for t in texts])


def usual_costs(docs: DataFrame, trees: ContextTrees) -> np.ndarray:
    """The median bits per byte of each language's texts in that language.

    docs: text and lang of documents that `trees` has not learned from. All of
    them count, each to the nearest `COST_STEP`, so that however many there are,
    few different costs are gathered. A language without any has an infinite
    cost.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        column = {lang: k for k, lang in enumerate(trees.languages)}
        for batch in batches:
            known = [(column[lang], t) for lang, t in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True) if t and lang in column]
            for lo in range(0, len(known), 500):
                own, texts = zip(*known[lo : lo + 500], strict=True)
                cost = trees.code_lengths(texts)[np.arange(len(own)), own] / _byte_counts(texts)
                cost = np.rint(cost / COST_STEP) * COST_STEP
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(cost)], names=["k", "cost"])

    out = np.full(len(trees.languages), np.inf)
    if trees.languages:
        measured = docs.select("lang", "text").mapInArrow(measure, "k int, cost double")
        for k, cost in measured.groupBy("k").agg(F.median("cost")).collect():
            out[k] = cost
    return out


def in_known_language(docs: DataFrame, trees: ContextTrees, usual: np.ndarray) -> DataFrame:
    """The rows of `docs` whose text is in a language of `trees`.

    Such a text has a letter, and the language that codes it shortest takes
    not many more bits per byte than are `usual` there. If no language was
    learned, nothing can be told and all rows stay.
    """
    if not trees.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                texts = rows.column("text").to_pylist()
                bits = trees.code_lengths(texts)
                most = FOREIGN_RATIO * usual[bits.argmin(axis=1)] * np.maximum(1, _byte_counts(texts)) + FOREIGN_SLACK_BITS
                real = np.array([has_letter(t) for t in texts])
                yield rows.filter(pa.array(real & (bits.min(axis=1) <= most)))

    return docs.mapInArrow(known, docs.schema)
