"""A quality classifier by compression.

One zstandard dictionary is made of good texts, one of bad ones. A text is
compressed with both, piece by piece, so that the dictionaries matter over its
whole length. Whichever it resembles more makes it smaller; the difference per
byte, with the compressed size itself, becomes a probability by logistic
calibration on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .samples import has_low_hash

SAMPLE_DOCS = 2000
DICTIONARY_BYTES = 110_000
# Pieces as long as this still profit from the dictionary to their end.
PIECE_BYTES = 2048
DICTIONARY_TEXT_BYTES = 600
THRESHOLD = 0.3
# Texts that a task holds as Python strings at once.
ROWS = 500


class CompressionModel:
    """dictionaries: raw content for bad and for good texts. weights: of the
    features, as calibrated. Without weights, every text scores 0.5."""

    def __init__(self, dictionaries: list[bytes], weights: np.ndarray | None = None):
        self.dictionaries, self.weights = dictionaries, weights

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "weights": self.weights}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in self.dictionaries:
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=3)
            out.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False))
        return out

    def features(self, text: str | None) -> list[float]:
        """The normalised size difference, the same per byte, how well the text
        compresses with the good dictionary, and a constant."""
        raw = (text or "").encode("utf-8", "surrogatepass")
        if not raw:
            return [0.0, 0.0, 0.0, 1.0]
        bad, good = (sum(len(c.compress(raw[at : at + PIECE_BYTES])) for at in range(0, len(raw), PIECE_BYTES)) for c in self.compressors)
        return [(bad - good) / max(bad, good), (bad - good) / len(raw), good / len(raw), 1.0]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities that the texts are good."""
        if self.weights is None:
            return np.full(len(texts), 0.5)
        x = np.array([self.features(t) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 0.01
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _stretch(text: str, size: int) -> Column:
    """At most `size` bytes from the middle of a text."""
    raw = F.encode(text, "utf-8")
    return F.substring(raw, F.greatest(F.lit(0), F.floor((F.length(raw) - size) / 2).cast("int")) + 1, F.lit(size))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, stretch_bytes: int = DICTIONARY_TEXT_BYTES) -> CompressionModel:
    """Learns from at most `sample_docs` documents of each label, chosen by a
    hash of doc_id. labels: doc_id and quality, 1 for good and 0 for bad;
    others are left out. Every other document of a class gives a stretch of at
    most `stretch_bytes` to its dictionary until that is full; the rest
    calibrate at the labels' own proportions. Whole texts stay in the tasks.
    Where a class lacks texts for either purpose, nothing is learned."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    shares = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    low = [marked.where((F.col("quality") == q) & has_low_hash("doc_id", sample_docs, F.lit(shares.get(q, 0)))) for q in (0, 1)]
    chosen = [rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs) for rows in low]
    place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
    placed = chosen[0].unionByName(chosen[1]).withColumn("place", place)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(placed), "doc_id")
    sample = stage(texts.select("quality", "place", "text"), "labelled-texts")
    stretches = sample.where("place % 2 = 1").select("quality", "place", _stretch("text", stretch_bytes).alias("raw")).collect()
    contents = [b"\n".join(bytes(r["raw"]) for r in sorted(stretches) if r["quality"] == q)[:DICTIONARY_BYTES] for q in (0, 1)]
    if not all(contents):
        return CompressionModel([])
    model = CompressionModel(contents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([model.features(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), features], names=["quality", "features"])

    measured = sorted(sample.where("place % 2 = 0").select("quality", "text").mapInArrow(measure, "quality int, features array<double>").collect())
    y = np.array([r["quality"] for r in measured], float)
    good = int(y.sum())
    if good in (0, len(y)):
        return CompressionModel([])
    weights = _logistic(np.array([r["features"] for r in measured]), y)
    # The sample holds the classes in other proportions than the labels do.
    weights[-1] += np.log(shares[1] / shares[0]) - np.log(good / (len(y) - good))
    model.weights = weights
    return model


def score_quality(docs: DataFrame, model: CompressionModel, threshold: float = THRESHOLD) -> DataFrame:
    """Adds `score` (0 to 1, higher for better texts) and `predicted` (1 from
    `threshold` on, else 0) to `docs`, from `text` alone. Null counts as an
    empty text, whose score is that of a text that resembles neither kind.
    Columns of those names are replaced."""
    kept = docs.drop("score", "predicted")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                rows = batch.slice(lo, ROWS)
                scores = model.scores(rows.column("text").to_pylist())
                added = [pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "score", "predicted"])

    schema = kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return kept.mapInArrow(predict, schema)
