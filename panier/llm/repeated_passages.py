"""Removing passages that occur more than once, by relative Lempel-Ziv parsing.

Every text is parsed against an index of all texts. The index is dealt over
tasks in blocks, and a text meets only the blocks that can hold a match of it:

- A window is a run of `words` words. Its anchor is the run of ANCHOR_WORDS
  words in it that has the least hash, so equal windows have equal anchors.
  Neighbouring windows with one anchor form a phrase, and an anchor's hash
  names the block of the index that holds its phrases.
- A phrase that the index holds elsewhere as a whole continues a factor.
- A factor ends in a phrase that is like others only in part. There, the
  windows are looked up one by one.

Factors and windows found at their boundaries cover exactly the words of all
repeated windows, as if every window had been compared with every other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panier.sources.sinks import stage

from .words import run_hashes, word_bounds, word_hashes

WORDS = 35
ANCHOR_WORDS = 12
SLICE_BYTES = 4 << 20
SLICE_WORDS = 1 << 22

_PLACE = np.uint64((1 << 24) - 1)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of a batch whose texts hold about `size` bytes, or one row."""
    ends = np.cumsum([0, *(len(x.as_buffer() or b"") for x in batch.column(column))])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def phrases(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, ...]:
    """The phrases of all texts: the number of the text, the phrase's first
    window in it, how many windows it has, and the hashes of its anchor and of
    all of its words."""
    whole = b" ".join(texts)
    bounds = word_bounds(whole)
    codes = word_hashes(whole, bounds=bounds)
    owner = np.searchsorted(np.cumsum([0, *(len(t) + 1 for t in texts)]), bounds[0], "right") - 1
    first = np.searchsorted(owner, np.arange(len(texts)))
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
    width = min(ANCHOR_WORDS, words)
    for lo in range(0, len(codes) - words + 1, SLICE_WORDS):
        here = codes[lo : lo + SLICE_WORDS + words - 1]
        at = np.arange(len(here) - width + 1)
        grams = run_hashes(here, at, at + width)
        # The place fills the low bits, so the first of equal hashes is least.
        least, size = (grams & ~_PLACE) | at.astype(np.uint64), 1
        while size < words - width + 1:
            step = min(size, words - width + 1 - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        anchor = (least & _PLACE).astype(np.int64)
        text = owner[lo : lo + len(here)]
        real = text[: len(anchor)] == text[words - 1 :]
        change = np.ones(len(anchor) + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (real[1:] != real[:-1])
        start, end = np.flatnonzero(change[:-1] & real), np.flatnonzero(change[1:] & real) + 1
        found.append((text[start], lo + start - first[text[start]], end - start, grams[anchor[start]], run_hashes(here, start, end + words - 1)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _text_id() -> Column:
    """96 bits that stand for a text; equal texts have equal repeats."""
    return F.unhex(F.substring(F.sha2("text", 256), 1, 24))


def _phrase_rows(texts: DataFrame, words: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                text, start, n, anchor, phrase = phrases([bytes(x.as_buffer()) for x in rows.column("text")], words)
                columns = [start.astype(np.int32), n.astype(np.int32), anchor.view(np.int64), phrase.view(np.int64)]
                yield pa.RecordBatch.from_arrays([rows.column("text_id").take(pa.array(text)), *map(pa.array, columns)], names=["text_id", "start", "n", "anchor", "phrase"])

    return texts.mapInArrow(parse, "text_id binary, start int, n int, anchor long, phrase long")


def _window_rows(texts: DataFrame, words: int) -> DataFrame:
    """The hash and place of every window that `ranges` names in its text."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                out = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))]
                for k, (text, ranges) in enumerate(zip(rows.column("text"), rows.column("ranges"), strict=True)):
                    start, n = (ranges.values.field(c).to_numpy() for c in ("start", "n"))
                    at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                    hashes = run_hashes(word_hashes(bytes(text.as_buffer())), at, at + words)
                    out.append((np.full(len(at), k), at.astype(np.int32), hashes.view(np.int64)))
                text, at, hashes = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([rows.column("text_id").take(pa.array(text)), pa.array(at), pa.array(hashes)], names=["text_id", "start", "hash"])

    return texts.mapInArrow(look, "text_id binary, start int, hash long")


def _ranges(rows: DataFrame) -> DataFrame:
    """One row per text with its ranges of windows; copies of a text count once."""
    return stage(rows.groupBy("text_id").agg(F.collect_set(F.struct("start", "n")).alias("ranges")), "ranges")


def _repeated_windows(texts: DataFrame, words: int) -> DataFrame:
    """(text_id, ranges): all windows of each text that also start elsewhere."""
    parsed = stage(_phrase_rows(texts, words), "phrases")
    index = parsed.groupBy("anchor").agg(F.count("*").alias("places"), F.min("phrase").alias("lo"), F.max("phrase").alias("hi"))
    # Written first, like windows and ranges below, so that joins can split what many texts hold.
    shared = stage(index.where("places > 1").select("anchor", (F.col("lo") == F.col("hi")).alias("whole")), "shared-phrases")
    matched = stage(parsed.select("text_id", "start", "n", "anchor").join(shared, "anchor").drop("anchor"), "factors")
    ends = texts.join(_ranges(matched.where("NOT whole")), "text_id")
    windows = stage(_window_rows(ends, words), "boundary-windows")
    again = stage(windows.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1").select("hash"), "shared-windows")
    checked = windows.join(again, "hash").select("text_id", "start", F.lit(1).alias("n"))
    return _ranges(matched.where("whole").select("text_id", "start", "n").unionByName(checked))


def without_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Removes every passage of at least `words` words that occurs twice.

    docs: doc_id and text. A word goes if some run of `words` consecutive
    words around it also starts anywhere else, in another document or in the
    same one. All occurrences go; none is kept as the original. Words are runs
    without ASCII white space, compared as they are.

    Returns one row per document: doc_id, n_words, n_removed, and `text`, the
    kept words joined by single spaces. Null text has no words. Repeated rows
    are documents of their own, so they lose all words if they have `words` of
    them. Other columns are ignored.
    """
    typed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_id", _text_id())
    repeated = _repeated_windows(typed.select("text_id", "text"), words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                n_words, n_removed, kept = [], [], []
                for text, ranges in zip(rows.column("text"), rows.column("ranges"), strict=True):
                    found, gone = _WORD.findall(text.as_buffer()), 0
                    n_words.append(len(found))
                    if ranges.is_valid:
                        steps = np.zeros(len(found) + 1, np.int64)
                        start, n = (ranges.values.field(c).to_numpy() for c in ("start", "n"))
                        np.add.at(steps, start, 1)
                        np.add.at(steps, start + n + words - 1, -1)
                        stay = np.cumsum(steps[:-1]) == 0
                        gone = len(found) - int(stay.sum())
                        found = [found[k] for k in np.flatnonzero(stay).tolist()]
                    n_removed.append(gone)
                    kept.append(b" ".join(found))
                columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "text"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return typed.join(repeated, "text_id", "left").select("doc_id", "text", "ranges").mapInArrow(cut, schema)
