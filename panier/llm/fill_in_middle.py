"""Rearranging documents so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix at the bounds of its units,
which are words of ASCII letters and single other characters. Where the k-th
unit starts is answered by a learned index over the unit bounds of a whole
batch of texts: straight lines predict the place of a bound from its rank, each
line within a fixed error, and a stored byte a bound corrects the prediction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeated_passages import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class RankIndex:
    """Finds the k-th of ascending whole numbers by piecewise linear lines.

    Lines start out over `longest` numbers each, and are halved until none
    strays by more than `ERROR` from a number, so that the differences fit
    in a byte. A line over two numbers meets both.
    """

    ERROR = 127

    def __init__(self, values: np.ndarray, longest: int = 1024):
        self.residuals = np.zeros(len(values), np.int8)
        pending, length, done = np.arange(0, len(values), longest), longest, []
        while len(pending):
            last = np.minimum(pending + length, len(values)) - 1
            slope = (values[last] - values[pending]) / np.maximum(last - pending, 1)
            sizes = last - pending + 1
            owner = np.repeat(np.arange(len(pending)), sizes)
            rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - pending, sizes)
            off = values[rank] - self._line(values[pending][owner], slope[owner], rank - pending[owner])
            strays = np.zeros(len(pending), bool)
            strays[owner[np.abs(off) > self.ERROR]] = True
            fits = ~strays[owner]
            self.residuals[rank[fits]] = off[fits]
            done.append((pending[~strays], values[pending[~strays]], slope[~strays]))
            length //= 2
            halves = np.concatenate([pending[strays], pending[strays] + length])
            pending = np.sort(halves[halves < len(values)])
        first, base, slope = map(np.concatenate, zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(first)
        self.first, self.base, self.slope = first[order], base[order], slope[order]

    @staticmethod
    def _line(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * steps).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self._line(self.base[line], self.slope[line], ranks - self.first[line]) + self.residuals[ranks]


def unit_starts(codes: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each code point. Texts that follow one another
    must be parted by something other than a letter."""
    letter = ((codes | 32) - 97) < 26
    return ~letter | ~np.concatenate([[False], letter[:-1]])


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def restore(output: str, form: str) -> str:
    """The text that was rearranged into `output`."""
    if form == "plain":
        return output
    head, cut = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    at = output.index(cut, len(head))
    middle = output.index(MIDDLE, at + len(cut))
    first, second = output[len(head) : at], output[at + len(cut) : middle]
    prefix, suffix = (second, first) if form == "spm" else (first, second)
    return prefix + output[middle + len(MIDDLE) :] + suffix


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearranges every whole text of `docs` (doc_id and text).

    Returns one row per document: doc_id, `n` (units of the text), `form`,
    prefix_chars and middle_chars in code points, and `output`. The form is
    - psm: `<P>`prefix`<S>`suffix`<M>`middle
    - spm: `<S>`suffix`<P>`prefix`<M>`middle, for about `suffix_first_percent`
      of the rearranged texts
    - plain: the text as it is, for about `plain_percent` of all texts, and for
      those that are empty or hold a marker; their lengths are null.

    Both cuts fall on bounds of units, drawn by a hash of `seed` and doc_id, so
    reruns agree and rows that share an id share their draws. Null text is
    empty; a null doc_id draws like an empty one. Other columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
                begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
                bounds = np.flatnonzero(unit_starts(codes))
                # The line break after a text is the bound that ends its last unit.
                index, ranks = RankIndex(bounds), np.searchsorted(bounds, begins)
                units = np.diff(ranks) - 1
                drawn = np.array([draws(d, seed) for d in rows.column("doc_id").to_pylist()], np.int64)
                cuts = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1) + ranks[:-1, None]
                places = (index[cuts.ravel()].reshape(-1, 2) - begins[:-1, None]).tolist()
                out = []
                for text, (a, b), third, fourth in zip(texts, places, *drawn[:, 2:].T.tolist(), strict=True):
                    if not text or third % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        out.append(("plain", None, None, text))
                    elif fourth % 100 < suffix_first_percent:
                        out.append(("spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"))
                    else:
                        out.append(("psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"))
                form, prefix, middle, output = zip(*out, strict=True)
                columns = [pa.array(units, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(rearrange, schema)


def restored(rearranged: DataFrame) -> DataFrame:
    """Adds `restored`, the text rebuilt from `output` and `form` alone."""
    columns = rearranged.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "output"):
                texts = map(restore, rows.column("output").to_pylist(), rows.column("form").to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*columns, "restored"])

    return rearranged.mapInArrow(rebuild, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rearranged.schema) + ", restored string")
