"""Token counts of the sections of documents.

Counting each section by itself gives other tokens than training sees, as a
tokenizer merges across section ends. So every whole document is encoded
once, and its tokens' character spans are joined to the sections' spans.
A token that crosses a boundary counts for the section in which it starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

_SECTIONS = "doc_id long, section int, char_start long, char_end long, n_tokens long, crossing_tokens int"


def line_starts(text: str) -> list[int]:
    """Sections are lines, each with the line feed that ends it."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def section_tokens(docs: DataFrame, tokenizer: str, starts_of: Callable[[str], list[int]] = line_starts) -> DataFrame:
    """Counts the tokens of each section of every whole text of `docs`.

    starts_of: the ascending starts of a text's sections, the first being 0;
    a section ends where the next one starts. Returns a row per section with
    its number from 0, its span in characters, the tokens that start in it,
    and how many of those (0 or 1) reach into the next section. A document's
    counts add up to the tokens of its whole text. Null or empty text gives
    one section of no tokens; repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = encoder(tokenizer).starts
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                owner, columns = [], [[] for _ in range(5)]
                for k, text in enumerate(rows.column("text").to_pylist()):
                    text = text or ""
                    begin = np.array(starts_of(text), np.int64)
                    end = np.append(begin[1:], len(text))
                    tokens = starts(text)
                    bounds = np.append(np.searchsorted(tokens, begin), len(tokens))
                    # The last token before a boundary crosses it if none starts on it.
                    last = bounds[1:-1]
                    on = np.append(tokens, len(text))[last] == begin[1:]
                    crossing = np.append(~on & (np.diff(bounds)[:-1] > 0), False)
                    owner.append(np.full(len(begin), k))
                    for column, value in zip(columns, (np.arange(len(begin), dtype=np.int32), begin, end, np.diff(bounds), crossing.astype(np.int32)), strict=True):
                        column.append(value)
                ids = rows.column("doc_id").take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(c)) for c in columns)], names=["doc_id", "section", "char_start", "char_end", "n_tokens", "crossing_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _SECTIONS)
