"""Packing documents into training sequences under a token mixture.

Every source is a queue of tokens. Deficit round-robin serves the queues: in
each round, which fills one window, a source earns its share of the window
and sends what it has earned in whole tokens; the fraction left over stays on
its deficit counter for the next round. A drained queue leaves its room to
the others in proportion to their weights. The sequences are cut from the
served tokens in order.

After r rounds a source has sent floor(r * quantum) tokens, or all it had.
So the deficits at any round follow from r alone, each task works out where
its documents go from them, and no task waits for another.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panier.sources.sinks import stage

from .tokens import encoder

SEQUENCE_TOKENS = 2048
# A window is a batch of sequences. One of 16 holds every source's share while
# most documents are cut once or not at all.
WINDOW_TOKENS = 16 * SEQUENCE_TOKENS

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class RoundRobin:
    """Deficit round-robin over queues of known length, in closed form.

    totals: tokens per queue. weights: relative shares, all above 0.
    """

    SCALE = 1 << 16

    def __init__(self, totals: list[int], weights: list[float], window: int):
        self.totals = np.array(totals, np.int64)
        share = np.array(weights, float) / sum(weights) if len(weights) else np.zeros(0)
        self.quanta = np.maximum(1, np.rint(share * window * self.SCALE)).astype(np.int64)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has sent after so many rounds (row)."""
        return np.minimum(rounds[:, None] * self.quanta // self.SCALE, self.totals)

    def round_of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round that sends a queue's token of this number."""
        return -(-(token + 1) * self.SCALE // self.quanta[queue]) - 1

    def runs(self, queue: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cuts stretches of queues into runs that are sent without a break.

        Returns each run's stretch, offset in it, length and place in the
        order of all sent tokens.
        """
        from_round = self.round_of(queue, first)
        n = self.round_of(queue, first + length - 1) - from_round + 1
        owner, step = _expand(n)
        rounds, mine = from_round[owner] + step, queue[owner]
        distinct, at = np.unique(rounds, return_inverse=True)
        place, begin, end = (np.empty(len(rounds), np.int64) for _ in range(3))
        block = max(1, (1 << 22) // max(1, len(self.totals)))
        for lo in range(0, len(distinct), block):
            here = np.flatnonzero((at >= lo) & (at < lo + block))
            before, after = self.sent(distinct[lo : lo + block]), self.sent(distinct[lo : lo + block] + 1)
            ahead = np.cumsum(after - before, axis=1) - (after - before) + before.sum(axis=1, keepdims=True)
            row = at[here] - lo
            place[here], begin[here], end[here] = ahead[row, mine[here]], before[row, mine[here]], after[row, mine[here]]
        start = np.maximum(begin, first[owner])
        return owner, start - first[owner], np.minimum(end, first[owner] + length[owner]) - start, place + start - begin


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of `counts[i]` copies of i: i, and the copy's number from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _queues(docs: DataFrame, tokenizer: str, end_id: int, special_tokens: bool) -> DataFrame:
    """Each document's ids and its place among its source's documents of the
    same task."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, special_tokens)
        small = np.uint16 if coder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        part, at = TaskContext.get().partitionId(), {}
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows, starts, ids = batch.slice(lo, 500), [], []
                for source, text in zip(rows.column("source").to_pylist(), rows.column("text").to_pylist(), strict=True):
                    ids.append(np.frombuffer(coder.ids(text) + end, "<u4"))
                    starts.append(at.get(source, 0))
                    at[source] = starts[-1] + len(ids[-1])
                sizes = pa.array([len(x) for x in ids], pa.int64())
                values = [rows.column("doc_id"), rows.column("source"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), sizes]
                yield pa.RecordBatch.from_arrays(
                    [*values, pa.array([x.astype(small).tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "source", "part", "part_start", "doc_tokens", "ids"],
                )

    typed = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return typed.mapInArrow(encode, "doc_id long, source string, part int, part_start long, doc_tokens long, ids binary")


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    weights: Mapping[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    special_tokens: bool = False,
) -> DataFrame:
    """Packs all `docs` (doc_id, source, text) into sequences.

    tokenizer: content of a `tokenizers` file. end_id: appended to every
    document. weights: target share of each source, 1 where one is missing;
    by default every source weighs what it holds, so all queues drain
    together. The mixture is a short list: one number per source is kept in
    every task. special_tokens: whether their strings within texts become
    special tokens, as the tokenizer reads them by default, or stay text.

    Returns a row per piece of a document: `start` and `length` in its ids,
    `sequence_id`, `offset` there, and `ids` as little-endian unsigned 32-bit
    integers. Every sequence is full but the last, which alone needs padding.
    Null text is empty, a null source is a source of its own, and repeated
    rows are packed as often as they occur.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    queued = stage(_queues(docs, tokenizer, end_id, special_tokens), "queues")
    parts = queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stage(parts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "queue-parts")
    totals = {r[0]: r[1] for r in bases.groupBy("source").agg(F.sum("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    number = {s: k for k, s in enumerate(sources)}
    served = RoundRobin([totals[s] for s in sources], [(weights.get(s, 1) if weights else totals[s]) for s in sources], window_tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                queue = np.array([number[s] for s in rows.column("source").to_pylist()], np.int64)
                first, size = (rows.column(c).to_numpy() for c in ("first", "doc_tokens"))
                doc, start, length, place = served.runs(queue, first, size)
                run, step = _expand((place + length - 1) // sequence_tokens - place // sequence_tokens + 1)
                sequence = place[run] // sequence_tokens + step
                begin = np.maximum(place[run], sequence * sequence_tokens)
                end = np.minimum(place[run] + length[run], (sequence + 1) * sequence_tokens)
                doc, start, length = doc[run], start[run] + begin - place[run], end - begin
                raw = rows.column("ids").to_pylist()
                ids = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32).astype("<u4") for x, n in zip(raw, size.tolist(), strict=True)]
                pieces = [ids[d][a : a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, length, size[doc], sequence, begin % sequence_tokens)), pa.array(pieces, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    here = queued["source"].eqNullSafe(bases["source"]) & (queued["part"] == bases["part"])
    placed = queued.join(bases, here).select("doc_id", queued["source"], (F.col("part_start") + F.col("base")).alias("first"), "doc_tokens", "ids")
    return placed.mapInArrow(cut, _PIECES)
