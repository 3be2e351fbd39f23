"""Aligning the tokens that two tokenizers make of the same texts.

Side A is a byte-level vocabulary of the `tokenizers` library, side B a
`sentencepiece` model. Both sides' tokens become byte ranges of the same text,
and as-of joins find for each token start the other side's covering token. Both
directions together give all overlaps. Where two overlapping tokens end
together, they are linked and close a group.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panier.sources.sinks import stage

from .repeated_passages import slices
from .tokens import Memo, WordEncoder

SPACE = "▁"
_CHUNKS = re.compile(" +[^ ]*")
SLICE_BYTES = 1 << 18
# Words that each side remembers, about 250 bytes each.
MAX_WORDS = 1 << 18


def piece_model(path: str) -> bytes:
    """The content of a `sentencepiece` file, read where this is called, so
    that executors need no copy of the file."""
    with open(path, "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes whole texts, each distinct chunk of spaces and word once.

    That holds for models that keep all white space and have no piece with a
    space after another character; for others, texts are encoded as a whole.
    """

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)
        ]
        keeps_spaces = self.model.normalize(" ａ  b ") == f"{SPACE * 2}ａ{SPACE * 2}b{SPACE}"
        self.by_chunk = keeps_spaces and SPACE in pieces and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known = Memo(self._chunk_ids, MAX_WORDS)

    def _learn(self, chunks: set[str]) -> None:
        """Encodes the new ones of several chunks in one call."""
        new = [c for c in chunks if c not in self.known and c != " "]
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
        for chunk, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1) if new else [], strict=True):
            self.known[chunk] = self._exact(ids, chunk)

    def _chunk_ids(self, chunk: str) -> bytes | None:
        # The model adds the first space itself.
        return self._exact(self.model.encode(chunk[1:]) if chunk != " " else [self.model.piece_to_id(SPACE)], chunk)

    def _exact(self, ids: list[int], text: str) -> bytes | None:
        return struct.pack(f"<{len(ids)}i", *ids) if b"".join(map(self.token_bytes.__getitem__, ids)) == text.encode() else None

    def ids(self, text: str) -> bytes | None:
        """The text's ids as little-endian 32-bit integers, or None if their
        bytes are not those of the text after a space."""
        if not text or not self.by_chunk or SPACE in text:
            return self._exact(self.model.encode(text), " " + text)
        chunks = _CHUNKS.findall(" " + text)
        self._learn(set(chunks))
        ids = list(map(self.known.__getitem__, chunks))
        return None if None in ids else b"".join(ids)


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which writes the
    bytes that Latin-1 can't print as the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        out[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, tokenizer: str, pieces: bytes):
        self.a, self.b = WordEncoder(tokenizer, MAX_WORDS), PieceEncoder(pieces)
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a.tokenizer.get_vocab()), self.b.token_bytes
        self.a_length, self.b_length = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))

        # Byte-level tokens give every text back if each single byte is one.
        self.a_exact = self.a.by_word and {bytes([k]) for k in range(256)} <= set(self.a_bytes)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids, or none where either side's bytes are not the text's."""
        none = np.zeros(0, np.int32)
        b = self.b.ids(text) if text else None
        if b is None:
            return none, none
        a = np.frombuffer(self.a.ids(" " + text), "<i4")
        if not self.a_exact and b"".join(map(self.a_bytes.__getitem__, a.tolist())) != (" " + text).encode():
            return none, none
        return a, np.frombuffer(b, "<i4")


@lru_cache(maxsize=1)
def aligner(tokenizer: str, pieces: bytes) -> Aligner:
    """One per Python worker, which keeps its words across tasks."""
    return Aligner(tokenizer, pieces)


def _ends(ids: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Where the tokens of several texts in a row end in all bytes."""
    return np.cumsum(lengths[np.concatenate(ids)])


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose byte ranges overlap: of two such tokens, one
    starts within the other. a, b: where each side's tokens end. Both sides
    cover the same texts, so tokens of different texts never overlap."""
    starts_a, starts_b = (np.concatenate([[0], x[:-1]])[: len(x)] for x in (a, b))
    in_b = np.searchsorted(starts_b, starts_a, "right") - 1
    in_a = np.searchsorted(starts_a, starts_b, "right") - 1
    # Tokens that start together have been found from the first side.
    inside = np.flatnonzero(starts_a[in_a] < starts_b)
    return np.concatenate([np.arange(len(a)), in_a[inside]]), np.concatenate([in_b, inside])


def _aligned(batches: Iterator[pa.RecordBatch], both: Aligner) -> Iterator[pa.RecordBatch]:
    """What `align` returns, for batches of doc_id and text."""
    for batch in batches:
        for rows in slices(batch, size=SLICE_BYTES):
            a_ids, b_ids = zip(*map(both.encode, rows.column("text").to_pylist()), strict=True)
            a, b = _ends(a_ids, both.a_length), _ends(b_ids, both.b_length)
            token_a, token_b = overlaps(a, b)
            doc = np.repeat(np.arange(len(a_ids)), list(map(len, a_ids)))
            linked = np.flatnonzero(a[token_a] == b[token_b])
            last_a, last_b = np.sort(token_a[linked]), np.sort(token_b[linked])
            ends = np.searchsorted(doc[last_a], np.arange(1, len(a_ids)))
            sizes = (np.split(np.diff(x, prepend=-1), ends) for x in (last_a, last_b))
            lists = [pa.array([x.astype("<u4").tobytes() for x in side], pa.binary()) for side in (a_ids, b_ids, *sizes)]
            shared = pa.array(np.bincount(doc[token_a], minlength=len(a_ids)), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *lists, shared], names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes", "n_overlaps"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def align(docs: DataFrame, tokenizer: str, pieces: bytes) -> DataFrame:
    """Both sides' tokens of every whole text of `docs`, in groups.

    docs: doc_id and text. tokenizer: content of a byte-level `tokenizers`
    file. pieces: content of a `sentencepiece` file that puts a space before
    the text, so the text of side A gets one too. Strings of special tokens
    are ordinary text.

    Returns one row per document: doc_id; `a_ids` and `b_ids`, all tokens in
    order; `a_sizes` and `b_sizes`, the number of tokens of each side in every
    group; and n_overlaps, the pairs of tokens that share a byte. The lists are
    little-endian unsigned 32-bit integers. A group is the shortest run of
    tokens that both sides end at the same byte. Texts that are null or empty,
    or that a side can't give back byte by byte, have empty lists. Repeated
    rows are kept; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _aligned(batches, aligner(tokenizer, pieces))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary, n_overlaps long"
    return _texts(docs).mapInArrow(encode, schema)


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The lists of all rows in a row."""
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), "<u4").astype(np.int64)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids: in every group, the last token of each side."""
    sides = []
    for side in "ab":
        sides.append(_numbers(batch, f"{side}_ids")[np.cumsum(_numbers(batch, f"{side}_sizes")) - 1])
    return sides[0], sides[1]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a << 32) | b


def link_counts(linked: DataFrame) -> DataFrame:
    """(a_id, b_id, n): how often each pair is linked in all documents.

    linked: `links`, each document's pairs as 64-bit integers, A's id first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)), pa.array(n, pa.int64())], names=["a_id", "b_id", "n"])

    parts = linked.select("links").mapInArrow(count, "a_id int, b_id int, n long")
    return parts.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))


def _lengths(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.array([len(x.as_buffer()) // 4 for x in batch.column(column)], np.int64)


def _group_texts(batch: pa.RecordBatch, names: list[list[bytes]]) -> Iterator[bytes]:
    """Each row's groups as text: `a1,a2|b1;a3|b2,b3`. names: every side's ids
    followed by the mark inside and at the end of its part of a group, in turn."""
    sizes, ids = ([_numbers(batch, f"{s}_{kind}") for s in "ab"] for kind in ("sizes", "ids"))
    before_a = np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])
    before_b = np.repeat(np.cumsum(sizes[0]), sizes[1])
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for own, other, n, shift in ((ids[0], before_a, sizes[0], 0), (ids[1], before_b, sizes[1], len(names[0]))):
        last = np.zeros(len(own), np.int64)
        last[np.cumsum(n) - 1] = 1
        codes[np.arange(len(own)) + other] = shift + 2 * own + last
    table = names[0] + names[1]
    ends = np.cumsum([0, *(_lengths(batch, "a_ids") + _lengths(batch, "b_ids"))]).tolist()
    for lo, hi in zip(ends[:-1], ends[1:], strict=True):
        yield b"".join(map(table.__getitem__, codes[lo:hi].tolist()))[:-1]


def link_summary(docs: DataFrame, tokenizer: str, pieces: bytes) -> DataFrame:
    """How well the links of each document agree with those of all documents.

    Takes what `align` takes. Returns one row per document: doc_id, n_a, n_b
    (tokens), n_groups, n_links, n_best (links whose pair is the most frequent
    one of its B id, ties included), count_sum (how often each link's pair is
    linked in all documents, summed), groups_sha256 (of the groups' ids as
    text, '' without tokens) and n_overlaps.

    Of two tokens that end together, one ends with the other's bytes. So a
    token can be linked with no more different byte strings than it has bytes,
    and the pairs that reach all tasks are limited by the vocabularies,
    however many documents there are.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_overlaps long"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokenizer, pieces)
        names = [[b"%d%s" % (k, mark) for k in range(len(side)) for mark in marks] for side, marks in ((both.a_bytes, (b",", b"|")), (both.b_bytes, (b",", b";")))]
        for rows in _aligned(batches, both):
            sizes = [_lengths(rows, c) for c in ("a_ids", "b_ids", "a_sizes")]
            texts = [hashlib.sha256(t).hexdigest() if t else "" for t in _group_texts(rows, names)]
            links = [x.tobytes() for x in np.split(_pair(*_links(rows)), np.cumsum(sizes[2])[:-1])]
            columns = [*map(pa.array, sizes), pa.array(texts, pa.string()), rows.column("n_overlaps"), pa.array(links, pa.binary())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_overlaps", "links"])

    # Only the links wait for the counts of all documents, so tasks never hold
    # many documents' tokens.
    linked = stage(_texts(docs).mapInArrow(describe, f"{own}, links binary"), "linked")
    counts = link_counts(linked).toArrow()
    pairs, n = _pair(*(counts.column(c).to_numpy().astype(np.int64) for c in ("a_id", "b_id"))), counts.column("n").to_numpy()
    order = np.argsort(pairs)
    best = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(best, pairs & 0xFFFFFFFF, n)
    shared = docs.sparkSession.sparkContext.broadcast((pairs[order], n[order], best))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                rows = batch.slice(lo, 1000)
                links = np.frombuffer(b"".join(rows.column("links").to_pylist()), "<i8")
                count = n[np.searchsorted(pairs, links)]
                doc = np.repeat(np.arange(rows.num_rows), rows.column("n_groups").to_numpy())
                n_best, total = np.zeros((2, rows.num_rows), np.int64)
                np.add.at(n_best, doc, count == best[links & 0xFFFFFFFF])
                np.add.at(total, doc, count)
                own = [rows.column(k) for k in range(rows.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(n_best), pa.array(total)], names=[*rows.schema.names[:-1], "n_best", "count_sum"])

    compared = linked.mapInArrow(compare, f"{own}, n_best long, count_sum long")
    return compared.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256", "n_overlaps")
