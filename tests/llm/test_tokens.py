"""Token ids, the files that hold them, packing, sections and archives."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panier.llm import archive, attribution, packing, queries, token_files
from panier.llm.tokens import encoder, tokenizer_json

TEXTS = [None, "", " ", "a", "It's  the   end \n\n of\t it. ", "Élan über 12,5 % ß", "漢字 and emoji 🙂 ", "x" * 3000, "word " * 5000, "The end. \n \nNext\n", "<|endoftext|> a"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def test_ids_equal_the_tokenizers(plain):
    rng, coder = random.Random(1), encoder(tokenizer_json())
    mixed = ["".join(rng.choice([" ", " ", "\n", "a", "the", "é", "7", ",", "'s", "\t", "B"]) for _ in range(rng.randrange(12))) for _ in range(4000)]
    for text in TEXTS + mixed:
        assert np.frombuffer(coder.ids(text), "<u4").tolist() == plain(text).ids, repr(text)


def test_strings_of_special_tokens():
    reader = Tokenizer.from_str(tokenizer_json())
    text = "x <|endoftext|> a"
    for special in (True, False):
        reader.encode_special_tokens = not special
        want = reader.encode(text, add_special_tokens=False)
        coder = encoder(tokenizer_json(), special)
        assert np.frombuffer(coder.ids(text), "<u4").tolist() == want.ids and len(want.ids) == (4 if special else 9)
        assert coder.starts(text).tolist() == [a for a, _ in want.offsets]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, [None, "a", "b"][k % 3], t) for k, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)


def test_token_files_round_trip(spark, scratch, docs, plain):
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_json(), end_id=0, metadata=("source",))
    back = token_files.read_token_files(spark, f"{scratch}/tokens")
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_checksums(back).collect()}
    at = 0
    for r in sorted(back.collect(), key=lambda r: r["doc_id"]):
        want = [*plain(TEXTS[r["doc_id"] % len(TEXTS)]).ids, 0]
        assert (r["tokens"], r["n_tokens"], r["start"]) == (want, len(want), at)
        assert sums[r["doc_id"]] == zlib.crc32(np.array(want, "<u4").tobytes())
        at += len(want)


@pytest.mark.parametrize("weights", [None, {"a": 3, "b": 1}])
def test_packing_places_every_token_once(docs, plain, weights):
    pieces = packing.pack(docs, tokenizer_json(), weights=weights, sequence_tokens=128, window_tokens=1024).collect()
    whole, places = {}, []
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0 and p["start"] == len(whole.setdefault(p["doc_id"], []))
        whole[p["doc_id"]] += ids
        places += range(p["sequence_id"] * 128 + p["offset"], p["sequence_id"] * 128 + p["offset"] + p["length"])
    assert whole == {k: [*plain(t).ids, 1] for k, t in enumerate(TEXTS * 3)}
    assert sorted(places) == list(range(len(places)))


def test_windows_hold_the_target_mixture(spark):
    rows = [(k, "ab"[k % 2], "word " * (20 + k % 50)) for k in range(400)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, text string"), tokenizer_json(), weights={"a": 3, "b": 1}, sequence_tokens=100, window_tokens=400)
    first = pieces.where("sequence_id < 60").groupBy(F.expr("sequence_id div 4"), F.col("doc_id") % 2).agg(F.sum("length")).collect()
    assert all(abs(n - (300, 100)[source]) <= 1 for _, source, n in first)


def test_section_tokens_add_up(docs, plain):
    rows = attribution.section_tokens(docs, tokenizer_json()).collect()
    for k, text in enumerate(TEXTS):
        spans = sorted((r["char_start"], r["char_end"], r["n_tokens"]) for r in rows if r["doc_id"] == k)
        starts = [s for s, _ in plain(text).offsets]
        assert [n for _, _, n in spans] == [sum(a <= s < b for s in starts) for a, b, _ in spans]
        assert spans[0][0] == 0 and spans[-1][1] == len(text or "")


def test_archive_restores_records(spark, scratch):
    long = "é" * 60
    rows = [(5, "u\r\n5", long), (3, None, long), (9, "u9", long), (1, "u1", "short"), (2, "u2", "short"), (4, "u4", None), (3, None, long)]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc", "2025-01-01T00:00:00Z")
    summary = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archive.record_summary(archive.read_archive(spark, f"{scratch}/warc")).collect()}
    assert summary == {5: (120, "revisit", 3), 3: (120, "response", None), 9: (120, "revisit", 3), 1: (5, "response", None), 2: (5, "response", None), 4: (0, "response", None)}
    records = archive.read_archive(spark, f"{scratch}/warc").collect()
    html = {r[0]: (r[2] or "").encode() for r in rows}
    assert len(records) == len(rows) and all(bytes(r["payload"]) == html[r["page_id"]] for r in records)
    assert spark.read.parquet(f"{scratch}/warc/payloads").count() == 3


def test_archived_pages_come_from_restored_records(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "u1", "one"), (2, "u2", "two")], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    restored = archive.read_archive
    monkeypatch.setattr(archive, "read_archive", lambda *where: restored(*where).where("page_id = 2"))
    assert [r["page_id"] for r in queries.archived_pages(spark, scratch).collect()] == [2]
