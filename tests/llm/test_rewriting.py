"""Removing repeated passages, aligning tokenizers and rearranging texts, each
against a plain version. The texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from panier.llm import alignment, queries
from panier.llm.fill_in_middle import RankIndex, fill_in_middle, restored
from panier.llm.repeated_passages import without_repeats
from panier.llm.tokens import tokenizer_json

TEXTS = [None, "", " ", "  ", "a", "a ", "ab  c \n\n d", "é漢字🙂 <s>  <|endoftext|> x", "x" * 3000, "a ▁b", "\x00 a\t b", "ab <S> c", "1 <P", "The end.\r\n" * 40]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _without_repeats(docs, words):
    found = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for _, t in docs]
    places = Counter(tuple(w[k : k + words]) for w in found for k in range(len(w) - words + 1))
    out = []
    for (doc, _), w in zip(docs, found, strict=True):
        gone = [False] * len(w)
        for k in range(len(w) - words + 1):
            if places[tuple(w[k : k + words])] > 1:
                gone[k : k + words] = [True] * words
        out.append((doc, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("seed", "vocabulary", "words"), [(1, 300, 35), (2, 6, 35), (3, 2, 13), (4, 300, 8)])
def test_repeats_match_all_windows(spark, seed, vocabulary, words):
    rng = random.Random(seed)
    names = [f"w{k}" for k in range(vocabulary)]
    passages = [[rng.choice(names) for _ in range(rng.randrange(20, 90))] for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "a b"), (3, "word " * 200), (4, "w1 " * 36), (5, "w2 " * 35), (None, "É 漢 " * 30)]
    for k in range(7, 130):
        text = []
        for _ in range(rng.randrange(6)):
            passage = rng.choice(passages)
            text += passage[rng.randrange(len(passage)) // 2 :] if rng.random() < 0.5 else rng.choices(names, k=rng.randrange(60))
        if rng.random() < 0.3 and text:
            text[rng.randrange(len(text))] = "new"
        docs.append((k, rng.choice([" ", "\n", "  ", "\t\r"]).join(text)))
    docs += docs[:20]
    kept = without_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), words)
    assert sorted(map(tuple, kept.collect()), key=str) == _without_repeats(docs, words)


@pytest.fixture(scope="module")
def pieces():
    return alignment.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _aligned(docs, pieces):
    tokenizer, model = Tokenizer.from_str(tokenizer_json()), alignment.PieceEncoder(pieces)
    tokenizer.encode_special_tokens = True
    names = (alignment.byte_level_tokens(tokenizer.get_vocab()), model.token_bytes)
    links, groups = {}, {}
    for doc, text in docs:
        sides = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.model.encode(text)) if text else ([], [])
        if any(b"".join(map(n.__getitem__, s)) != (" " + (text or "")).encode() for n, s in zip(names, sides, strict=True)):
            sides = ([], [])
        ends = [dict(zip(np.cumsum([len(n[k]) for k in s]).tolist(), range(1, len(s) + 1), strict=True)) for n, s in zip(names, sides, strict=True)]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        links[doc] = [(sides[0][a - 1], sides[1][b - 1]) for a, b in cuts[1:]]
        texts = [f"{','.join(map(str, sides[0][a:c]))}|{','.join(map(str, sides[1][b:d]))}" for (a, b), (c, d) in zip(cuts[:-1], cuts[1:], strict=True)]
        groups[doc] = (len(sides[0]), len(sides[1]), len(texts), ";".join(texts))
    counts = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for doc, found in links.items():
        *sizes, text = groups[doc]
        n_best = sum(counts[p] == best[p[1]] for p in found)
        out.append((doc, *sizes, len(found), n_best, sum(counts[p] for p in found), _sha(text) if text else ""))
    return sorted(out)


def test_alignment_matches_common_ends(spark, sf01, pieces):
    given = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    docs = [*enumerate(TEXTS, -100), *map(tuple, given.collect())]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = alignment.link_summary(frame, tokenizer_json(), pieces).drop("n_overlaps")
    assert sorted(map(tuple, got.collect())) == _aligned(docs, pieces)


def test_new_chunks_are_encoded_in_one_call(pieces):
    encoder, calls = alignment.PieceEncoder(pieces), []
    model = encoder.model

    class Counting:
        def encode(self, *args, **options):
            calls.append(args)
            return model.encode(*args, **options)

    encoder.model = Counting()
    text = "some words  and some more"
    assert np.frombuffer(encoder.ids(text), "<i4").tolist() == model.encode(text)
    assert len(calls) == 1


def test_overlaps_match_all_pairs(spark, pieces):
    rows = alignment.align(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), tokenizer_json(), pieces).collect()
    both = alignment.Aligner(tokenizer_json(), pieces)
    for r in rows:
        sizes = (n[np.frombuffer(r[ids], "<u4")] for n, ids in ((both.a_length, "a_ids"), (both.b_length, "b_ids")))
        a, b = ([(e - n, e) for n, e in zip(x, np.cumsum(x), strict=True)] for x in sizes)
        assert r["n_overlaps"] == sum(x < v and u < y for x, y in a for u, v in b)


def test_rank_index_is_exact():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5, 1000, 5000):
        for top in (10**3, 10**6, 10**12):
            values = np.sort(rng.integers(0, top, n))
            assert (RankIndex(values)[np.arange(n)] == values).all()


def _rearranged(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = _sha(f"1:{'' if doc is None else doc}")
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return (doc, len(units), "plain", None, None, text, text)
    if h4 % 100 < 20:
        return (doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text)
    return (doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text)


def test_rearranged_texts(spark, sf01):
    given = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    docs = [(None, "no id"), (7, "one id"), (7, "one id"), *enumerate(TEXTS * 4, -100), *map(tuple, given.collect())]
    got = restored(fill_in_middle(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted((_rearranged(*d) for d in docs), key=str)


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, n_words string, ranges string").write.parquet(f"{scratch}/documents.parquet")
    for query in (queries.unique_passages, queries.token_links, queries.rearranged_documents):
        assert query(spark, scratch).count() == 0
