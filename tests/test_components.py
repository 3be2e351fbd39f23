from __future__ import annotations

import random

from panier.functions.components import connected_components


def test_long_chain_star_and_loops(spark):
    rng = random.Random(5)
    names = list(range(1000, 1300))
    rng.shuffle(names)
    chain = list(zip(names, names[1:], strict=False))
    star = [(2000 + k, 7) for k in range(50)] + [(7, 2000)]
    odd = [(5, 5), (None, 6), (6, None), (9, 8), (8, 9), (9, 8)]
    links = chain + star + odd
    rng.shuffle(links)
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(names, 1000) | {2000 + k: 7 for k in range(50)} | {7: 7, 8: 8, 9: 8}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
