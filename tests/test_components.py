"""Connected components of chains, stars and random links."""

from __future__ import annotations

import random

from contrail.operators.components import connected_components


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (8, 7)]
    links += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(140)]
    root = {n: n for pair in links for n in pair}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
