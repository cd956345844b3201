"""Connected components of a chain, a star and random links."""

from __future__ import annotations

import random

from panelwright.llm.components import connected


def test_equals_union_find(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(500, 500 - i) for i in range(1, 60)] + [(7, 7), (3, 2)]
    links += [(rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(45)]
    root = {x: x for pair in links for x in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    alone = {x for x in root if not any(a != b and x in (a, b) for a, b in links)}
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root if x not in alone}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
