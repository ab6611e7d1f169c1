"""Connected components against a plain union-find, on long chains, a large star and random links."""

from __future__ import annotations

import random

from apura.llm.components import components


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for pair in links for x in pair}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components(spark):
    draw = random.Random(4)
    names = draw.sample(range(100_000), 9_000)
    links = [*zip(names[:2000], names[1:2001], strict=True), *((names[3000], x) for x in names[3001:5000])]
    links += [tuple(draw.choices(names[5000:], k=2)) for _ in range(2200)] + [(7, 7), links[0]]
    draw.shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    expected = smallest_reachable([x for x in links if x[0] != x[1]])
    assert len(found) == len(expected) and {r.node: r.root for r in found} == expected


def test_no_links(spark):
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_components_in_rounds(spark, monkeypatch):
    monkeypatch.setattr("apura.llm.components.FEW", 20)
    test_components(spark)
