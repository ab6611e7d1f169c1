"""Groups of near-duplicates against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

from apura.llm.neardup import drop_near_duplicates, group_documents


def exact_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest similar id of each document."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in texts:
        for k in texts:
            if i < k and sets[i] and find(i) != find(k):
                shared = len(sets[i] & sets[k])
                if 100 * shared >= 75 * (len(sets[i]) + len(sets[k]) - shared):
                    a, b = sorted((find(i), find(k)))
                    root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(draw: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for place in draw.sample(range(len(words)), changes):
        words[place] = f"x{draw.random()}"
    return " ".join(words)


def test_every_link_of_a_crowd_is_found(spark):
    draw = random.Random(6)
    base = [f"w{draw.randint(0, 3000)}" for _ in range(300)]
    texts = {i: edited(draw, base, draw.randint(4, 9)) for i in range(500)}
    found = {r.doc_id: r.component_id for r in group_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    expected = {i: group for i, (_, group) in exact_groups(texts).items()}
    assert len(set(expected.values())) > 50 and found == expected


def test_odd_rows(spark):
    draw = random.Random(7)
    base = [f"w{draw.randint(0, 3000)}" for _ in range(80)]
    texts = {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one TWO", 6: "one two three", 7: " ".join(base), 8: " ".join(base).upper(), 9: edited(draw, base, 1), 10: edited(draw, base, 30), 11: " ".join(base * 300)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_documents(docs).collect()}
    assert found == exact_groups(texts)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(i for i, (_, group) in found.items() if i == group)
    assert group_documents(docs.where("false")).count() == drop_near_duplicates(docs.where("false")).count() == 0
