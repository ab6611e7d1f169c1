"""Fingerprints against the exact phrase sets of a plain parser. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from apura.llm.phrases import BINS, fingerprint, likeness


def phrases(text: str) -> set[tuple[str, ...]]:
    found, phrase = set(), ()
    for word in re.findall(r"[　-鿿]|[^\s　-鿿]+", text):
        phrase += (word,)
        if phrase not in found:
            found.add(phrase)
            phrase = ()
    return found


def test_likeness_estimates_shared_phrases(spark):
    draw = random.Random(2)
    word = lambda: "w" + str(int(draw.paretovariate(0.4)) % 5000)
    pairs = []
    for i in range(80):
        text = [word() for _ in range(draw.randint(500, 3000))]
        edited = [w if k < len(text) * i / 80 else word() for k, w in enumerate(text)]
        pairs.append((i, " ".join(text), "\n ".join(edited)))
    # A script without spaces.
    chinese = "".join(chr(0x4E00 + int(draw.paretovariate(0.4)) % 5000) for _ in range(3000))
    pairs.append((80, chinese, chinese[:1500] + chinese[:1500][::-1]))
    rows = spark.createDataFrame(pairs, "i int, a string, b string")
    found = {r.i: r.near for r in rows.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()}
    errors = []
    for i, a, b in pairs:
        one, two = phrases(a), phrases(b)
        errors.append(abs(found[i] - len(one & two) / len(one | two)))
    assert max(errors) < 0.17 and sum(errors) / len(errors) < 0.05


def test_odd_texts(spark):
    long = "again and again " * 200_000
    texts = [None, "", " \t", "one", "ONE", "one\n", "café 一丁", long]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    marks = {r.i: bytes(r.f) for r in rows.select("i", fingerprint(F.col("text")).alias("f")).collect()}
    assert {len(m) for m in marks.values()} == {BINS}
    assert marks[0] == marks[1] == marks[2] == bytes(BINS) and marks[3] == marks[5] != marks[4]
    near = rows.select("i", fingerprint(F.col("text")).alias("f")).select("i", likeness(F.col("f"), F.lit(marks[0])).alias("blank"), likeness(F.col("f"), F.lit(marks[7])).alias("long"))
    assert {r.i: (r.blank, r.long) for r in near.collect()} == {**{i: (1, 0) for i in range(3)}, **{i: (0, 0) for i in range(3, 7)}, 7: (0, 1)}
    assert rows.where("false").select(fingerprint(F.col("text"))).count() == 0
