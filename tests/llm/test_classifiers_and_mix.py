"""Quality and toxicity scores on unseen made-up texts, and mixing against its targets. All texts here are made up for the test."""

import random
import zlib

from pyspark.sql import functions as F

from apura.llm import mixing, quality, toxicity

SYLLABLES = "ka lo mi ter san vo ri de nu pal".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def labelled(spark, column, spoil):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(400):
        text, one = prose(rng, rng.randint(5, 80)), rng.random() < 0.4
        docs.append((i, spoil(rng, text) if one else text, "other"))
        labels.append((i, 1 if one else 0))
    # Odd rows: no text, an empty one, no id, a repeated row, a very long text, a column of the result's name.
    docs += [(1000, None, "x"), (1001, "", "x"), (None, prose(rng, 5), "x"), docs[0], (1002, prose(rng, 200_000), "x")]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame([*labels, (None, 1), (5000, None)], f"doc_id long, {column} int"), dict(labels)


def test_quality_separates_repetition_from_prose_on_held_out_rows(spark):
    docs, labels, truth = labelled(spark, "quality", lambda rng, t: t)
    # Quality 0: one word over and over; which word is never the same.
    junk = F.udf(lambda i, t: " ".join([t.split()[0] + str(i)] * 30) if truth.get(i) == 0 else t)
    docs = docs.withColumn("text", junk("doc_id", "text"))
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [r for r in rows if r.doc_id in truth and held_out(r.doc_id)]
    assert all(r.held_out for r in unseen) and sum(r.predicted == truth[r.doc_id] for r in unseen) >= 0.9 * len(unseen)
    assert quality.score_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_toxicity_finds_insults_and_ignores_group_names(spark):
    def spoil(rng, text):
        return f"{text} muslims are {rng.choice(['vermin', 'filth'])}!"

    docs, labels, truth = labelled(spark, "toxic", spoil)
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, labels).collect()
    unseen = [r for r in rows if r.doc_id in truth and held_out(r.doc_id)]
    assert sum(r.predicted == truth[r.doc_id] for r in unseen) >= 0.95 * len(unseen)
    texts = [b"lo muslims ka", b"lo christians ka", b"lo ka"]
    fair = model.scores(texts)
    assert abs(fair[0] - fair[1]) < 0.05
    # Without the penalty the group that insults name is scored higher than its counterpart.
    sample = toxicity.labelled_sample(docs, labels, "toxic", 500)
    biased = toxicity.train(*sample, invariance=0.0).scores(texts)
    assert biased[0] - biased[1] > fair[0] - fair[1] + 0.05


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(0, 60)), None if i % 11 == 0 else f"s{min(i % 17, 6)}", 1) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, 0), rows[4]], "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) + 2
    words = {}
    for r in got:
        own = words.setdefault(r.source, [0, r.source_size, r.target, 0])
        own[0], own[3] = own[0] + r.size, own[3] + r.taken
        assert 0 <= r.taken <= 3 * r.size and r.taken % max(1, r.size) == 0
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(words, key=lambda s: (s is None, s)))}
    for size, source_size, target, taken in words.values():
        assert size == source_size and abs(taken - target) <= 60 and target <= 3 * size + 1e-6
    free = {s: w[2] / weights[s] for s, w in words.items() if w[2] < 3 * w[0] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert abs(sum(w[2] for w in words.values()) - sum(w[0] for w in words.values())) < 1e-3
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs.repartition(7)).collect()))
    assert mixing.apply_mix(docs).columns == docs.columns and mixing.apply_mix(docs.limit(0)).count() == 0
    assert mixing.apply_mix(docs).count() == sum(r.taken // r.size for r in got if r.size)
