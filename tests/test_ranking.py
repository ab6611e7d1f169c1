"""The skew-tolerant row numbering against a plain window, on a hot group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from apura.operators.ranking import rank_rows


def test_rank_rows_equals_row_number_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # One group holds most rows; others are tiny; NULL keys and repeated rows occur.
    for i in range(3000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])
        k = rng.choice([1, 2, None])
        rows.append((g, k, rng.randint(0, 30), rng.choice(["x", "y", None])))
    rows += [("hot", 1, 5, "x")] * 50
    df = spark.createDataFrame(rows, "g string, k int, v int, t string")
    order = [F.desc("v"), F.asc_nulls_last("t")]
    ours = rank_rows(df, ["g", "k"], order, "r", num_partitions=7)
    w = Window.partitionBy("g", "k").orderBy(*order)
    expected = df.withColumn("r", F.row_number().over(w).cast("long"))
    key = ["g", "k", "v", "t", "r"]
    assert sorted(map(tuple, ours.select(*key).collect()), key=repr) == sorted(
        map(tuple, expected.select(*key).collect()), key=repr
    )


def test_rank_rows_keeps_every_row(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), (F.col("id") % 17).alias("v"))
    ranked = rank_rows(df, ["g"], [F.desc("v")], "r", num_partitions=5)
    assert ranked.count() == 1000
    per_group = ranked.groupBy("g").agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.count_distinct("r").alias("n"))
    for r in per_group.collect():
        assert (r.lo, r.hi, r.n) == (1, 500, 500)


def test_rows_are_not_shuffled_again_to_meet_their_group(spark):
    df = spark.range(50_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        plan = rank_rows(df, ["g"], [F.desc("v")], "r")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
