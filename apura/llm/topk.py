"""Exact top-k inner-product search with a uniform threshold, in three phases.

Vectors are cut into slices of their components, and the slices are kept apart:
each is a list of its own that can rate all vectors by their partial score.

1. Each list names its best vectors for every query. Their full scores are
   computed, and the k-th best of them is a cutoff that the result can't fall below.
2. The cutoff goes to all lists, divided by their number. A vector whose partial
   scores are all below that share has a total below the cutoff, so the lists'
   entries from the share on are sufficient.
3. The full scores of these entries are computed, and the k best kept.

Scores are exact integers. Equal vectors are searched as one, with the smallest
ids that hold them, so a vector that a third of all rows share costs no more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apura.llm.vectors import as_matrix, usable
from apura.sources.tables import cut_lineage, read_table

K = 5
LISTS = 2
SCALE = 256
QUERY_EVERY = 50
BLOCK = 16_384
QUERY_BLOCK = 1024
# The rounding error of a partial score in floating point, as a share of the vectors' lengths.
ROUNDING = 1e-12


def quantised(vectors: DataFrame) -> DataFrame:
    """vec_id and v, each component times 256 and rounded down.

    Components are only held at a bound where a score could otherwise exceed 64
    bits: for vectors of 64 components that is a million.
    """
    known = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    width = known.agg(F.max(F.size("embedding"))).first()[0] or 1
    largest = min((1 << 31) - 1, math.isqrt(((1 << 63) - 1) // width))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(largest))), F.lit(float(-largest)))).cast("int"))
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))


def packed(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Rows of entry, v and cut, dealt into blocks of about ``size``: one row for each block and slice.

    All blocks are filled up to the same ``width``, so that their slices hold the same components.
    """
    blocks = max(1, -(-rows.count() // size))

    def run(keys: tuple, table: pa.Table) -> pa.Table:
        parts = np.array_split(as_matrix(table["v"], width, np.int32), LISTS, axis=1)
        entries, cuts = (table[c].to_numpy().astype(t).tobytes() for c, t in (("entry", "<i8"), ("cut", "<f8")))
        return pa.table({"list": pa.array(range(LISTS), pa.int32()), "entries": [entries] * LISTS, "cuts": [cuts] * LISTS, "part": [p.astype("<i4").tobytes() for p in parts]})

    dealt = rows.select("entry", "v", "cut", F.pmod("entry", F.lit(blocks)).alias("block"))
    return cut_lineage(dealt.groupBy("block").applyInArrow(run, "list int, entries binary, cuts binary, part binary"), "blocks")


def rated(queries: DataFrame, lists: DataFrame, cutoffs: bool) -> DataFrame:
    """Entries of every list for each query: its k + 1 best, or with ``cutoffs`` all that reach the query's share."""
    asked = queries.select("list", F.col("entries").alias("q_entries"), F.col("cuts").alias("q_cuts"), F.col("part").alias("q_part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            query, entry = np.frombuffer(row["q_entries"], "<i8"), np.frombuffer(row["entries"], "<i8")
            share = np.frombuffer(row["q_cuts"], "<f8")[:, None] / LISTS
            wanted, there = (np.frombuffer(row[c], "<i4").reshape(n, -1).astype(float) for c, n in (("q_part", len(query)), ("part", len(entry))))
            # Beyond 2**53 partial scores are rounded, so slightly less than the share is enough.
            share = share - ROUNDING * np.linalg.norm(wanted, axis=1)[:, None] * np.linalg.norm(there, axis=1).max(initial=0)
            for a in range(0, len(query), 64):
                scores = wanted[a : a + 64] @ there.T
                if cutoffs:
                    q, e = np.nonzero(scores >= share[a : a + 64])
                else:
                    best = np.argpartition(-scores, min(K, len(entry) - 1), axis=1)[:, : K + 1]
                    q, e = np.repeat(np.arange(len(scores)), best.shape[1]), best.ravel()
                yield pa.RecordBatch.from_arrays([pa.array(query[a + q]), pa.array(entry[e])], names=["query", "entry"])

    return asked.join(lists.select("list", "entries", "part"), "list").mapInArrow(run, "query long, entry long").distinct()


def full_scores(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs with the exact inner product of both vectors."""
    one, two = distinct.select(F.col("entry").alias("query"), F.col("v").alias("q")), distinct.select("entry", "v")
    products = F.zip_with("q", "v", lambda a, b: F.coalesce(a.cast("long") * b, F.lit(0).cast("long")))
    return pairs.join(one, "query").join(two, "entry").select("query", "entry", F.aggregate(products, F.lit(0).cast("long"), lambda s, x: s + x).alias("score"))


def nearest_vectors(vectors: DataFrame, every: int = QUERY_EVERY) -> DataFrame:
    """For each vector whose id is divisible by ``every``: its k highest inner products with other rows.

    ``vectors`` has vec_id and embedding. Result: query_id, rank from 1, vec_id
    and score; ties go to smaller ids. Vectors that are missing, empty or hold
    missing or non-finite components take no part, and shorter ones count as
    filled up with zeros. Rows of one id are one another's own. An empty table
    gives an empty result.
    """
    rows = cut_lineage(quantised(vectors).withColumn("entry", F.xxhash64("v")), "quantised")
    # Of equal vectors only the k + 1 smallest ids can be in a result that leaves out the query itself.
    members = rows.select("entry", "vec_id").distinct().withColumn("place", F.row_number().over(Window.partitionBy("entry").orderBy("vec_id"))).where(F.col("place") <= K + 1)
    distinct = cut_lineage(rows.groupBy("entry").agg(F.first("v").alias("v"), F.lit(float("-inf")).alias("cut")), "distinct")
    asked = rows.where(F.col("vec_id") % every == 0).select(F.col("entry").alias("query"), F.col("vec_id").alias("query_id")).distinct()
    searched = distinct.join(asked.select(F.col("query").alias("entry")), "entry", "left_semi")
    width = distinct.agg(F.max(F.size("v"))).first()[0] or 1
    lists = packed(distinct, BLOCK, width)
    first = full_scores(rated(packed(searched, QUERY_BLOCK, width), lists, False), distinct)
    # The query's own vector may be among the best, so one more is counted. With fewer, all vectors are entries.
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cuts = first.withColumn("place", place).where(F.col("place") == K + 1).select(F.col("query").alias("entry"), F.col("score").cast("double").alias("cutoff"))
    limited = cut_lineage(searched.join(cuts, "entry", "left").select("entry", "v", F.coalesce("cutoff", "cut").alias("cut")), "cutoffs")
    scored = full_scores(rated(packed(limited, QUERY_BLOCK, width), lists, True), distinct)
    reached = scored.join(limited.select(F.col("entry").alias("query"), "cut"), "query").where(F.col("score") >= F.col("cut"))
    found = reached.join(asked, "query").join(members, "entry").where(F.col("vec_id") != F.col("query_id"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= K).select("query_id", "rank", "vec_id", "score")


def document_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of each query in ``<folder>/embeddings.parquet``."""
    return nearest_vectors(read_table(spark, folder, "embeddings"))
