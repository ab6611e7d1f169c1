"""Mixing document sources to target shares of words, by Pareto order sampling.

Each source has a target number of words. Whole copies that every document of a
source surely gets are dealt first; what is left is filled by a sample. For it
each document draws a random number u and is ranked by u's odds over its
inclusion odds, and a source takes documents from the lowest rank on until its
words are reached. That is Pareto order sampling: inclusion is unequal, the
size of the sample fixed, and no document is drawn twice.

The cut between taken and left documents is found from a histogram of ranks per
source and, inside one bin, from single documents. So no source, however large,
is sorted as a whole, and the final pass is one comparison per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apura.sources.tables import cut_lineage, read_table

MAX_COPIES = 3
BINS = 4096
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and the seed alone, so reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: its words, documents with words, and the words that the mix should take from it.

    Sources in order of code points, missing last, weigh 1, 2, 3, 1, 2, 3, ...
    and share all words by weight. A target stops at ``max_copies`` times the
    source's words, and the others share the excess by weight. With ``t`` words
    per unit of weight the targets are min(limit, t * weight); the limits that
    bind are those lowest per unit of weight, so running sums in that order
    give ``t``.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n"))
    ordered = per_source.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limited = ordered.withColumn("limit", F.col("source_size") * F.lit(float(max_copies))).withColumn("filled_at", F.col("limit") / F.col("weight"))
    before = Window.orderBy("filled_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    free_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rated = limited.withColumn("rate", free / free_weight)
    # The rate grows while limits bind and falls once they no longer do.
    target = F.least("limit", F.max("rate").over(everything) * F.col("weight"))
    return rated.select("source", "source_size", "n", target.alias("target"))


def rank_value(draw: Column) -> Column:
    """A document's rank, between 0 and 1: the odds of its draw over its inclusion odds.

    The inclusion odds are those of the source's sampled share, times the square
    root of the document's length over the source's mean length: a sample of a
    fixed number of words leans towards documents that fill it with fewer cuts.
    """
    share = F.col("rest") / F.col("source_size")
    inclusion = share / (1 - share) * F.sqrt(F.col("size") * F.col("n") / F.col("source_size"))
    odds = draw / (1 - draw)
    return odds / (odds + inclusion)


def _with_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with the columns of its source; the sources are broadcast only where they are counted to be few."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    sources = sources.withColumnRenamed("source", "its_source")
    return docs.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")


def plan_mix(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: target, sure copies of each document, and the rank up to which documents get one more.

    ``sizes`` has source, size and draw. The document on the edge is taken if
    that brings the source nearer to its target.
    """
    targets = source_targets(sizes, max_copies)
    sure = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(targets.withColumn("sure", sure.cast("long")).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("sure") * F.col("source_size"))), "targets")
    ranked = _with_sources(sizes.where("size > 0"), targets.where("rest > 0")).where("rest > 0").select("source", "size", "rest", rank_value(F.col("draw")).alias("rank"))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS))
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    up_to = Window.partitionBy("source").orderBy("bin")
    edge = bins.withColumn("below", F.sum("words").over(up_to) - F.col("words")).where((F.col("below") <= F.col("rest")) & (F.col("below") + F.col("words") > F.col("rest")))
    edge = edge.select(F.col("source").alias("edge_source"), F.col("bin").alias("edge_bin"), "below")
    # One bin of each source: a few thousandths of its documents at most, unless rows repeat.
    inside = ranked.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge_bin")))
    ties = inside.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("below").alias("below"), F.first("bin").alias("bin"))
    running = F.col("below") + F.sum("words").over(Window.partitionBy("source").orderBy("rank")) - F.col("words") / 2
    cuts = ties.withColumn("middle", running).groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("last"), (F.min("bin") / BINS).alias("bin_start"))
    # Without a document of the edge bin, the cut lies just before that bin.
    cuts = cuts.select(F.col("source").alias("cut_source"), F.coalesce("last", F.col("bin_start") - 1e-12).alias("cut"))
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    return cut_lineage(plan.withColumn("cut", F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(1.0))).otherwise(-1.0)), "mix")


def copies(draw: Column) -> Column:
    """How often the mix takes a document, given its source's plan."""
    extra = (F.col("rest") > 0) & (rank_value(draw) <= F.col("cut"))
    return F.when(F.col("size") > 0, F.col("sure") + F.when(extra, 1).otherwise(0)).otherwise(0)


def measured(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random_draw(F.col("doc_id"), F.col("text"), seed).alias("draw"))


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per document: its size, its source's size and target in words, and the words the mix takes, repeats counted.

    ``docs`` has doc_id, text and source; a missing source is a source of its
    own, and a document without words is never taken. Rows that agree in id and
    text are taken or left together. An empty table gives an empty result.
    """
    sizes = cut_lineage(measured(docs, seed), "sizes")
    mixed = _with_sources(sizes, plan_mix(sizes))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * copies(F.col("draw"))).alias("taken"))


def apply_mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    plan = plan_mix(cut_lineage(measured(docs, seed), "sizes"))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"], word_count(docs["text"]).alias("size"), random_draw(docs["doc_id"], docs["text"], seed).alias("draw"))
    taken = _with_sources(row, plan).select("row", copies(F.col("draw")).alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of ``<folder>/documents.parquet`` by source."""
    return mix_sources(read_table(spark, folder, "documents"))
