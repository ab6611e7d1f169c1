"""Near-duplicate documents by a MinHash forest.

A document is the set of its five-word shingles, and documents whose sets agree
to three quarters belong together. Equal sets are joined first, so copies cost
nothing later. Every distinct set gets a MinHash signature, cut into several
strings of hashes. For each of these the sets are sorted, as in an LSH forest:
neighbours in the order share the longest prefixes. How deep they agree adapts to
the region: two alone are neighbours from two hashes on, members of a crowd only
with their nearest.

Neighbours are candidates; every link is confirmed on the full sets. Most
candidates need no test, as their documents are already connected: first the
neighbours of one order are tested, then one pair for each two groups that
are still apart, then all pairs that remain between groups.

In a crowd, as a text with thousands of edited copies makes one, a set can be similar to
a few members that are never its neighbours. So crowds that still hold several groups
are searched in full: every set outside the crowd's largest group is compared with all
others, in blocks, by matrix products over the shingles that two blocks share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apura.llm import text as tx
from apura.llm.components import components
from apura.sources.tables import cut_lineage, read_table

WORDS = 5
PERCENT = 75
TREES = 12
DEPTH = 5
LEAST_DEPTH = 2
NEIGHBOURS = 2
BROADCAST_IDS = 1_000_000
# Sets of a crowd that are compared at once with as many others, and shingles in one matrix product.
BLOCK = 256
COLUMNS = 4096

_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _rng.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, text after text, and where each text's begin (plus the end).

    ASCII letters are compared without case. A text of fewer than five words has
    one shingle of all its words; one without words has none.
    """
    data, starts = tx.lay_out(texts)
    data = tx.LOWER[data]
    first, end = tx.words(data)
    hashes = tx.word_hashes(data, first, end)
    bounds = np.searchsorted(first, starts)
    lengths = np.diff(bounds)
    sums = np.zeros(len(hashes), np.uint64)
    doc = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(bounds[1:], lengths) - np.arange(len(hashes))
    for i, place in enumerate(PLACES):
        inside = np.flatnonzero(left > i)
        sums[inside] += hashes[inside + i] * place
    # The start of a full shingle, or of a short text.
    starting = (left >= WORDS) | (np.repeat(bounds[:-1], lengths) == np.arange(len(hashes))) & (lengths[doc] < WORDS)
    sums, doc = tx.mixed(sums[starting] + np.minimum(lengths[doc[starting]], WORDS).astype(np.uint64)), doc[starting]
    order = np.lexsort((sums, doc))
    sums, doc = sums[order], doc[order]
    new = np.ones(len(sums), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (doc[1:] != doc[:-1])
    return sums[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """16 bytes that name each text's set, whatever the order; None for an empty set."""
    parts = []
    for salt in (0x51, 0xA7):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tx.mixed(hashes ^ np.uint64(salt)))))
        parts.append(sums[bounds[1:]] - sums[bounds[:-1]])
    packed = np.stack(parts, 1).astype(">u8").tobytes()
    return [packed[16 * i : 16 * i + 16] if a < b else None for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each text, as big-endian bytes that sort like the numbers."""
    out = np.zeros((len(bounds) - 1, len(FACTORS)), ">u4")
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for i, factor in enumerate(FACTORS):
            out[full, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), bounds[full])
    return out


def describe(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, row_key, number of shingles, the name of its set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in tx.chunks(texts):
                hashes, bounds = shingles(texts[a:b])
                signs = [s.tobytes() for s in signatures(hashes, bounds)]
                columns = [batch.column("doc_id")[a:b], batch.column("row_key")[a:b], pa.array(np.diff(bounds), pa.int64()), pa.array(set_names(hashes, bounds), pa.binary()), pa.array(signs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_key", "n_shingles", "node", "signature"])

    return with_key(docs).select("doc_id", "row_key", tx.as_bytes(F.col("text")).alias("text")).mapInArrow(run, "doc_id long, row_key long, n_shingles long, node binary, signature binary")


def with_key(docs: DataFrame) -> DataFrame:
    """Id, text and a hash of both, which tells rows of one id apart."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"), F.xxhash64(docs["doc_id"].cast("long"), docs["text"]).alias("row_key"))


def neighbours(sets: DataFrame) -> DataFrame:
    """Candidate pairs a < b: near neighbours in one of the sorted orders, with the tree and the depth of agreement.

    Each order is sorted over all partitions. Rows next to a partition's edge are
    compared in a second, small step.
    """
    width = 4 * DEPTH
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    rows = sets.select(trees.alias("tree"), "signature", "node").select("tree", F.substring("signature", F.col("tree") * width + 1, F.lit(width)).alias("prefix"), "node")
    rows = rows.repartitionByRange("tree", "prefix", "node").sortWithinPartitions("tree", "prefix", "node")
    names = ["tree", "a", "b", "depth", "prefix", "edge"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head: list[tuple] = []
        tail: list[tuple] = []
        for batch in batches:
            new = list(zip(*(batch.column(c).to_pylist() for c in ("tree", "prefix", "node")), strict=True))
            head += new[: max(0, NEIGHBOURS - len(head))]
            near = tail + new
            found = [pair for pair in near_pairs(near, len(tail)) if pair]
            tail = near[-NEIGHBOURS:]
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*p, None, False), strict=True)) for p in found], schema)
        ends = list(dict.fromkeys(head + tail))
        yield pa.RecordBatch.from_pylist([dict(zip(names, (t, n, None, None, p, True), strict=True)) for t, p, n in ends], schema)

    schema = pa.schema([("tree", pa.int32()), ("a", pa.binary()), ("b", pa.binary()), ("depth", pa.int32()), ("prefix", pa.binary()), ("edge", pa.bool_())])
    found = cut_lineage(rows.mapInArrow(run, "tree int, a binary, b binary, depth int, prefix binary, edge boolean"), "neighbours")
    # A few rows of each partition, in the order of the sort.
    edges, across = found.where("edge"), Window.partitionBy("tree").orderBy("prefix", "a")
    pairs = [found.where("not edge").select("tree", "a", "b", "depth")]
    for distance in range(1, NEIGHBOURS + 1):
        ahead = edges.select("tree", "a", "prefix", F.lead("a", distance).over(across).alias("b"), F.lead("prefix", distance).over(across).alias("next"))
        pairs.append(ahead.select("tree", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), common_depth(F.col("prefix"), F.col("next")).alias("depth")))
    out = pairs[0]
    for more in pairs[1:]:
        out = out.unionByName(more)
    return out.where((F.col("depth") >= LEAST_DEPTH) & (F.col("a") < F.col("b")))


def near_pairs(rows: list[tuple], old: int) -> Iterator[tuple | None]:
    """Pairs of rows at most NEIGHBOURS apart that agree deep enough; the first ``old`` rows were compared before."""
    shallow = 4 * LEAST_DEPTH
    for i in range(old, len(rows)):
        tree, prefix, node = rows[i]
        for tree2, prefix2, node2 in rows[max(0, i - NEIGHBOURS) : i]:
            if prefix[:shallow] == prefix2[:shallow] and tree == tree2:
                depth = next((d for d in range(LEAST_DEPTH, DEPTH) if prefix[4 * d : 4 * d + 4] != prefix2[4 * d : 4 * d + 4]), DEPTH)
                yield tree, min(node, node2), max(node, node2), depth


def common_depth(a: Column, b: Column) -> Column:
    """Number of leading hashes that two prefixes share."""
    depth = F.lit(0)
    for d in range(1, DEPTH + 1):
        depth = F.when(F.substring(a, 1, 4 * d) == F.substring(b, 1, 4 * d), d).otherwise(depth)
    return depth


def full_sets(docs: DataFrame, described: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of each wanted node, from the text of one document that has them."""
    chosen = described.where("node is not null").join(nodes, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "row_key")).alias("of"))
    keys = cut_lineage(chosen.select(F.col("of.row_key").alias("row_key")).distinct(), "chosen")
    # Texts are only moved where the wanted ones are too many to be sent to them.
    if keys.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        keys = F.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in tx.chunks(texts):
                hashes, bounds = shingles(texts[a:b])
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_names(hashes, bounds), pa.binary()), sets], names=["node", "shingles"])

    texts = with_key(docs).join(keys, "row_key", "left_semi").select(tx.as_bytes(F.col("text")).alias("text"))
    return cut_lineage(texts.mapInArrow(run, "node binary, shingles array<bigint>"), "sets")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets agree to at least PERCENT of their union."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    # A set can't agree with one much smaller.
    sized = pairs.join(one, "a").join(two, "b").where(100 * F.least(F.size("of_a"), F.size("of_b")) >= PERCENT * F.greatest(F.size("of_a"), F.size("of_b")))
    return sized.where(100 * shared >= PERCENT * (total - shared)).select("a", "b").distinct()


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs between different groups, with the groups of both."""
    root = lambda side: groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    known = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
    known = known.withColumn("root_a", F.coalesce("root_a", "a")).withColumn("root_b", F.coalesce("root_b", "b"))
    return known.where("root_a <> root_b")


def crowds(sets: DataFrame) -> DataFrame:
    """Sets that agree in a whole string of hashes with others, directly or through others: node and crowd."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    rows = sets.select(trees.alias("tree"), "signature", "node").select("tree", F.substring("signature", F.col("tree") * 4 * DEPTH + 1, F.lit(4 * DEPTH)).alias("region"), "node")
    first = rows.groupBy("tree", "region").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last").drop("last")
    return components(rows.join(first, ["tree", "region"]).select("a", F.col("node").alias("b"))).select("node", F.col("root").alias("crowd"))


def crowd_links(sets: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links a, b between groups that one crowd holds."""
    placed = crowds(sets).join(groups, "node", "left").select("node", "crowd", F.coalesce("root", "node").alias("root"))
    sizes = placed.groupBy("crowd", "root").count()
    largest = sizes.groupBy("crowd").agg(F.max(F.struct("count", "root")).alias("largest"), F.sum("count").alias("size"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    placed = placed.join(largest, "crowd").select("node", "crowd", "root", "size", (F.col("root") != F.col("largest.root")).alias("asks"))
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = placed.join(texts, "node").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    members = F.collect_list(F.struct("node", "root", "shingles"))
    packed = cut_lineage(dealt.groupBy("crowd", "block").agg(members.alias("members"), F.collect_list(F.when(F.col("asks"), F.col("node"))).alias("asking")), "crowds")
    ask = packed.where(F.size("asking") > 0).select("crowd", F.col("block").alias("by"), F.filter("members", lambda m: F.array_contains("asking", m["node"])).alias("asked"))
    pairs = ask.join(packed.select("crowd", "block", "members"), "crowd").repartition("crowd", "by", "block").select("asked", "members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column("asked"), batch.column("members"), strict=True):
                a, b = similar(one.values.field("shingles"), two.values.field("shingles"))
                roots = [side.values.field("root").take(pa.array(i)) for side, i in ((one, a), (two, b))]
                found = pa.table({"a": one.values.field("node").take(pa.array(a)), "b": two.values.field("node").take(pa.array(b)), "x": roots[0], "y": roots[1]})
                # One link for each two groups is enough.
                for row in {(r["x"], r["y"]): r for r in found.to_pylist() if r["x"] != r["y"]}.values():
                    yield pa.RecordBatch.from_pydict({"a": [row["a"]], "b": [row["b"]]})

    return cut_lineage(pairs.mapInArrow(run, "a binary, b binary"), "links")


def similar(one: pa.ListArray, two: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the sets in two lists that agree to at least PERCENT of their union."""
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in (one, two)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    values = [side.flatten().to_numpy() for side in (one, two)]
    common = np.intersect1d(*values)
    places = [np.minimum(np.searchsorted(common, v), max(0, len(common) - 1)) for v in values]
    known = [common[p] == v if len(common) else np.zeros(len(v), bool) for p, v in zip(places, values, strict=True)]
    shared = np.zeros((len(one), len(two)))
    for start in range(0, len(common), COLUMNS):
        parts = []
        for row, place, there, n in zip(rows, places, known, (len(one), len(two)), strict=True):
            inside = there & (place >= start) & (place < start + COLUMNS)
            part = np.zeros((n, COLUMNS), np.float32)
            part[row[inside], place[inside] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return np.nonzero(100 * shared >= PERCENT * (sizes[0][:, None] + sizes[1] - shared))


def link_sets(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Groups of similar sets: node and root, for nodes with a link."""
    sets = described.where("node is not null").groupBy("node").agg(F.min("signature").alias("signature"))
    pairs = neighbours(sets).groupBy("a", "b").agg(F.min("tree").alias("tree"), F.sum("depth").alias("depth"))
    pairs = cut_lineage(pairs, "pairs")
    texts = full_sets(docs, described, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = cut_lineage(confirmed(pairs.where("tree = 0").select("a", "b"), texts), "links")
    groups = components(links)
    rest = apart(pairs.where("tree > 0"), groups)
    between = F.struct(F.least("root_a", "root_b").alias("x"), F.greatest("root_a", "root_b").alias("y"))
    best = rest.groupBy(between.alias("groups")).agg(F.max(F.struct("depth", "a", "b")).alias("best")).select("best.a", "best.b")
    best = cut_lineage(best, "best")
    links = cut_lineage(links.unionByName(confirmed(best, texts)), "links")
    groups = components(links)
    last = apart(pairs.where("tree > 0"), groups).select("a", "b").join(best, ["a", "b"], "left_anti")
    links = cut_lineage(links.unionByName(confirmed(last, texts)), "links")
    groups = components(links)
    more = crowd_links(sets, groups, texts)
    return groups if more.isEmpty() else components(links.unionByName(more))


def group_documents(docs: DataFrame) -> DataFrame:
    """Per document: its number of distinct shingles, its group (the smallest id in it) and whether it is the one to keep.

    ``docs`` has doc_id and text. Documents without words belong to no group but
    their own. An empty table gives an empty result. Repeated rows and ids are listed as often as they occur; a missing
    id is never the smallest of a group that has another.
    """
    grouped = document_groups(docs, cut_lineage(describe(docs), "described"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return grouped.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def document_groups(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``described`` with the root and the smallest id of each document's group."""
    joined = described.drop("signature").join(link_sets(docs, described), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return joined.join(smallest, "root", "left").withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, one of each group of near-duplicates; rows without words all stay.

    An empty table stays empty. Rows repeated in full count as one document.
    """
    described = cut_lineage(describe(docs), "described")
    grouped = document_groups(docs, described).where("root is not null")
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    keep = cut_lineage(first.select(F.col("first.row_key").alias("its_key")).distinct(), "kept")
    key = F.xxhash64(docs["doc_id"].cast("long"), docs["text"])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("row_key"), docs["text"].rlike(r"[^\x20\x09-\x0D]").alias("has_words"))
    wordless = rows.where(~F.coalesce("has_words", F.lit(False))).select("row.*")
    kept = rows.where("has_words").join(keep, F.col("row_key") == F.col("its_key"), "left_semi")
    # Rows repeated in full share a key; only where there are any are texts regrouped.
    if not described.where("node is not null").groupBy("row_key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["row_key"])
    return kept.select("row.*").unionByName(wordless)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in ``<folder>/documents.parquet``."""
    return group_documents(read_table(spark, folder, "documents"))
