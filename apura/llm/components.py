"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.sources.tables import cut_lineage

# So few links are followed to their ends by one task, as further rounds would cost more than they share out.
FEW = 10_000


def local_stars(links: DataFrame) -> DataFrame:
    """The same components with fewer links: inside each partition every node is linked to the smallest it reaches there."""
    kind = links.schema["a"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict = {}

        def find(x):
            root.setdefault(x, x)
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        schema = None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = sorted((find(a), find(b)))
                root[b] = a
        if schema is not None:
            nodes = [x for x in root if find(x) != x]
            for start in range(0, len(nodes), 100_000):
                part = nodes[start : start + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(part, schema.types[0]), pa.array(map(find, part), schema.types[0])], names=["a", "b"])

    return links.mapInArrow(run, f"a {kind.simpleString()}, b {kind.simpleString()}")


def components(links: DataFrame) -> DataFrame:
    """For every linked node: ``node`` and ``root``, the smallest node that links lead to.

    ``links`` has columns a and b. In every round each node moves to the neighbour, or
    itself, that comes first in an order drawn for the round, and links between nodes
    that meet disappear. So nodes and links shrink by a steady share, however long the
    chains, and later rounds only see what is still apart. A node's neighbours are
    never gathered; only the first is, which is found before rows are shuffled. The last
    ``FEW`` links need no more rounds.
    """
    links = cut_lineage(local_stars(links.select("a", "b").where("a <> b")), "links")
    moves: list[DataFrame] = []
    while (left := links.limit(FEW + 1).count()):
        if left <= FEW:
            stars = local_stars(links.coalesce(1))
            ends = stars.unionByName(stars.select(F.col("b").alias("a"), "b").distinct())
            moves.append(cut_lineage(ends.select(F.col("a").alias("node"), F.col("b").alias("to")), "moves"))
            break
        place = lambda node, turn=len(moves): F.struct(F.xxhash64(F.lit(turn), node), F.col(node).alias("at"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(place("b")).alias("b"))
        moved = cut_lineage(first.select(F.col("a").alias("node"), F.least(place("a"), "b")["at"].alias("to")), "moves")
        moves.append(moved)
        to = lambda side: moved.select(F.col("node").alias(side), F.col("to").alias(f"to_{side}"))
        apart = links.join(to("a"), "a").join(to("b"), "b").where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = cut_lineage(local_stars(apart), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    ends = moves.pop()
    while moves:
        after = ends.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = moves.pop().join(after, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    ends = cut_lineage(ends, "ends")
    return ends.join(ends.groupBy("to").agg(F.min("node").alias("root")), "to").select("node", "root")
