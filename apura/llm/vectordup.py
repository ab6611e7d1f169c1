"""Near-duplicate embeddings by iterative quantisation.

A rotation is learned that turns vectors into balanced binary codes with little
loss: rotate, take signs, and fit the rotation to them again, some times over.
Vectors at a small angle then differ in few bits. Codes of several such rotations
are cut into short strings, and vectors that agree in one string of all are
candidates, as in multi-index Hamming search. Their original vectors decide.

Equal vectors are one from the start. A bucket of candidates is compared as
matrices, piece by piece, and reports only what is needed: how many links each
vector has, and one vector that stands for all that its links lead to there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.llm.components import components
from apura.llm.vectors import as_matrix, usable
from apura.sources.tables import cut_lineage, read_table

COSINE = 0.93
MISSED = 0.01
BUCKET = 16
SAMPLE = 5000
PIECE = 1024


def code_shape(vectors: int, labels: int) -> tuple[int, int]:
    """Number of strings and bits of each, for so many vectors of so many labels.

    Strings are as long as leaves about BUCKET vectors in a bucket, so the work
    grows with the vectors and not with their square. There are as many strings as
    it takes to miss at most MISSED of the pairs at the limit, which differ in each
    bit with the probability of their angle over 180 degrees.
    """
    bits = max(6, math.ceil(math.log2(max(1, vectors / max(1, labels) / BUCKET))))
    agree = (1 - math.acos(COSINE) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - agree)), bits


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 3, rounds: int = 30) -> np.ndarray:
    """``bits`` directions whose signs are the code of a vector, from one or more rotations of the sample's space.

    Each rotation starts at random and is refitted ``rounds`` times to the signs
    it gives. Vectors are not centred: cosines are angles at the origin.
    """
    rng, width, found = np.random.default_rng(seed), sample.shape[1], []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        found.append(turn)
    return np.concatenate(found, 1)[:, :bits]


def strings(unit: np.ndarray, rotation: np.ndarray, bits: int) -> np.ndarray:
    """For each vector the value of its code's strings, one for each table."""
    signs = (unit @ rotation > 0).reshape(len(unit), -1, bits)
    return signs @ (1 << np.arange(bits))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled before squaring, so that very large and small numbers keep their direction."""
    matrix = matrix / np.maximum(np.abs(matrix).max(1, keepdims=True, initial=0), 1e-300)
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the smallest one that the links between places a and b lead to."""
    root = np.arange(size)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def compared(one: pa.Table, two: pa.Table | None, table: int, width: int, rotation: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the rows of two pieces of a bucket, or within one: each row's count, and the row that stands for all it is connected to."""
    sides = [one, one if two is None else two]
    units = [unit_rows(as_matrix(t["embedding"], width)) for t in sides]
    codes = [strings(u, rotation, bits) for u in units]
    near = units[0] @ units[1].T >= COSINE
    if two is None:
        np.fill_diagonal(near, False)
    # A pair that agrees in an earlier table too is counted there.
    a, b = np.nonzero(near)
    first = (codes[0][a] == codes[1][b]).argmax(1) == table
    near[a[~first], b[~first]] = False
    nodes, sizes = [t["node"].to_numpy() for t in sides], [t["n"].to_numpy() for t in sides]
    a, b = np.nonzero(near)
    places = np.concatenate(nodes) if two is not None else nodes[0]
    root = places[joined(a, b if two is None else b + len(one), len(places))]
    for x, y, links, start in ((0, 1, near, 0), *(((1, 0, near.T, len(one)),) if two is not None else ())):
        rows = np.flatnonzero(links.any(1))
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(nodes[x][rows]), pa.array(root[start + rows]), pa.array((links[rows] @ sizes[y]).astype(np.int64))], names=["a", "b", "links"])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest id that links lead to) and kept.

    ``vectors`` has vec_id, embedding and label; only vectors of one label are
    compared, and shorter ones count as filled up with zeros. Vectors that are
    missing, zero or hold missing or non-finite components, or have no label,
    link with nothing. Rows without an id, repeated rows and an empty table are
    allowed.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double")).alias("embedding"), "label")
    fit = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = cut_lineage(rows.withColumn("node", F.when(fit, F.xxhash64("label", "embedding"))), "vectors")
    distinct = rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("n"))
    distinct = cut_lineage(distinct, "distinct")
    width, vectors_n, labels_n = distinct.agg(F.max(F.size("embedding")), F.count(F.lit(1)), F.countDistinct("label")).first()
    width, (tables, bits) = width or 1, code_shape(vectors_n, labels_n)
    # The rotation is fitted on a bounded sample; every vector is coded.
    sample = as_matrix(distinct.orderBy("node").limit(SAMPLE).select("embedding").toArrow()["embedding"], width)
    rotation = learn_rotations(unit_rows(sample), tables * bits)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = strings(unit_rows(as_matrix(batch.column("embedding"), width)), rotation, bits)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("label"), pa.array(found.tolist(), pa.list_(pa.int32()))], names=["node", "label", "codes"])

    kind = distinct.schema["label"].dataType.simpleString()
    coded = distinct.select("node", "label", "embedding").mapInArrow(code, f"node long, label {kind}, codes array<int>")
    coded = coded.select("node", "label", F.posexplode("codes").alias("table", "code"))
    # Large buckets are cut into pieces, and each two pieces compared by a task of their own.
    sizes = coded.groupBy("label", "table", "code").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keyed = coded.join(sizes, ["label", "table", "code"]).withColumn("pieces", F.ceil(F.col("size") / PIECE).cast("int")).withColumn("piece", F.pmod("node", F.col("pieces")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    meeting = keyed.select("node", "label", "table", "code", "piece", other).select("node", "label", "table", "code", F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"), "piece")
    meeting = meeting.join(distinct.select("node", "embedding", "n"), "node")

    def compare(keys: tuple, table: pa.Table) -> pa.Table:
        at, x, y = keys[1].as_py(), keys[3].as_py(), keys[4].as_py()
        piece = table["piece"].to_numpy()
        one, two = table.filter(pa.array(piece == x)), None if x == y else table.filter(pa.array(piece == y))
        found = [] if two is not None and not (len(one) and len(two)) else list(compared(one, two, at, width, rotation, bits))
        return pa.Table.from_batches(found, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())]))

    links = cut_lineage(meeting.groupBy("label", "table", "code", "x", "y").applyInArrow(compare, "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    # Equal vectors are linked with each other, whatever else they are near to.
    known = rows.select("vec_id", "node").join(distinct.select("node", "n"), "node", "left").join(counts, "node", "left").join(components(links), "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    smallest = known.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    group = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    n_links = F.coalesce(F.col("n") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    out = known.join(smallest, "root", "left").select("vec_id", n_links.cast("long").alias("n_links"), group.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))


def document_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors in ``<folder>/embeddings.parquet``."""
    return link_vectors(read_table(spark, folder, "embeddings"))
