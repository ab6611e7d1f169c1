"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance V of all vectors are found without
forming V. A block Q of directions is multiplied by V in passes over the stored
vectors: every task returns the sum of X'(XQ) over its centred rows, and only these
small matrices are added up. A round of the iteration

1. applies a Chebyshev polynomial of V to the block, one pass for each degree. The
   polynomial stays small on the unwanted part of the spectrum and grows fast above it;
2. makes the block orthonormal again (QR) and turns it to the best eigenvectors that
   it contains (Rayleigh-Ritz), from one more pass;
3. certifies the leading pairs by their residuals |Vq - eq|. Certified directions are
   kept and projected out of the block, so later passes work on the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.llm.vectors import as_matrix, usable
from apura.sources.tables import cut_lineage, read_table

SCALE = 1024
SHIFT = 100_000
# Scaled entries beyond this are held here, so that sums over a block stay exact.
LARGEST = 1 << 49
COMPONENTS = 8
# Directions in the block for each component that is wanted.
BLOCK_FACTOR = 4
DEGREE = 12
# The largest residual of a certified pair, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
# Eigenvalues below this share of the largest are rounding errors.
ZERO = 1e-12
MOST_ROUNDS = 100
BLOCK_BYTES = 4 << 20


@dataclass
class Fit:
    """Mean (whole part and remainder of sum / n), leading directions and eigenvalues of ``n`` vectors."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0


def whole_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The usable vectors as blocks of whole numbers, and their width.

    A block has the ids of its rows, their entries row by row as 64-bit integers,
    and the entries' sums.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    most = max(1, BLOCK_BYTES // (8 * max(1, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                scaled = np.clip(np.floor(as_matrix(part.column("embedding"), width) * SCALE), -LARGEST, LARGEST)
                x = scaled.astype("<i8") + SHIFT
                yield pa.RecordBatch.from_pydict({"ids": [part.column("vec_id")], "x": [x.tobytes()], "sums": [x.sum(0)]}, schema)

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("x", pa.binary()), ("sums", pa.list_(pa.int64()))])
    return cut_lineage(rows.mapInArrow(run, "ids array<long>, x binary, sums array<long>"), "vectors"), width


def summed(blocks: DataFrame, fit: Fit, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a small matrix computed from each block's centred rows."""
    whole, fraction = fit.whole, fit.rest / fit.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column("x"):
                rows = np.frombuffer(x.as_buffer(), "<i8").reshape(-1, len(whole))
                part = function((rows - whole) - fraction)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    cells = blocks.select("x").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy()


def fit_whitening(blocks: DataFrame, width: int, components: int = COMPONENTS) -> Fit | None:
    """The leading eigenpairs of the covariance of all blocks; None without vectors.

    Fewer than ``components`` are returned where the vectors span fewer dimensions.
    """
    n = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
    if not n:
        return None
    sums = blocks.select(F.posexplode("sums").alias("place", "s")).groupBy("place").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    parts = [divmod(int(r["s"]), n) for r in sorted(sums, key=lambda r: r["place"])]
    fit = Fit(n, *(np.array(p, np.int64) for p in zip(*parts, strict=True)), np.zeros((width, 0)), np.zeros(0), 0.0)
    fit.trace = float(summed(blocks, fit, lambda x: np.array([(x * x).sum()]))[0]) / n
    if not fit.trace:
        return fit

    def times(q: np.ndarray) -> np.ndarray:
        return summed(blocks, fit, lambda x: x.T @ (x @ q)).reshape(q.shape) / n

    q, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(width, min(width, BLOCK_FACTOR * components))))
    wanted, done, before = min(components, width), 0, np.inf
    for _ in range(MOST_ROUNDS):
        product = times(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residuals = np.linalg.norm(product - q * values, axis=0) / values[0]
        done = int(np.argmax(np.append(residuals[:wanted] > TOLERANCE, True)))
        if done == wanted:
            break
        # Where many eigenvalues are alike, the block's least is no border between wanted and unwanted ones.
        stalled, before = residuals[done] > before / 2, residuals[done]
        unwanted = (fit.trace - values.sum()) / max(1, width - len(values)) if stalled else values[-1]
        q = np.linalg.qr(np.hstack((q[:, :done], filtered(times, q[:, done:], q[:, :done], max(unwanted, ZERO * values[0]), values[done]))))[0]
    else:
        raise ArithmeticError(f"eigenvectors not certified: residuals {residuals[:wanted]}")
    kept = int((values[:wanted] > ZERO * values[0]).sum())
    fit.directions, fit.values = q[:, :kept], values[:kept]
    turn = fit.directions / np.sqrt(fit.values)
    covariance = summed(blocks, fit, lambda x: (x @ turn).T @ (x @ turn)).reshape(kept, kept) / n
    fit.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return fit


def filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, certified: np.ndarray, unwanted: float, largest: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to ``q``: at most 1 on eigenvalues from 0 to ``unwanted``, growing fast above.

    Its degree is lower where it would grow so much that only the largest eigenvalue's direction were left.
    """
    growth = np.arccosh(max(1.0, 2 * largest / unwanted - 1))
    degree = int(np.clip(np.log(1e10) // max(growth, 1e-9), 1, DEGREE))
    half = unwanted / 2

    def step(x: np.ndarray) -> np.ndarray:
        x = times(x) / half - x
        return x - certified @ (certified.T @ x)

    older, newer = q, step(q)
    for _ in range(degree - 1):
        older, newer = newer, 2 * step(newer) - older
    return newer


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector along the leading principal directions, scaled to unit variance: one row for each component.

    ``vectors`` has vec_id and embedding. Entries are taken as whole numbers,
    floor(1024 c) + 100000. Columns: vec_id, component (from 1), n (vectors), deviation
    (squared distance of n times the vector from the sum of all, exact; null beyond
    64 bits), whitened, explained (share of the whole variance) and identity_error
    (how far the covariance of ``whitened`` is from the identity).

    Missing and empty vectors and those with missing or non-finite entries are left
    out; shorter ones count as filled up with zeros. Repeated rows and ids each count
    and are each listed. Directions without variance are not listed, so an empty
    table or one of equal vectors gives an empty result.
    """
    blocks, width = whole_vectors(vectors)
    fit = fit_whitening(blocks, width, components)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.values):
        return vectors.sparkSession.createDataFrame([], result)
    kept, turn = len(fit.values), fit.directions / np.sqrt(fit.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), batch.column("x"), strict=True):
                centred = np.frombuffer(x.as_buffer(), "<i8").reshape(-1, width) - fit.whole
                rows = len(centred)
                exact = ((centred * fit.n - fit.rest) ** 2).sum(1)
                estimate = ((centred * float(fit.n) - fit.rest) ** 2).sum(1)
                deviation = pa.array(exact, mask=estimate >= 2.0**63 * (1 - 1e-9))
                each = np.repeat(np.arange(rows), kept)
                values = [
                    ids.values.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, fit.n)),
                    deviation.take(pa.array(each)),
                    pa.array(((centred - fit.rest / fit.n) @ turn).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, rows)),
                    pa.array(np.full(rows * kept, fit.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(values, names=columns)

    return blocks.select("ids", "x").mapInArrow(run, result)


def whitened_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened vectors of ``<folder>/embeddings.parquet``."""
    return whiten(read_table(spark, folder, "embeddings"))
