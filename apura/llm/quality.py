"""Quality scores of documents from supervised subword embeddings.

Every word, every pair of neighbouring words and every character n-gram inside
a word has a learned vector, found by hashing. A document is the mean of its
vectors, and a softmax over two classes reads its quality from that mean. The
vectors and the softmax are trained by stochastic gradient descent in numpy, on
a bounded sample of labelled documents; scoring covers every whole text.

Since the softmax is linear in the mean, scoring needs one number per bucket
(its vector times the difference of the class weights), not the vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.llm import text as tx
from apura.llm.samples import labelled_sample
from apura.sources.tables import read_table

BITS = 16
NGRAMS = (3, 4, 5)
SAMPLE_PER_CLASS = 1500
KEEP_FROM = 0.3
FOLDS = 5


def buckets(data: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and character n-grams of a layout, and their positions, kind after kind.

    A pair's hash is the exclusive-or of its words' hashes, so all immediate
    repetitions of a word share one bucket, whatever the word.
    """
    shift = np.uint64(64 - bits)
    first, end = tx.words(data)
    hashes = tx.word_hashes(data, first, end)
    pairs = tx.mixed(hashes[1:] ^ hashes[:-1])
    found = [(hashes >> shift, first), (pairs >> shift, first[1:])]
    # White space may stand at either end of an n-gram, as the mark of a word's edge, but not inside.
    white = tx.WHITE[data]
    plain = np.where(white, np.uint8(32), data).astype(np.uint32)
    n_max = max(NGRAMS)
    size = len(data) - n_max
    code, inside = plain[:size].copy(), np.ones(size, bool)
    for n in range(2, n_max + 1):
        code = code * np.uint32(0x01000193) ^ plain[n - 1 : n - 1 + size]
        if n > 2:
            inside &= ~white[n - 2 : n - 2 + size]
        if n in NGRAMS:
            at = np.flatnonzero(inside)
            found.append(((code[at] + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits), at))
    return found


def document_features(text: bytes, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and the share of its features that each holds."""
    data, _ = tx.lay_out([text])
    counts = np.bincount(np.concatenate([b.astype(np.int64) for b, _ in buckets(data, bits)]), minlength=1)
    kept = np.flatnonzero(counts)
    return kept.astype(np.int32), (counts[kept] / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is of good quality; an empty text gets the intercept's."""
        out = np.empty(len(texts))
        for a, b in tx.chunks(texts):
            data, starts = tx.lay_out(texts[a:b])
            total, n = np.zeros(b - a), np.zeros(b - a)
            for bucket, at in buckets(data, BITS):
                total += tx.total_by_text(self.weights[bucket], at, starts)
                n += np.diff(np.searchsorted(at, starts))
            out[a:b] = total / np.maximum(n, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.intercept, -40, 40)))


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float, dim: int = 8, least_steps: int = 200, epochs: int = 5, batch: int = 64, rate: float = 0.3, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax by stochastic gradient descent with per-weight step sizes.

    Both classes weigh the same, so scores do not lean towards the commoner one.
    Without documents of both classes the model gives every text ``share``, the
    part of good documents among all labelled ones.
    """
    size = 1 << BITS
    if len(set(labels.tolist())) < 2:
        share = min(max(share, 1e-3), 1 - 1e-3)
        return QualityModel(np.zeros(size), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors, soft, bias = rng.normal(0, 0.1, (dim, size)), rng.normal(0, 0.5, (dim, 2)), np.zeros(2)
    steps_v, steps_s, steps_b = np.full((dim, size), 1e-8), np.full((dim, 2), 1e-8), np.full(2, 1e-8)
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    for _ in range(max(epochs, least_steps // max(1, len(labels) // batch))):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            idx = np.concatenate([features[r][0] for r in rows])
            val = np.concatenate([features[r][1] for r in rows])
            doc = np.repeat(np.arange(len(rows)), [len(features[r][0]) for r in rows])
            mean = np.stack([np.bincount(doc, v[idx] * val, len(rows)) for v in vectors], 1)
            logits = mean @ soft + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            back = error @ soft.T
            for grad, par, steps in ((mean.T @ error, soft, steps_s), (error.sum(0), bias, steps_b)):
                steps += grad**2
                par -= rate * grad / np.sqrt(steps)
            for k in range(dim):
                grad = np.bincount(idx, back[doc, k] * val, size)
                steps_v[k] += grad**2
                vectors[k] -= rate * grad / np.sqrt(steps_v[k])
    lean = soft[:, 1] - soft[:, 0]
    return QualityModel((lean @ vectors).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on at most ``per_class`` documents of each quality outside the held-out fold.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; rows without an
    id, a text row or a label take no part. The sample is the same in every run.
    """
    known = labels.where(tx.fold(F.col("doc_id"), FOLDS) != 0)
    texts, y, share = labelled_sample(docs, known, "quality", per_class)
    return train([document_features(t) for t in texts], y, share)


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A column function from a text column to its quality score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return lambda text: score(tx.as_bytes(text))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, whether it was held out of training, its score (0 to 1) and the decision at 0.3.

    Missing and empty texts get the score of a document without features.
    Repeated rows are scored alike, and an empty table gives an empty result.
    """
    score = scorer(fit_quality(docs, labels))
    scored = docs.select("doc_id", (tx.fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the decision threshold, unchanged."""
    return docs.where(scorer(fit_quality(docs, labels))(docs["text"]) >= KEEP_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of ``<folder>/documents.parquet``, learned from ``<folder>/labels.parquet``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
