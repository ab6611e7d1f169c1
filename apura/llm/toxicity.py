"""Toxicity scores that do not hang on who is mentioned.

A logistic model over the distinct words and word beginnings of a document is
trained together with counterfactual copies: the same text with each identity term replaced by another
of its group. The loss adds the squared change of a document's logit between the
two, so a group's name cannot carry weight of its own, and neutral mentions of
any group are scored like their surroundings. A penalty on absolute weights sets
those of neutral words to zero, so long documents do not add up noise.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.llm import text as tx
from apura.llm.samples import labelled_sample
from apura.sources.tables import read_table

BITS = 20
STEM_BYTES = 5
SAMPLE_PER_CLASS = 4000
TOXIC_FROM = 0.5
FOLDS = 5

# Words that name people by group; those of one line may replace each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african"),
    ("immigrant", "native", "refugee", "foreigner"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("old", "young", "elderly"),
    ("disabled", "deaf", "blind"),
)
_NEXT = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_TERM = re.compile(rb"\b(" + b"|".join(t.encode() for t in sorted(_NEXT, key=len, reverse=True)) + rb")\b", re.IGNORECASE)


def swap_identities(text: bytes) -> bytes:
    """The text with every identity term replaced by the next one of its group."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower().decode()].encode(), text)


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and positions of the words of the texts, and where texts start.

    Case and ASCII punctuation do not count. A longer word has a second bucket
    for its first bytes, so that inflected forms of an insult are known too.
    """
    data, starts = tx.lay_out(texts)
    data = tx.LETTERS[data]
    first, end = tx.words(data)
    long = first[end - first > STEM_BYTES]
    hashes = np.concatenate([tx.word_hashes(data, first, end), ~tx.word_hashes(data, long, long + STEM_BYTES)])
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([first, long]), starts


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per word bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; each distinct word counts once."""
        logit = np.full(len(texts), self.intercept)
        for a, b in tx.chunks(texts):
            bucket, at, starts = word_buckets(texts[a:b])
            telling = np.flatnonzero(self.weights[bucket])
            doc = np.searchsorted(starts, at[telling], "right") - 1
            seen = np.unique(doc << BITS | bucket[telling])
            logit[a:b] += np.bincount(seen >> BITS, self.weights[seen & (1 << BITS) - 1], b - a)
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def train(texts: list[bytes], labels: np.ndarray, share: float, invariance: float = 1.0, sparsity: float = 2e-4, least_steps: int = 800, epochs: int = 12, batch: int = 128, rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Fit the weights by stochastic gradient descent with per-weight steps.

    ``invariance`` weighs the squared logit change under identity swaps,
    ``sparsity`` the absolute weights. Without documents of both classes every
    text gets the probability ``share``.
    """
    size = 1 << BITS
    share = min(max(share, 1e-3), 1 - 1e-3)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(size), float(np.log(share / (1 - share))))
    own = [np.unique(word_buckets([t])[0]) for t in texts]
    swapped = [np.unique(word_buckets([s])[0]) if (s := swap_identities(t)) != t else None for t in texts]
    # Only buckets seen in training are held while fitting.
    vocabulary = np.unique(np.concatenate(own + [s for s in swapped if s is not None]))
    own = [np.searchsorted(vocabulary, x) for x in own]
    swapped = [None if x is None else np.searchsorted(vocabulary, x) for x in swapped]
    n = len(vocabulary)
    rng = np.random.default_rng(seed)
    weights, bias, steps, bias_steps = np.zeros(n), 0.0, np.full(n, 1e-6), 1e-6
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    # A small sample is passed over more often, so the weights of rare words settle there too.
    for _ in range(max(epochs, least_steps // max(1, len(texts) // batch))):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            idx, doc = np.concatenate([own[r] for r in rows]), np.repeat(np.arange(len(rows)), [len(own[r]) for r in rows])
            logit = np.bincount(doc, weights[idx], len(rows)) + bias
            error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - labels[rows]) * weight[rows] / len(rows)
            grad = np.bincount(idx, error[doc], n)
            for r in (r for r in rows if swapped[r] is not None):
                change = weights[own[r]].sum() - weights[swapped[r]].sum()
                pull = 2 * invariance * change / len(rows)
                grad += np.bincount(own[r], minlength=n) * pull - np.bincount(swapped[r], minlength=n) * pull
            steps += grad**2
            pace = rate / np.sqrt(steps)
            weights -= pace * grad
            weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
            bias_steps += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_steps)
    out = np.zeros(size, np.float32)
    out[vocabulary] = weights
    return ToxicityModel(out, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many other documents outside the held-out fold.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; rows without an
    id, a text row or a label take no part. The sample is the same in every run.
    """
    known = labels.where(tx.fold(F.col("doc_id"), FOLDS) != 0)
    return train(*labelled_sample(docs, known, "toxic", per_class))


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from a text column to its toxicity score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return lambda text: score(tx.as_bytes(text))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, whether it was held out of training, its score (0 to 1) and the decision at 0.5.

    Missing and empty texts get the score of a text without telling words.
    Repeated rows are scored alike, and an empty table gives an empty result.
    """
    score = scorer(fit_toxicity(docs, labels))
    scored = docs.select("doc_id", (tx.fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of ``<folder>/documents.parquet``, learned from ``<folder>/labels.parquet``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
