"""Bounded samples of labelled documents, for training on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[bytes], np.ndarray, float]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class, and the share of ones among all labels.

    The documents with the smallest id hashes are taken, so every run draws the
    same ones. A document with several labels counts by the largest; one id with
    several texts counts once, by the smallest text.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("y"))
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    drawn = known.where("y = 0").orderBy(*order).limit(per_class).unionByName(known.where("y = 1").orderBy(*order).limit(per_class))
    # At most twice per_class ids: small enough to broadcast at any corpus size.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("y").alias("y")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [r["text"].encode() for r in rows], np.array([r["y"] for r in rows], int), share
