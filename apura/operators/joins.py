"""Joins on keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``small`` (keyed by ``keys``, NULL equal to NULL) onto ``big``.

    Adaptive execution broadcasts ``small`` if its size in bytes allows, and
    splits skewed keys otherwise.
    """
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return big.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
