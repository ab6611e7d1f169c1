"""Bringing the rows of a group together in tasks of bounded size.

A grouped aggregate first sums up whatever one task reads. Where nearly every row is
a group of its own, as with polling sections or whole rows, that step merges little and
its memory grows with the file piece: a few megabytes of well-compressed votes hold
millions of rows. ``gathered`` deals the rows out by their keys first, over as many
partitions as their number asks for. Grouping by these keys, and any more, then needs
no further shuffle.

Dealing out must not hold the file piece in memory either. Spark writes rows straight to
their partitions only up to ``spark.shuffle.sort.bypassMergeThreshold`` of these; for more
it first collects and sorts all rows that the task reads. So there are never more partitions
than that. Raise the setting for tables of many billions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def most_partitions(df: DataFrame) -> int:
    """How many partitions a task can deal rows out to without collecting them first."""
    return int(df.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def partitions_for(df: DataFrame) -> int:
    """How many partitions hold about ``ROWS_PER_TASK`` rows of ``df`` each, but at most ``most_partitions``.

    Counts the rows, which reads few columns.
    """
    return max(1, min(-(-df.count() // ROWS_PER_TASK), most_partitions(df)))


def gathered(df: DataFrame, keys: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one partition, of ``partitions_for(df)`` or the given number.

    A single group larger than ``ROWS_PER_TASK`` stays whole.
    """
    return df.repartition(partitions or partitions_for(df), *keys)


def distinct_values(column: str) -> Column:
    """``count_distinct`` for gathered rows, which does not copy each row for every column that it counts."""
    return F.size(F.collect_set(column)).cast("long")
