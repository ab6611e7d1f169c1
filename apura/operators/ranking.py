"""Row numbering within groups that may be very large.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to one
task. Over row-level vote data one municipality can hold a large part of all
rows, so that task would sort and buffer it alone. ``rank_rows`` computes the
same numbers without a per-group task:

1. range-partition and sort the rows by ``(g, o)``, so a big group is split
   over many consecutive partitions, and number them in that order;
2. count the rows of each partition. The running sum of these counts turns a
   row's number into its position among all rows. That table has one row per
   partition, so it is bounded by configuration and safe to broadcast;
3. find each group's first row by a grouped minimum, and store these. A row's rank is
   its distance from there. As Spark knows how small the stored groups are, it sends
   them to the rows, which stay where they are unless there are very many groups.

The numbered rows are stored before steps 2 and 3 read them, so the rows are
shuffled and sorted once. Exactly equal rows may swap numbers between runs; the
caller orders by every column, so such rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.operators.joins import join_null_safe
from apura.sources.tables import cut_lineage

_ID = "_rank_id"
_FIRST = "_rank_first"
# monotonically_increasing_id() holds the partition above these bits and the position within it below.
_POSITION_BITS = 33


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    num_partitions: int | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group of ``group_cols`` in ``order``.

    ``order`` holds sort expressions (``F.desc(...)``, ``F.asc_nulls_last(...)``).
    The result equals ``row_number()`` over ``Window.partitionBy(group_cols)
    .orderBy(order)`` when ``order`` makes rows unique up to identical rows.
    ``aggregates`` are named aggregates of each group that all its rows get too,
    such as a total, without another pass over the input.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.asc_nulls_last(c) for c in group_cols] + list(order)
    ordered = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(*sort_keys)
    numbered = cut_lineage(ordered.withColumn(_ID, F.monotonically_increasing_id()), "ranked")

    partition = F.shiftright(_ID, _POSITION_BITS).alias("_rank_partition")
    before = Window.orderBy("_rank_partition").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy(partition).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = F.broadcast(counts.select("_rank_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))

    def placed(rows: DataFrame, id_col: str) -> DataFrame:
        """``rows`` with ``id_col`` turned into the position among all rows."""
        position = F.col(id_col).bitwiseAND((1 << _POSITION_BITS) - 1) + F.col("_before")
        with_offset = rows.withColumn("_rank_partition", F.shiftright(id_col, _POSITION_BITS)).join(offsets, "_rank_partition")
        return with_offset.withColumn(id_col, position).drop("_rank_partition", "_before")

    groups = cut_lineage(placed(numbered.groupBy(*group_cols).agg(F.min(_ID).alias(_FIRST), *aggregates), _FIRST), "groups")
    joined = join_null_safe(placed(numbered, _ID), groups, group_cols)
    return joined.withColumn(rank_col, F.col(_ID) - F.col(_FIRST) + 1).drop(_ID, _FIRST)


def rank_small_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    """``row_number()`` per group for already aggregated rows (few rows per group)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long"))
