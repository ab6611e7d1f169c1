"""Grouped vote tallies: sums, shares of a contest, ranks and winners.

A result table is always "aggregate, then window": rows are summed per
option first, so the share and rank windows see one row per option of a
contest and stay small even when a contest has millions of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.functions.exact import percent_of
from apura.functions.labels import NOMINAL
from apura.operators.ranking import rank_small_groups


def asc_last(*cols: str) -> list[Column]:
    """Ascending sort expressions with NULLs last."""
    return [F.asc_nulls_last(c) for c in cols]


def share_and_rank(
    df: DataFrame,
    contest_cols: Sequence[str],
    total_col: str,
    share_col: str,
    rank_col: str,
    tiebreak: Sequence[Column],
    scale: int = 2,
) -> DataFrame:
    """Add the exact share of the contest total and the position 1..n by votes.

    ``contest_cols`` may be a subset of the grouping keys (the municipal
    contest leaves out state and name). Ties on votes go by ``tiebreak``.
    Both windows share one partitioning, so Spark plans one exchange.
    """
    whole = Window.partitionBy(*contest_cols)
    with_share = df.withColumn(share_col, percent_of(F.col(total_col), F.sum(total_col).over(whole), scale))
    return rank_small_groups(with_share, contest_cols, [F.desc(total_col), *tiebreak], rank_col)


def winner_flag(rank_col: str, type_col: str) -> Column:
    """True exactly for the first-ranked row when it is a candidate vote; never NULL."""
    return F.coalesce((F.col(rank_col) == 1) & (F.col(type_col) == NOMINAL), F.lit(False))
