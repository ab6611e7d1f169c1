"""Refreshing stored municipal results after a new load.

Only contests that the new load touches are recomputed, from all of their
rows, old and new; their stored rows are replaced and every other contest
stays as stored. The touched-contest list has one row per contest, and the
replacement is a semi join plus an anti join on the contest key. The list is
stored first: Spark then knows how small it is and sends it to the votes, which
need not be shuffled, nor a large contest gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.plans.election import MUNICIPAL_CONTEST, fact_base, municipality_results, staged_votes
from apura.sources.tables import cut_lineage, read_raw_votes, replace_table


def _contest_match(left: str, right: str):
    cond = None
    for c in MUNICIPAL_CONTEST:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def refresh_municipal_results(stored: DataFrame, staged_all: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored results with every contest touched by ``new_rows`` recomputed from ``staged_all``."""
    touched = cut_lineage(new_rows.select(*MUNICIPAL_CONTEST).distinct(), "touched").alias("t")
    rows_of_touched = staged_all.alias("s").join(touched, _contest_match("s", "t"), "left_semi")
    recomputed = municipality_results(fact_base(rows_of_touched))
    kept = stored.alias("s").join(touched, _contest_match("s", "t"), "left_anti")
    return kept.unionByName(recomputed)


def incremental_results(raw: DataFrame, table: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Store results of the rows before ``cutoff``, then merge in the load at or after it."""
    if cutoff is None:
        cutoff = raw.agg(F.max("created_at").alias("m")).first()["m"]
    staged_all = staged_votes(raw)
    is_new = F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz")
    old = staged_all.where(~F.coalesce(is_new, F.lit(False)))
    new = staged_all.where(F.coalesce(is_new, F.lit(False)))
    stored = replace_table(municipality_results(fact_base(old)), table)
    merged = cut_lineage(refresh_municipal_results(stored, staged_all, new))
    return replace_table(merged, table)


def incremental_results_at(spark: SparkSession, base: str) -> DataFrame:
    return incremental_results(read_raw_votes(spark, base), "marts.mart_resultado_por_municipio_incremental")
