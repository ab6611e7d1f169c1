"""Building and storing the model tables.

``build_staging`` writes the staged table; ``build_marts`` reads it and
writes the fact, then the three result tables from the *stored* fact, so
the row-level work (shares, skew-tolerant ranks) runs once and each result
is an aggregate over a Parquet scan. Every table is replaced in full; a
rerun never appends. One build time is stamped on all fact and result rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.functions.labels import DEFAULT_OFFICE_LABELS, DEFAULT_OFFICES
from apura.operators.quality import Watch, quality_suite
from apura.plans import election as E
from apura.sources.tables import MARTS_DB, RAW_COLUMNS, STAGING_DB, read_raw_votes, replace_table

MODEL_TABLES = (
    "stg_eleicoes",
    "fct_eleicao",
    "mart_resultado_geral_br",
    "mart_resultado_por_estado",
    "mart_resultado_por_municipio",
)


def namespaces(prefix: str = "") -> tuple[str, str]:
    return f"{prefix}{STAGING_DB}", f"{prefix}{MARTS_DB}"


def build_staging(
    raw: DataFrame,
    offices: Sequence[int] = DEFAULT_OFFICES,
    labels: Mapping[int, str] = DEFAULT_OFFICE_LABELS,
    namespace_prefix: str = "",
    watch: Watch | None = None,
) -> DataFrame:
    """Write the staged vote table in the staging namespace."""
    staging, _ = namespaces(namespace_prefix)
    return _store(E.staged_votes(raw, offices, labels), staging, "stg_eleicoes", watch)


def _store(df: DataFrame, namespace: str, table: str, watch: Watch | None) -> DataFrame:
    return replace_table(watch.over(df, table) if watch else df, f"{namespace}.{table}")


def build_marts(
    staged: DataFrame, as_of: dt.datetime | None = None, namespace_prefix: str = "", watch: Watch | None = None
) -> dict[str, DataFrame]:
    """Write the fact and the three result tables in the marts namespace."""
    _, marts = namespaces(namespace_prefix)
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    fact = _store(E.vote_fact(staged, as_of=as_of), marts, "fct_eleicao", watch)
    results = {
        "mart_resultado_geral_br": E.national_results(fact),
        "mart_resultado_por_estado": E.state_results(fact),
        "mart_resultado_por_municipio": E.municipality_results(fact),
    }
    return {"fct_eleicao": fact} | {name: _store(df, marts, name, watch) for name, df in results.items()}


def build_models(
    raw: DataFrame,
    offices: Sequence[int] = DEFAULT_OFFICES,
    labels: Mapping[int, str] = DEFAULT_OFFICE_LABELS,
    as_of: dt.datetime | None = None,
    namespace_prefix: str = "",
    watch: Watch | None = None,
) -> dict[str, DataFrame]:
    """Staging, then marts. Returns the stored tables by name, the raw table included.

    With a ``watch`` the tables are checked while they are written.
    """
    staged = build_staging(raw, offices, labels, namespace_prefix, watch)
    tables = {"staging_eleicoes": raw.select(*RAW_COLUMNS), "stg_eleicoes": staged}
    tables.update(build_marts(staged, as_of, namespace_prefix, watch))
    return tables


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name and row_count of each model table."""
    parts = [tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in MODEL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over an input folder holding raw_votes.parquet.


def models_build_at(spark: SparkSession, base: str) -> DataFrame:
    tables = build_models(read_raw_votes(spark, base))
    return row_counts(spark, tables)


def quality_suite_at(spark: SparkSession, base: str) -> DataFrame:
    watch = Watch()
    tables = build_models(read_raw_votes(spark, base), watch=watch)
    return quality_suite(tables, broken=watch.broken())
