"""Declarative data-quality checks.

A check is a rule on one column of one table: ``not_null`` fails once per
NULL row, ``accepted_values`` once per distinct non-NULL value outside the
list. All checks of a table run in one aggregate over it, and the results
are stacked into one row per check.

A table that is just being written can be checked on the way: a ``Watch`` counts the rows
that break a rule as they pass. Only where a list of accepted values is broken is the
stored table read again, for the number of distinct bad values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from apura.functions.labels import DEFAULT_OFFICES, GOVERNOR, PRESIDENT, SENATOR, VOTE_TYPES
from apura.sources.tables import replace_table


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    rule: str
    values: tuple = ()


class QualityCheckFailed(RuntimeError):
    """Raised after the results are stored when at least one check failed."""


def _not_null(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, "not_null") for c in columns]


# The checks declared for the election tables, in declaration order.
ELECTION_CHECKS: tuple[Check, ...] = tuple(
    _not_null("staging_eleicoes", "qt_votos")
    + _not_null("stg_eleicoes", "turno", "uf", "nome_municipio", "codigo_cargo", "numero_candidato",
                "quantidade_votos", "tipo_voto")
    + [
        Check("stg_eleicoes", "turno", "accepted_values", (1, 2)),
        Check("stg_eleicoes", "codigo_cargo", "accepted_values", tuple(DEFAULT_OFFICES)),
        Check("stg_eleicoes", "tipo_voto", "accepted_values", VOTE_TYPES),
    ]
    + _not_null("fct_eleicao", "turno", "uf", "codigo_municipio", "nome_cargo", "quantidade_votos",
                "percentual_votos_municipio", "ranking_municipio")
    + [
        Check("fct_eleicao", "turno", "accepted_values", (1, 2)),
        Check("fct_eleicao", "nome_cargo", "accepted_values", (PRESIDENT, GOVERNOR, SENATOR)),
    ]
    + _not_null("mart_resultado_geral_br", "turno", "ranking_nacional", "total_votos", "percentual_nacional")
    + [Check("mart_resultado_geral_br", "turno", "accepted_values", (1, 2))]
    + _not_null("mart_resultado_por_estado", "uf", "nome_cargo", "total_votos_estado", "percentual_no_estado")
    + [Check("mart_resultado_por_estado", "nome_cargo", "accepted_values", (PRESIDENT, GOVERNOR))]
    + _not_null("mart_resultado_por_municipio", "codigo_municipio", "nome_municipio", "total_votos_municipio",
                "vencedor_municipio")
    + [Check("mart_resultado_por_municipio", "vencedor_municipio", "accepted_values", (True, False))]
)


def _broken(check: Check) -> Column:
    """Whether a row breaks the check's rule; NULL counts as no."""
    c = F.col(check.column)
    if check.rule == "not_null":
        return c.isNull()
    if check.rule == "accepted_values":
        return ~c.isin(list(check.values))
    raise ValueError(f"unknown rule {check.rule}")


def _failure_count(check: Check) -> Column:
    return F.count_if(_broken(check)) if check.rule == "not_null" else F.count_distinct(F.when(_broken(check), F.col(check.column)))


class Watch:
    """Counts the rows that break the checks of tables while these are written."""

    def __init__(self, checks: Sequence[Check] = ELECTION_CHECKS):
        self.checks = checks
        self.observations: dict[str, Observation] = {}

    def over(self, df: DataFrame, table: str) -> DataFrame:
        """``df``, to be written next as ``table``."""
        counts = [F.count_if(_broken(c)).alias(f"c{i}") for i, c in enumerate(self.checks) if c.table == table]
        if not counts:
            return df
        self.observations[table] = Observation()
        return df.observe(self.observations[table], *counts)

    def broken(self) -> dict[Check, int]:
        """Rows that break each check of the tables written so far."""
        return {c: self.observations[c.table].get[f"c{i}"] for i, c in enumerate(self.checks) if c.table in self.observations}


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check] = ELECTION_CHECKS, broken: Mapping[Check, int] | None = None) -> DataFrame:
    """One row per check: table_name, column_name, rule, failures, passed.

    ``broken`` has the rows that break a check where they are known already.
    """
    known = {c: n for c, n in (broken or {}).items() if c.rule == "not_null" or n == 0}
    parts = []
    if known:
        rows = [(c.table, c.column, c.rule, known[c]) for c in checks if c in known]
        spark = next(iter(tables.values())).sparkSession
        parts.append(spark.createDataFrame(rows, "table_name string, column_name string, rule string, failures long"))
    checks = [c for c in checks if c not in known]
    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        by_table.setdefault(ch.table, []).append(ch)
    for table, table_checks in by_table.items():
        df = tables[table]
        aggs = [_failure_count(ch).alias(f"_c{i}") for i, ch in enumerate(table_checks)]
        counts = df.agg(*aggs)
        stacked = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(ch.table).alias("table_name"),
                        F.lit(ch.column).alias("column_name"),
                        F.lit(ch.rule).alias("rule"),
                        F.col(f"_c{i}").cast("long").alias("failures"),
                    )
                    for i, ch in enumerate(table_checks)
                ]
            )
        )
        parts.append(counts.select(stacked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def quality_suite(
    tables: Mapping[str, DataFrame],
    results_table: str = "marts.quality_results",
    checks: Sequence[Check] = ELECTION_CHECKS,
    raise_on_failure: bool = False,
    broken: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Run the checks after the tables are built and store the results as a table.

    ``broken`` has what a ``Watch`` counted while the tables were written.

    The tables are never changed. With ``raise_on_failure`` a failed check
    raises ``QualityCheckFailed`` once the results are stored.
    """
    stored = replace_table(run_checks(tables, checks, broken), results_table)
    if raise_on_failure:
        failed = stored.where(~F.col("passed")).count()
        if failed:
            raise QualityCheckFailed(f"{failed} data-quality checks failed; see {results_table}")
    return stored
