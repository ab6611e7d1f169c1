"""Approximate and sampled views for dashboards and audits over large data.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries; both are mergeable aggregates, so Spark combines them on
the map side and a hot contest never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.plans.election import MUNICIPAL_CONTEST, OPTION, result_input_at

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sections(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sections and zones per municipal contest."""
    return fact.groupBy(*MUNICIPAL_CONTEST).agg(
        F.approx_count_distinct("secao", rsd).alias("approx_sections"),
        F.approx_count_distinct("zona", rsd).alias("approx_zones"),
    )


def approx_vote_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of row vote counts per contest option."""
    q = F.percentile_approx("quantidade_votos", [0.5, 0.9], accuracy)
    return (
        fact.groupBy(*MUNICIPAL_CONTEST, *OPTION)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            *MUNICIPAL_CONTEST, *OPTION, "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def audit_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 2022) -> DataFrame:
    """A reproducible random sample of polling sections, each kept with probability ``fraction``.

    The choice is a hash of the section key and the seed mapped to [0, 1),
    so it needs no shuffle to decide, is the same on every run and retry,
    and keeps all offices of a chosen section.
    """
    section = ["turno", "codigo_municipio", "zona", "secao"]
    keyed = fact.where(F.col("turno").isNotNull() & F.col("codigo_municipio").isNotNull()
                       & F.col("zona").isNotNull() & F.col("secao").isNotNull())
    draw = F.pmod(F.xxhash64(F.lit(seed), *section), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return (
        keyed.where(draw < F.lit(fraction))
        .groupBy(*section, "nome_cargo")
        .agg(F.sum("quantidade_votos").cast("long").alias("votes_cast"))
    )


def approx_distinct_sections_at(spark, base: str) -> DataFrame:
    return approx_distinct_sections(result_input_at(spark, base))


def approx_vote_quantiles_at(spark, base: str) -> DataFrame:
    return approx_vote_quantiles(result_input_at(spark, base))


def audit_sample_at(spark, base: str) -> DataFrame:
    return audit_sample(result_input_at(spark, base))
