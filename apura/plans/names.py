"""One official name for every municipality and candidate, and municipal results by code.

Files spell names in several ways, and results grouped by name split a
candidate's votes. Here codes identify, and the commonest spelling is the name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.functions.labels import PRESIDENT
from apura.operators.joins import join_null_safe
from apura.operators.tally import asc_last, share_and_rank, winner_flag
from apura.plans.election import MUNICIPAL_CONTEST, staged_votes
from apura.sources.tables import MARTS_DB, STAGING_DB, cut_lineage, read_raw_votes, replace_table

CANDIDATE = ["nome_cargo", "uf", "numero_candidato"]
IDENTIFIED = "turno IS NOT NULL AND codigo_municipio IS NOT NULL AND numero_candidato IS NOT NULL"
UNIFIED_COLUMNS = [
    "turno", "uf", "codigo_municipio", "nome_municipio", "nome_cargo", "ranking", "numero_candidato",
    "nome_candidato", "tipo_voto", "total_votos", "percentual", "vencedor",
]


def spellings(staged: DataFrame) -> DataFrame:
    """Votes and rows of each way in which identified rows spell state, municipality and candidate."""
    keys = ["turno", "codigo_municipio", "uf", "nome_municipio", "nome_cargo", "numero_candidato", "nome_candidato", "tipo_voto"]
    return staged.where(IDENTIFIED).groupBy(*keys).agg(F.sum("quantidade_votos").alias("votes"), F.count(F.lit(1)).alias("n"))


def commonest(counted: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Per key the value of ``name`` on most rows, ties to the first in code-point order; NULL if it has none."""
    values = counted.groupBy(*keys, name).agg(F.sum("n").alias("n"))
    order = F.when(F.col(name).isNotNull(), F.struct(-F.col("n"), F.col(name)))
    return values.groupBy(*keys).agg(F.min_by(name, order).alias(name))


def municipality_names(counted: DataFrame) -> DataFrame:
    """codigo_municipio with its official state and name."""
    return commonest(counted, ["codigo_municipio"], "uf").join(commonest(counted, ["codigo_municipio"], "nome_municipio"), "codigo_municipio")


def by_candidate(counted: DataFrame, municipalities: DataFrame) -> DataFrame:
    """``counted`` with ``uf`` as the state in which a candidate's number is unique: none for presidents."""
    official = counted.drop("uf", "nome_municipio").join(municipalities.select("codigo_municipio", "uf"), "codigo_municipio")
    return official.withColumn("uf", F.when(F.col("nome_cargo") != PRESIDENT, F.col("uf")))


def unified_results(counted: DataFrame, municipalities: DataFrame, candidates: DataFrame) -> DataFrame:
    """Votes, share, rank and winner per municipal contest and candidate number, with official names."""
    keys = [*MUNICIPAL_CONTEST, "numero_candidato"]
    totals = by_candidate(counted, municipalities).groupBy(*keys, "uf").agg(F.sum("votes").alias("total_votos"), F.min("tipo_voto").alias("tipo_voto"))
    named = join_null_safe(totals, candidates, CANDIDATE).drop("uf").join(municipalities, "codigo_municipio")
    ranked = share_and_rank(named, MUNICIPAL_CONTEST, "total_votos", "percentual", "ranking", asc_last("numero_candidato"))
    return ranked.withColumn("vencedor", winner_flag("ranking", "tipo_voto")).select(*UNIFIED_COLUMNS)


def unify(staged: DataFrame) -> DataFrame:
    """Store official municipalities, official candidates and the rows without a code, and return the results."""
    counted = cut_lineage(spellings(staged), "spellings")
    replace_table(staged.where(f"NOT ({IDENTIFIED})"), f"{STAGING_DB}.unidentified_votes")
    municipalities = replace_table(municipality_names(counted), f"{MARTS_DB}.municipalities")
    candidates = replace_table(commonest(by_candidate(counted, municipalities), CANDIDATE, "nome_candidato"), f"{MARTS_DB}.candidates")
    return unified_results(counted, municipalities, candidates)


def unified_results_at(spark: SparkSession, base: str) -> DataFrame:
    return unify(staged_votes(read_raw_votes(spark, base)))
