"""The election models: staged votes, the vote fact and the three result tables.

Each model is a ``DataFrame -> DataFrame`` function, so they chain lazily and
Catalyst optimises the whole chain: the staging filters reach the Parquet
scan, and columns a result does not use are never read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.functions.exact import exact_ratio, percent_of
from apura.functions.labels import (
    DEFAULT_OFFICE_LABELS,
    DEFAULT_OFFICES,
    DEPUTY_OFFICE_LABELS,
    DEPUTY_OFFICES,
    GOVERNOR,
    NOMINAL,
    PRESIDENT,
    office_name,
    trim_spaces,
    vote_type,
)
from apura.operators.gathering import distinct_values, gathered, partitions_for
from apura.operators.ranking import rank_rows
from apura.operators.tally import asc_last, share_and_rank, winner_flag
from apura.sources.tables import read_raw_votes, read_table

STAGED_COLUMNS = [
    "turno", "codigo_eleicao", "uf", "codigo_municipio", "nome_municipio", "zona", "secao",
    "codigo_cargo", "cargo", "numero_candidato", "nome_candidato", "quantidade_votos",
    "created_at", "tipo_voto", "nome_cargo",
]

FACT_COLUMNS = [
    "turno", "uf", "codigo_municipio", "nome_municipio", "zona", "secao", "codigo_cargo",
    "nome_cargo", "numero_candidato", "nome_candidato", "tipo_voto", "quantidade_votos",
    "codigo_eleicao", "created_at", "updated_at", "percentual_votos_municipio", "ranking_municipio",
]

NATIONAL_COLUMNS = [
    "turno", "ranking_nacional", "numero_candidato", "nome_candidato", "tipo_voto", "total_votos",
    "percentual_nacional", "municipios_com_votos", "estados_com_votos", "updated_at",
]

STATE_COLUMNS = [
    "turno", "uf", "nome_cargo", "ranking_no_estado", "numero_candidato", "nome_candidato",
    "tipo_voto", "total_votos_estado", "percentual_no_estado", "municipios_com_votos",
    "media_votos_por_municipio", "updated_at",
]

MUNICIPALITY_COLUMNS = [
    "turno", "uf", "codigo_municipio", "nome_municipio", "nome_cargo", "ranking_no_municipio",
    "numero_candidato", "nome_candidato", "tipo_voto", "total_votos_municipio",
    "percentual_no_municipio", "vencedor_municipio", "total_zonas", "total_secoes",
    "media_votos_por_secao", "min_votos_secao", "max_votos_secao", "updated_at",
]

# The fact's contest; the municipal results' contest leaves out the state.
FACT_CONTEST = ["uf", "codigo_municipio", "nome_cargo", "turno"]
MUNICIPAL_CONTEST = ["turno", "codigo_municipio", "nome_cargo"]
OPTION = ["numero_candidato", "nome_candidato", "tipo_voto"]


def staged_votes(
    raw: DataFrame,
    offices: Sequence[int] = DEFAULT_OFFICES,
    labels: Mapping[int, str] = DEFAULT_OFFICE_LABELS,
) -> DataFrame:
    """Keep positive votes of the chosen offices with state, municipality and office; rename, trim, label.

    One output row per kept raw row; repeated rows stay.
    """
    kept = raw.where(
        (F.col("qt_votos") > 0)
        & F.col("sg_uf").isNotNull()
        & F.col("nm_municipio").isNotNull()
        & F.col("cd_cargo").isNotNull()
        & F.col("cd_cargo").isin(list(offices))
    )
    renamed = kept.select(
        F.col("nr_turno").cast("int").alias("turno"),
        F.col("cd_eleicao").cast("int").alias("codigo_eleicao"),
        F.upper(trim_spaces(F.col("sg_uf"))).alias("uf"),
        F.col("cd_municipio").cast("int").alias("codigo_municipio"),
        trim_spaces(F.col("nm_municipio")).alias("nome_municipio"),
        F.col("nu_zona").cast("int").alias("zona"),
        F.col("nu_secao").cast("int").alias("secao"),
        F.col("cd_cargo").cast("int").alias("codigo_cargo"),
        trim_spaces(F.col("ds_cargo_pergunta")).alias("cargo"),
        F.col("nr_votavel").cast("int").alias("numero_candidato"),
        trim_spaces(F.col("nm_votavel")).alias("nome_candidato"),
        F.col("qt_votos").cast("int").alias("quantidade_votos"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )
    return renamed.withColumns(
        {
            "tipo_voto": vote_type(F.col("numero_candidato")),
            "nome_cargo": office_name(F.col("codigo_cargo"), labels),
        }
    )


def build_time(as_of=None) -> Column:
    """The build timestamp stamped on fact and result rows: one value per query."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def fact_base(staged: DataFrame, as_of=None) -> DataFrame:
    """The fact's row-level columns without its share and rank, which no result table reads."""
    return staged.drop("cargo").withColumn("updated_at", build_time(as_of))


def vote_fact(staged: DataFrame, as_of=None, num_partitions: int | None = None) -> DataFrame:
    """Staged rows with each row's exact share and rank within its municipal contest.

    The rank uses the skew-tolerant ``rank_rows`` because a single municipality
    may hold a large share of all rows; the contest total comes with it.
    """
    order = [
        F.desc("quantidade_votos"),
        *asc_last("numero_candidato", "nome_candidato", "nome_municipio", "zona", "secao", "codigo_cargo",
                  "tipo_voto", "codigo_eleicao", "created_at"),
    ]
    total = F.sum("quantidade_votos").alias("_contest_total")
    ranked = rank_rows(staged.drop("cargo"), FACT_CONTEST, order, "ranking_municipio", num_partitions, [total])
    share = percent_of(F.col("quantidade_votos"), F.col("_contest_total"))
    return ranked.withColumns({"percentual_votos_municipio": share, "updated_at": build_time(as_of)}).select(*FACT_COLUMNS)


def national_results(fact: DataFrame) -> DataFrame:
    """Presidential results per round and option, with share and rank within the round."""
    grouped = (
        fact.where(F.col("nome_cargo") == PRESIDENT)
        .groupBy("turno", "nome_cargo", *OPTION)
        .agg(
            F.sum("quantidade_votos").cast("long").alias("total_votos"),
            F.count_distinct("codigo_municipio").alias("municipios_com_votos"),
            F.count_distinct("uf").alias("estados_com_votos"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    ranked = share_and_rank(
        grouped, ["turno"], "total_votos", "percentual_nacional", "ranking_nacional", asc_last(*OPTION)
    )
    return ranked.select(*NATIONAL_COLUMNS)


def state_results(fact: DataFrame) -> DataFrame:
    """President and governor results per round, state, office and option."""
    grouped = (
        fact.where(F.col("nome_cargo").isin(PRESIDENT, GOVERNOR))
        .groupBy("turno", "uf", "nome_cargo", *OPTION)
        .agg(
            F.sum("quantidade_votos").cast("long").alias("total_votos_estado"),
            F.count_distinct("codigo_municipio").alias("municipios_com_votos"),
            F.count(F.lit(1)).alias("_rows"),
            F.max("updated_at").alias("updated_at"),
        )
        .withColumn("media_votos_por_municipio", exact_ratio(F.col("total_votos_estado"), F.col("_rows"), 0))
    )
    ranked = share_and_rank(
        grouped,
        ["turno", "uf", "nome_cargo"],
        "total_votos_estado",
        "percentual_no_estado",
        "ranking_no_estado",
        asc_last(*OPTION),
    )
    return ranked.select(*STATE_COLUMNS)


def municipality_results(fact: DataFrame) -> DataFrame:
    """Results of every staged office per round, municipality and option, with the winner."""
    keys = ["turno", "uf", "codigo_municipio", "nome_municipio", "nome_cargo", *OPTION]
    partitions = partitions_for(fact)
    grouped = (
        gathered(fact, keys, partitions)
        .groupBy(*keys)
        .agg(
            F.sum("quantidade_votos").cast("long").alias("total_votos_municipio"),
            distinct_values("zona").alias("total_zonas"),
            distinct_values("secao").alias("total_secoes"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("quantidade_votos").alias("min_votos_secao"),
            F.max("quantidade_votos").alias("max_votos_secao"),
            F.max("updated_at").alias("updated_at"),
        )
        .withColumn("media_votos_por_secao", exact_ratio(F.col("total_votos_municipio"), F.col("_rows"), 1))
    )
    # There may be almost as many options as rows, so contests are spread over as many tasks.
    ranked = share_and_rank(
        gathered(grouped, MUNICIPAL_CONTEST, partitions),
        MUNICIPAL_CONTEST,
        "total_votos_municipio",
        "percentual_no_municipio",
        "ranking_no_municipio",
        asc_last("numero_candidato", "nome_candidato", "uf", "nome_municipio", "tipo_voto"),
    )
    with_winner = ranked.withColumn("vencedor_municipio", winner_flag("ranking_no_municipio", "tipo_voto"))
    return with_winner.select(*MUNICIPALITY_COLUMNS)


def top_national_candidates(national: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked candidate options of the second round, with their national ranks."""
    return (
        national.where((F.col("turno") == 2) & (F.col("tipo_voto") == NOMINAL))
        .orderBy(F.asc("ranking_nacional"))
        .limit(k)
        .select("ranking_nacional", "nome_candidato", "total_votos", "percentual_nacional")
    )


def president_by_state(state: DataFrame) -> DataFrame:
    """Second-round presidential rows of every state, blank and spoiled included, by state and rank."""
    return (
        state.where((F.col("nome_cargo") == PRESIDENT) & (F.col("turno") == 2))
        .select("uf", "ranking_no_estado", "nome_candidato", "total_votos_estado", "percentual_no_estado")
        .orderBy(F.asc_nulls_last("uf"), F.asc("ranking_no_estado"))
    )


def municipalities_won(municipal: DataFrame, pattern: str = "%MA%") -> DataFrame:
    """Municipal wins of candidates whose name matches an SQL LIKE pattern (case-sensitive)."""
    # An escape character absent from the pattern, so every character is literal.
    escape = next(ch for ch in ("\\", "\u0001", "\u0002", "\uffff") if ch not in pattern)
    matches = F.like(F.col("nome_candidato"), F.lit(pattern), F.lit(escape))
    return municipal.where(F.col("vencedor_municipio") & matches).select(
        "turno", "codigo_municipio", "nome_cargo", "uf", "nome_municipio", "nome_candidato", "total_votos_municipio"
    )


# Jobs over an input folder holding raw_votes.parquet.


def staged_votes_at(spark, base: str) -> DataFrame:
    return staged_votes(read_raw_votes(spark, base))


def vote_fact_at(spark, base: str) -> DataFrame:
    return vote_fact(staged_votes_at(spark, base))


def result_input_at(spark, base: str) -> DataFrame:
    """Fact rows as the result tables read them (share and rank left out)."""
    return fact_base(staged_votes_at(spark, base))


def national_results_at(spark, base: str) -> DataFrame:
    return national_results(result_input_at(spark, base))


def state_results_at(spark, base: str) -> DataFrame:
    return state_results(result_input_at(spark, base))


def municipality_results_at(spark, base: str) -> DataFrame:
    return municipality_results(result_input_at(spark, base))


def top_national_candidates_at(spark, base: str) -> DataFrame:
    return top_national_candidates(national_results_at(spark, base))


def president_by_state_at(spark, base: str) -> DataFrame:
    return president_by_state(state_results_at(spark, base))


def municipalities_won_at(spark, base: str) -> DataFrame:
    return municipalities_won(municipality_results_at(spark, base))


def capital_fact_at(spark, base: str) -> DataFrame:
    """The vote fact of ``capital_votes``, a load in which one contest holds most rows."""
    return vote_fact(staged_votes(read_table(spark, base, "capital_votes")))


def deputy_results_at(spark, base: str) -> DataFrame:
    """Municipal results with the proportional offices staged too, each office its own contest."""
    staged = staged_votes(read_raw_votes(spark, base), DEPUTY_OFFICES, DEPUTY_OFFICE_LABELS)
    return municipality_results(fact_base(staged))
