"""Analyses over the result tables: contest summaries, close and tied
contests, swings between rounds, zone and section reports, and consistency
checks.

All of them start from aggregated results (one row per option of a
contest), so their windows and groupings see small groups; the row-level
work is the aggregation, which Spark combines on the map side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apura.functions.exact import percent_of
from apura.functions.labels import BLANK, GOVERNOR, NOMINAL, PRESIDENT, SENATOR, SPOILED
from apura.operators.gathering import distinct_values, gathered, partitions_for
from apura.operators.tally import asc_last, share_and_rank, winner_flag
from apura.plans.election import (
    MUNICIPAL_CONTEST,
    OPTION,
    municipality_results_at,
    national_results_at,
    result_input_at,
    state_results_at,
)


def _rank_value(value: str, rank_col: str, rank: int):
    return F.max(F.when(F.col(rank_col) == rank, F.col(value)))


def contest_summary(municipal: DataFrame) -> DataFrame:
    """One row per municipal contest: total, options, leader, runner-up, margin, winner and tie flags."""
    r = "ranking_no_municipio"
    grouped = municipal.groupBy(*MUNICIPAL_CONTEST).agg(
        F.sum("total_votos_municipio").cast("long").alias("total_votes"),
        F.count(F.lit(1)).alias("options"),
        F.min_by("numero_candidato", r).alias("leader_number"),
        F.min_by("nome_candidato", r).alias("leader_name"),
        F.min_by("tipo_voto", r).alias("leader_type"),
        F.min_by("total_votos_municipio", r).alias("leader_votes"),
        F.coalesce(_rank_value("total_votos_municipio", r, 2), F.lit(0)).cast("long").alias("runner_up_votes"),
        F.bool_or("vencedor_municipio").alias("has_winner"),
    )
    return grouped.select(
        *MUNICIPAL_CONTEST,
        "total_votes",
        "options",
        "leader_number",
        "leader_name",
        "leader_type",
        F.col("leader_votes").cast("long").alias("leader_votes"),
        "runner_up_votes",
        (F.col("leader_votes") - F.col("runner_up_votes")).cast("long").alias("margin_votes"),
        F.coalesce(F.col("has_winner"), F.lit(False)).alias("has_winner"),
        ((F.col("options") > 1) & (F.col("runner_up_votes") == F.col("leader_votes"))).alias("tied_first"),
    )


def close_contests(municipal: DataFrame, threshold: Decimal | str | float = Decimal("1.00")) -> DataFrame:
    """Contests whose first two options are at most ``threshold`` share points apart."""
    r = "ranking_no_municipio"
    limit = F.lit(Decimal(str(threshold))).cast("decimal(38,2)")
    grouped = municipal.groupBy(*MUNICIPAL_CONTEST).agg(
        F.count(F.lit(1)).alias("_options"),
        _rank_value("nome_candidato", r, 1).alias("first_name"),
        _rank_value("nome_candidato", r, 2).alias("second_name"),
        _rank_value("percentual_no_municipio", r, 1).alias("first_share"),
        _rank_value("percentual_no_municipio", r, 2).alias("second_share"),
        F.sum("total_votos_municipio").cast("long").alias("total_votes"),
    )
    gap = (F.col("first_share") - F.col("second_share")).cast("decimal(38,2)")
    return (
        grouped.where(F.col("_options") >= 2)
        .withColumn("gap", gap)
        .where(F.col("gap") <= limit)
        .select(*MUNICIPAL_CONTEST, "first_name", "second_name", "first_share", "second_share", "gap", "total_votes")
    )


def tied_contests(municipal: DataFrame) -> DataFrame:
    """Contests where two or more options share the highest total."""
    top = F.max("total_votos_municipio").over(Window.partitionBy(*MUNICIPAL_CONTEST))
    at_top = municipal.withColumn("_top", top).where(F.col("total_votos_municipio") == F.col("_top"))
    grouped = at_top.groupBy(*MUNICIPAL_CONTEST).agg(
        F.max("_top").cast("long").alias("top_votes"),
        F.count(F.lit(1)).alias("tied_options"),
        F.array_sort(F.collect_list("numero_candidato")).alias("_numbers"),
        F.count_if(F.col("numero_candidato").isNull()).alias("_null_numbers"),
        F.max(
            F.when((F.col("ranking_no_municipio") == 1) & F.col("vencedor_municipio"), F.col("numero_candidato"))
        ).alias("winner_number"),
    )
    nulls = F.array_repeat(F.lit(None).cast("int"), F.col("_null_numbers").cast("int"))
    return grouped.where(F.col("tied_options") >= 2).select(
        *MUNICIPAL_CONTEST,
        "top_votes",
        "tied_options",
        F.concat(F.col("_numbers"), nulls).alias("tied_numbers"),
        "winner_number",
    )


def no_winner_contests(municipal: DataFrame) -> DataFrame:
    """Contests led by blank or spoiled votes, with the best candidate behind them."""
    r = "ranking_no_municipio"
    nominal_rank = F.when(F.col("tipo_voto") == NOMINAL, F.col(r))
    grouped = municipal.groupBy(*MUNICIPAL_CONTEST).agg(
        _rank_value("tipo_voto", r, 1).alias("leading_type"),
        _rank_value("total_votos_municipio", r, 1).cast("long").alias("leading_votes"),
        _rank_value("percentual_no_municipio", r, 1).alias("leading_share"),
        F.min_by("nome_candidato", nominal_rank).alias("best_candidate_name"),
        F.min_by("total_votos_municipio", nominal_rank).cast("long").alias("best_candidate_votes"),
    )
    return grouped.where(F.col("leading_type").isin(BLANK, SPOILED)).select(
        *MUNICIPAL_CONTEST, "leading_type", "leading_votes", "leading_share", "best_candidate_name",
        "best_candidate_votes",
    )


def state_winners(state: DataFrame) -> DataFrame:
    """Leading option per round, state and office, with its margin over the runner-up."""
    r = "ranking_no_estado"
    keys = ["turno", "uf", "nome_cargo"]
    grouped = state.groupBy(*keys).agg(
        _rank_value("numero_candidato", r, 1).alias("numero_candidato"),
        _rank_value("nome_candidato", r, 1).alias("nome_candidato"),
        _rank_value("tipo_voto", r, 1).alias("tipo_voto"),
        _rank_value("total_votos_estado", r, 1).cast("long").alias("total_votos_estado"),
        _rank_value("percentual_no_estado", r, 1).alias("percentual_no_estado"),
        F.coalesce(_rank_value("total_votos_estado", r, 2), F.lit(0)).cast("long").alias("runner_up_votes"),
    )
    return grouped.select(
        *keys,
        "numero_candidato",
        "nome_candidato",
        "tipo_voto",
        "total_votos_estado",
        "percentual_no_estado",
        "runner_up_votes",
        (F.col("total_votos_estado") - F.col("runner_up_votes")).cast("long").alias("margin_votes"),
        F.coalesce(F.col("tipo_voto") == NOMINAL, F.lit(False)).alias("is_candidate"),
    )


def wins_by_candidate(municipal: DataFrame) -> DataFrame:
    """Municipal contests won per round, state, office and candidate."""
    return (
        municipal.where(F.col("vencedor_municipio"))
        .groupBy("turno", "uf", "nome_cargo", "numero_candidato", "nome_candidato")
        .agg(
            F.count(F.lit(1)).alias("municipalities_won"),
            F.sum("total_votos_municipio").cast("long").alias("votes_in_won"),
        )
    )


def round_swing(fact: DataFrame) -> DataFrame:
    """Per municipality and presidential candidate number, the share change from round 1 to round 2."""
    pres = fact.where((F.col("nome_cargo") == PRESIDENT) & F.col("codigo_municipio").isNotNull())
    totals = pres.groupBy("codigo_municipio").agg(
        F.sum(F.when(F.col("turno") == 1, F.col("quantidade_votos"))).cast("long").alias("_all_r1"),
        F.sum(F.when(F.col("turno") == 2, F.col("quantidade_votos"))).cast("long").alias("_all_r2"),
    )
    per_number = (
        pres.where(F.col("tipo_voto") == NOMINAL)
        .groupBy("codigo_municipio", "numero_candidato")
        .agg(
            F.sum(F.when(F.col("turno") == 1, F.col("quantidade_votos"))).cast("long").alias("votes_round1"),
            F.sum(F.when(F.col("turno") == 2, F.col("quantidade_votos"))).cast("long").alias("votes_round2"),
            F.count_if(F.col("turno") == 1).alias("_rows1"),
            F.count_if(F.col("turno") == 2).alias("_rows2"),
        )
        .where((F.col("_rows1") > 0) & (F.col("_rows2") > 0))
    )
    joined = per_number.join(totals, "codigo_municipio")
    s1 = percent_of(F.col("votes_round1"), F.col("_all_r1"))
    s2 = percent_of(F.col("votes_round2"), F.col("_all_r2"))
    return joined.select(
        "codigo_municipio",
        "numero_candidato",
        "votes_round1",
        "votes_round2",
        s1.alias("share_round1"),
        s2.alias("share_round2"),
        (s2 - s1).cast("decimal(38,2)").alias("swing"),
    )


def zone_results(fact: DataFrame) -> DataFrame:
    """Results per electoral zone contest: votes, sections, share, rank and winner of each option."""
    contest = ["turno", "codigo_municipio", "zona", "nome_cargo"]
    partitions = partitions_for(fact)
    grouped = gathered(fact, [*contest, *OPTION], partitions).groupBy(*contest, *OPTION).agg(
        F.sum("quantidade_votos").cast("long").alias("total_votes"),
        distinct_values("secao").alias("sections"),
    )
    ranked = share_and_rank(gathered(grouped, contest, partitions), contest, "total_votes", "share", "rank", asc_last(*OPTION))
    return ranked.select(
        *contest, *OPTION, "total_votes", "sections", "share", "rank", winner_flag("rank", "tipo_voto").alias("is_winner")
    )


def section_totals(fact: DataFrame) -> DataFrame:
    """Ballot-box report per polling section and office."""
    keys = ["turno", "codigo_municipio", "zona", "secao", "nome_cargo"]
    v = F.col("quantidade_votos")
    t = F.col("tipo_voto")
    return (
        fact.where(F.col("secao").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(v).cast("long").alias("votes_cast"),
            F.coalesce(F.sum(F.when(t == NOMINAL, v)), F.lit(0)).cast("long").alias("nominal_votes"),
            F.coalesce(F.sum(F.when(t == BLANK, v)), F.lit(0)).cast("long").alias("blank_votes"),
            F.coalesce(F.sum(F.when(t == SPOILED, v)), F.lit(0)).cast("long").alias("spoiled_votes"),
            F.count_distinct(F.when(t == NOMINAL, F.struct("numero_candidato", "nome_candidato"))).alias("options"),
        )
    )


def vote_type_breakdown(fact: DataFrame) -> DataFrame:
    """Share of candidate, blank and spoiled votes per round, state and office."""
    keys = ["turno", "uf", "nome_cargo"]
    grouped = fact.groupBy(*keys, "tipo_voto").agg(F.sum("quantidade_votos").cast("long").alias("votes"))
    whole = Window.partitionBy(*keys)
    return grouped.select(
        *keys, "tipo_voto", "votes", percent_of(F.col("votes"), F.sum("votes").over(whole)).alias("share")
    )


def office_vote_totals(fact: DataFrame) -> DataFrame:
    """Votes per office in each municipality and round, and the largest gap between offices."""
    v = F.col("quantidade_votos")
    cargo = F.col("nome_cargo")
    grouped = fact.groupBy("turno", "codigo_municipio").agg(
        F.sum(F.when(cargo == PRESIDENT, v)).cast("long").alias("_p"),
        F.sum(F.when(cargo == GOVERNOR, v)).cast("long").alias("_g"),
        F.sum(F.when(cargo == SENATOR, v)).cast("long").alias("_s"),
    )
    present = [F.col("_p"), F.col("_g"), F.col("_s")]
    gap = F.coalesce(F.greatest(*present) - F.least(*present), F.lit(0)).cast("long")
    return grouped.select(
        "turno",
        "codigo_municipio",
        F.coalesce(F.col("_p"), F.lit(0)).alias("votes_presidente"),
        F.coalesce(F.col("_g"), F.lit(0)).alias("votes_governador"),
        F.coalesce(F.col("_s"), F.lit(0)).alias("votes_senador"),
        gap.alias("max_gap"),
    )


def level_consistency(national: DataFrame, state: DataFrame, municipal: DataFrame) -> DataFrame:
    """Presidential totals per round and option at the three levels, and whether they agree."""
    keys = ["turno", *OPTION]
    zero = F.lit(0).cast("long")
    levels = (
        national.select(*keys, F.col("total_votos").alias("national_votes"), zero.alias("state_votes"),
                        zero.alias("municipal_votes"))
        .unionByName(
            state.where(F.col("nome_cargo") == PRESIDENT).select(
                *keys, zero.alias("national_votes"), F.col("total_votos_estado").alias("state_votes"),
                zero.alias("municipal_votes"))
        )
        .unionByName(
            municipal.where(F.col("nome_cargo") == PRESIDENT).select(
                *keys, zero.alias("national_votes"), zero.alias("state_votes"),
                F.col("total_votos_municipio").alias("municipal_votes"))
        )
    )
    summed = levels.groupBy(*keys).agg(
        F.sum("national_votes").cast("long").alias("national_votes"),
        F.sum("state_votes").cast("long").alias("state_votes"),
        F.sum("municipal_votes").cast("long").alias("municipal_votes"),
    )
    return summed.withColumn(
        "consistent",
        (F.col("national_votes") == F.col("state_votes")) & (F.col("state_votes") == F.col("municipal_votes")),
    )


def contest_invariants(municipal: DataFrame) -> DataFrame:
    """Per municipal contest, whether ranks run 1..n, shares sum to 100 and there is at most one winner."""
    r = F.col("ranking_no_municipio")
    grouped = municipal.groupBy(*MUNICIPAL_CONTEST).agg(
        F.count(F.lit(1)).alias("options"),
        F.min(r).alias("min_rank"),
        F.max(r).alias("max_rank"),
        F.count_distinct(r).alias("distinct_ranks"),
        F.sum("percentual_no_municipio").cast("decimal(38,2)").alias("share_sum"),
        F.count_if(F.col("vencedor_municipio")).alias("winners"),
    )
    tolerance = F.lit(Decimal("0.005")) * F.col("options")
    valid = (
        (F.col("min_rank") == 1)
        & (F.col("max_rank") == F.col("options"))
        & (F.col("distinct_ranks") == F.col("options"))
        & (F.abs(F.col("share_sum") - F.lit(Decimal("100"))) <= tolerance)
        & (F.col("winners") <= 1)
    )
    return grouped.withColumn("valid", F.coalesce(valid, F.lit(False)))


# Jobs over an input folder holding raw_votes.parquet.


def contest_summary_at(spark, base: str) -> DataFrame:
    return contest_summary(municipality_results_at(spark, base))


def close_contests_at(spark, base: str) -> DataFrame:
    return close_contests(municipality_results_at(spark, base))


def tied_contests_at(spark, base: str) -> DataFrame:
    return tied_contests(municipality_results_at(spark, base))


def no_winner_contests_at(spark, base: str) -> DataFrame:
    return no_winner_contests(municipality_results_at(spark, base))


def state_winners_at(spark, base: str) -> DataFrame:
    return state_winners(state_results_at(spark, base))


def wins_by_candidate_at(spark, base: str) -> DataFrame:
    return wins_by_candidate(municipality_results_at(spark, base))


def round_swing_at(spark, base: str) -> DataFrame:
    return round_swing(result_input_at(spark, base))


def zone_results_at(spark, base: str) -> DataFrame:
    return zone_results(result_input_at(spark, base))


def section_totals_at(spark, base: str) -> DataFrame:
    return section_totals(result_input_at(spark, base))


def vote_type_breakdown_at(spark, base: str) -> DataFrame:
    return vote_type_breakdown(result_input_at(spark, base))


def office_vote_totals_at(spark, base: str) -> DataFrame:
    return office_vote_totals(result_input_at(spark, base))


def level_consistency_at(spark, base: str) -> DataFrame:
    return level_consistency(
        national_results_at(spark, base), state_results_at(spark, base), municipality_results_at(spark, base)
    )


def contest_invariants_at(spark, base: str) -> DataFrame:
    return contest_invariants(municipality_results_at(spark, base))
