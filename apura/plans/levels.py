"""Results of every geographic level in one table, and exact reach that grows with each load.

``results_by_level`` sums rows per polling section once and rolls these sums up, so
votes are read a single time for all levels.

``reach`` counts the zones and sections in which an option got votes. A plain distinct
count has to read every vote again after each load. Here the numbers seen are kept as
bitmaps for each option, and the bitmaps of a new load are merged into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apura.functions.labels import GOVERNOR, PRESIDENT
from apura.operators.gathering import gathered
from apura.operators.tally import asc_last, share_and_rank
from apura.plans.election import OPTION, staged_votes, staged_votes_at
from apura.sources.tables import MARTS_DB, cut_lineage, read_raw_votes, replace_table

PLACES = ["uf", "codigo_municipio", "zona", "secao"]
LEVELS = ["country", "state", "municipality", "zone", "section"]
REACH_TABLE = f"{MARTS_DB}.municipal_reach"
REACH_KEYS = ["turno", "uf", "codigo_municipio", "nome_cargo", *OPTION]


def results_by_level(staged: DataFrame) -> DataFrame:
    """Votes, counted sections, share and rank of every option, from the country down to the polling section.

    The country has presidential results only, states those of president and governor,
    lower levels all. Columns of places below a row's level are NULL.
    """
    keys = ["turno", "nome_cargo", *OPTION]
    gathered_votes = gathered(staged, ["turno", "nome_cargo", "codigo_municipio", "zona"])
    sections = gathered_votes.groupBy(*keys, *PLACES).agg(F.sum("quantidade_votos").cast("long").alias("votes"))
    ranked_sections = share_and_rank(sections, ["turno", *PLACES, "nome_cargo"], "votes", "share", "rank", asc_last(*OPTION))
    counted = F.col("secao").isNotNull()
    # A condition on the rank, unlike one on the section, stays behind the shuffle, so that all levels share it.
    lowest = ranked_sections.withColumn("rank", F.when(counted, F.col("rank"))).where("rank is not null")
    lowest = lowest.withColumns({"level": F.lit("section"), "sections": F.lit(1).cast("long")})
    # The country counts a section once, even if it is listed under several states.
    listed = Window.partitionBy(*keys, "codigo_municipio", "zona", "secao").orderBy("uf")
    zones = sections.withColumn("_first", F.row_number().over(listed) == 1).groupBy(*keys, *PLACES[:-1]).agg(
        F.sum("votes").alias("votes"), F.count("secao").alias("sections"), F.count_if(counted & F.col("_first")).alias("_once")
    )
    sets = [[*map(F.col, keys + PLACES[:depth])] for depth in range(len(PLACES))]
    summed = zones.groupingSets(sets, *map(F.col, keys + PLACES[:-1])).agg(
        # One bit for each place that is summed over.
        F.grouping_id().alias("_over"),
        F.sum("votes").alias("votes"),
        F.sum("sections").alias("sections"),
        F.sum("_once").alias("_once"),
    )
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(len(PLACES)) - F.bit_count("_over"))
    office = F.col("nome_cargo")
    shown = (F.col("level") == "country") & (office == PRESIDENT) | (F.col("level") == "state") & office.isin(PRESIDENT, GOVERNOR)
    shown = shown | F.col("level").isin("municipality", "zone")
    summed = summed.withColumns({"level": level, "secao": F.lit(None).cast("int"), "sections": F.when(level == "country", F.col("_once")).otherwise(F.col("sections"))})
    ranked = share_and_rank(summed.where(shown), ["turno", "level", *PLACES, "nome_cargo"], "votes", "share", "rank", asc_last(*OPTION))
    columns = ["turno", "level", *PLACES, "nome_cargo", *OPTION, "votes", "sections", "share", "rank"]
    return ranked.select(*columns).unionByName(lowest.select(*columns))


def seen_numbers(staged: DataFrame) -> DataFrame:
    """The zones and sections of each municipal option as bitmaps: one row for each range of numbers."""
    each = gathered(staged, REACH_KEYS).select(*REACH_KEYS, F.explode(F.create_map(F.lit("zone"), "zona", F.lit("section"), "secao")).alias("kind", "number")).where("number is not null")
    return each.groupBy(*REACH_KEYS, "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("seen"))


def merged(*sets: DataFrame) -> DataFrame:
    """Several tables of bitmaps as one."""
    whole = sets[0]
    for more in sets[1:]:
        whole = whole.unionByName(more)
    return whole.groupBy(*REACH_KEYS, "kind", "bucket").agg(F.bitmap_or_agg("seen").alias("seen"))


def reach(seen: DataFrame) -> DataFrame:
    """Exact numbers of zones and sections with votes for each municipal option, from its bitmaps."""
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("seen"))), F.lit(0)).cast("long")
    return seen.groupBy(*REACH_KEYS).agg(count("zone").alias("zones"), count("section").alias("sections"))


def refreshed_reach(raw: DataFrame, table: str = REACH_TABLE) -> DataFrame:
    """Store the bitmaps of all loads but the newest, merge in those of the newest, and count.

    Options whose votes name neither a zone nor a section are not listed.
    """
    newest = raw.agg(F.max("created_at").alias("t")).first()["t"]
    new = F.coalesce(F.col("created_at") == F.lit(newest).cast("timestamp_ntz"), F.lit(False))
    stored = replace_table(seen_numbers(staged_votes(raw.where(~new))), table)
    # The merge reads the stored bitmaps and the new votes only.
    return reach(replace_table(cut_lineage(merged(stored, seen_numbers(staged_votes(raw.where(new)))), "reach"), table))


# Jobs over an input folder holding raw_votes.parquet.


def results_drilldown_at(spark: SparkSession, base: str) -> DataFrame:
    return results_by_level(staged_votes_at(spark, base))


def refreshed_reach_at(spark: SparkSession, base: str) -> DataFrame:
    return refreshed_reach(read_raw_votes(spark, base))
