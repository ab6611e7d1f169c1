"""Audits of the raw vote table: what a load delivered, what staging drops,
repeated rows and loads, and names that split results.

Repeated rows are found by grouping on every column. Most rows are a group of
their own, so they are dealt out by their content first and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.functions.labels import DEFAULT_OFFICES, trim_spaces
from apura.operators.gathering import gathered
from apura.plans.election import staged_votes_at
from apura.sources.tables import RAW_COLUMNS, read_raw_votes

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(c: str, dtype: str) -> F.Column:
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(c), TIMESTAMP_TEXT)
    return F.col(c).cast("string")


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and range of every raw column.

    Each column is profiled by its own aggregate, so each reads one Parquet
    column and counts its distinct values without multiplying the rows.
    """
    parts = []
    for field in raw.schema.fields:
        c = field.name
        dtype = field.dataType.simpleString()
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(c).isNull()).alias("nulls"),
                F.count_distinct(F.col(c)).alias("distinct_values"),
                F.min(c).alias("_min"),
                F.max(c).alias("_max"),
            ).select(
                F.lit(c).alias("column_name"),
                "rows",
                "nulls",
                "distinct_values",
                _as_text("_min", dtype).alias("min_value"),
                _as_text("_max", dtype).alias("max_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_rejects(raw: DataFrame, offices: Sequence[int] = DEFAULT_OFFICES) -> DataFrame:
    """Raw rows that staging drops, with the first rule each fails."""
    q = F.col("qt_votos")
    reason = (
        F.when(q.isNull(), F.lit("votes_null"))
        .when(q <= 0, F.lit("votes_not_positive"))
        .when(F.col("sg_uf").isNull(), F.lit("state_null"))
        .when(F.col("nm_municipio").isNull(), F.lit("municipality_null"))
        .when(F.col("cd_cargo").isNull(), F.lit("office_null"))
        .when(~F.col("cd_cargo").isin(list(offices)), F.lit("office_not_selected"))
    )
    return raw.select(reason.alias("reason"), *RAW_COLUMNS).where(F.col("reason").isNotNull())


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their number of copies."""
    return (
        gathered(raw, RAW_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_loads(raw: DataFrame) -> DataFrame:
    """Row contents loaded at two or more different load times."""
    content = [c for c in RAW_COLUMNS if c != "created_at"]
    return (
        gathered(raw, content)
        .groupBy(*content, "created_at")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(*content)
        .agg(
            F.count("created_at").alias("loads"),
            F.sum("rows").alias("copies"),
            F.min("created_at").alias("first_load"),
            F.max("created_at").alias("last_load"),
        )
        .where(F.col("loads") >= 2)
    )


def candidate_name_conflicts(staged: DataFrame) -> DataFrame:
    """Ballot numbers with two or more names within a round, state and office."""
    keys = ["turno", "uf", "codigo_cargo", "numero_candidato"]
    per_name = (
        staged.where(F.col("numero_candidato").isNotNull())
        .groupBy(*keys, "nome_candidato")
        .agg(F.sum("quantidade_votos").cast("long").alias("_votes"))
    )
    grouped = per_name.groupBy(*keys).agg(
        F.count("nome_candidato").alias("name_count"),
        F.array_sort(F.collect_list("nome_candidato")).alias("names"),
        F.sum("_votes").cast("long").alias("votes"),
    )
    return grouped.where(F.col("name_count") >= 2).select(*keys, "name_count", "names", "votes")


def municipality_name_conflicts(staged: DataFrame) -> DataFrame:
    """Municipality codes seen with two or more names or states."""
    per_pair = (
        staged.where(F.col("codigo_municipio").isNotNull())
        .groupBy("codigo_municipio", "nome_municipio", "uf")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    grouped = per_pair.groupBy("codigo_municipio").agg(
        F.array_sort(F.collect_set("nome_municipio")).alias("names"),
        F.array_sort(F.collect_set("uf")).alias("states"),
        F.sum("_rows").cast("long").alias("rows"),
    )
    return grouped.where((F.size("names") >= 2) | (F.size("states") >= 2))


def load_timeline(raw: DataFrame) -> DataFrame:
    """Rows, votes and municipalities delivered per load time and state."""
    uf = F.upper(trim_spaces(F.col("sg_uf")))
    grouped = raw.groupBy("created_at", uf.alias("uf")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("qt_votos"), F.lit(0)).cast("long").alias("votes"),
        F.count_distinct("cd_municipio").alias("municipalities"),
    )
    spark = raw.sparkSession
    return spark.sql(
        "SELECT g.created_at, g.uf, g.rows, g.votes, g.municipalities, "
        "CAST(timestampdiff(MICROSECOND, (SELECT min(created_at) FROM {g}), g.created_at) AS DOUBLE) "
        "/ 3600000000.0 AS hours_after_first FROM {g} g",
        g=grouped,
    )


def municipality_freshness(raw: DataFrame) -> DataFrame:
    """Earliest and latest load time, loads and rows per municipality and round."""
    return raw.groupBy("nr_turno", "cd_municipio").agg(
        F.min("created_at").alias("first_load"),
        F.max("created_at").alias("last_load"),
        F.count_distinct("created_at").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
    )


# Jobs over an input folder holding raw_votes.parquet.


def raw_profile_at(spark, base: str) -> DataFrame:
    return raw_profile(read_raw_votes(spark, base))


def staging_rejects_at(spark, base: str) -> DataFrame:
    return staging_rejects(read_raw_votes(spark, base))


def exact_duplicate_rows_at(spark, base: str) -> DataFrame:
    return exact_duplicate_rows(read_raw_votes(spark, base))


def repeated_loads_at(spark, base: str) -> DataFrame:
    return repeated_loads(read_raw_votes(spark, base))


def candidate_name_conflicts_at(spark, base: str) -> DataFrame:
    return candidate_name_conflicts(staged_votes_at(spark, base))


def municipality_name_conflicts_at(spark, base: str) -> DataFrame:
    return municipality_name_conflicts(staged_votes_at(spark, base))


def load_timeline_at(spark, base: str) -> DataFrame:
    return load_timeline(read_raw_votes(spark, base))


def municipality_freshness_at(spark, base: str) -> DataFrame:
    return municipality_freshness(read_raw_votes(spark, base))

