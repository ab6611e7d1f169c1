"""Descriptions of the stored tables and their columns, kept as catalog comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apura.plans.build import build_models
from apura.plans.election import FACT_COLUMNS, MUNICIPALITY_COLUMNS, NATIONAL_COLUMNS, STAGED_COLUMNS, STATE_COLUMNS
from apura.sources.tables import RUN_LOG_SCHEMA, RUN_LOG_TABLE, read_raw_votes, replace_table, stored_table

# Column descriptions shared by several tables.
COLUMN_TEXT = {
    "turno": "Election round, 1 or 2",
    "codigo_eleicao": "Election code",
    "uf": "State code, upper case",
    "codigo_municipio": "Municipality code",
    "nome_municipio": "Municipality name, outer spaces removed",
    "zona": "Electoral zone",
    "secao": "Polling section within the municipality",
    "codigo_cargo": "Office code",
    "cargo": "Office text as loaded, outer spaces removed",
    "nome_cargo": "Office label: Presidente, Governador, Senador or Outro",
    "numero_candidato": "Ballot option number; 95 blank, 96 spoiled",
    "nome_candidato": "Ballot option name, outer spaces removed",
    "tipo_voto": "Vote type: Nominal, Branco or Nulo",
    "quantidade_votos": "Votes of the row",
    "created_at": "Load time of the raw row",
    "updated_at": "Build time of the table",
    "percentual_votos_municipio": "Row votes as a percentage of its municipal contest, 2 places",
    "ranking_municipio": "Position of the row in its municipal contest by votes",
    "ranking_nacional": "Position in the round nationally by votes",
    "total_votos": "Votes of the option in the round",
    "percentual_nacional": "Share of the round's votes, 2 places",
    "municipios_com_votos": "Distinct municipalities with votes for the option",
    "estados_com_votos": "Distinct states with votes for the option",
    "ranking_no_estado": "Position in the state contest by votes",
    "total_votos_estado": "Votes of the option in the state contest",
    "percentual_no_estado": "Share of the state contest's votes, 2 places",
    "media_votos_por_municipio": "Votes per fact row, 0 places",
    "ranking_no_municipio": "Position in the municipal contest by votes",
    "total_votos_municipio": "Votes of the option in the municipal contest",
    "percentual_no_municipio": "Share of the municipal contest's votes, 2 places",
    "vencedor_municipio": "True for the first-ranked candidate vote of the contest",
    "total_zonas": "Distinct zones with votes",
    "total_secoes": "Distinct section numbers with votes",
    "media_votos_por_secao": "Votes per fact row, 1 place",
    "min_votos_secao": "Smallest votes of one fact row",
    "max_votos_secao": "Largest votes of one fact row",
    "id": "Event id",
    "dag_id": "Workflow name",
    "task_id": "Task name",
    "execution_date": "Logical run date",
    "status": "Event status",
    "records_processed": "Rows handled by the task",
    "start_time": "Task start",
    "end_time": "Task end",
    "error_message": "Error text of a failed task",
}

TABLES = {
    "staging.stg_eleicoes": ("Staged votes of the majority offices, one row per kept raw row", STAGED_COLUMNS),
    "marts.fct_eleicao": ("Vote fact: staged rows with share and rank in their municipal contest", FACT_COLUMNS),
    "marts.mart_resultado_geral_br": ("National presidential results per round and option", NATIONAL_COLUMNS),
    "marts.mart_resultado_por_estado": ("President and governor results per round, state and option", STATE_COLUMNS),
    "marts.mart_resultado_por_municipio": ("Municipal results per round, office and option, with winners",
                                           MUNICIPALITY_COLUMNS),
    RUN_LOG_TABLE: ("Run log: one row per task execution event", RUN_LOG_SCHEMA.fieldNames()),
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_tables(spark: SparkSession) -> DataFrame:
    """Store table and column comments in the catalog; return one row per table and column."""
    rows = []
    for table, (text, columns) in TABLES.items():
        spark.sql(f"COMMENT ON TABLE {table} IS {_quote(text)}")
        rows.append((table.split(".")[-1], 0, None, text))
        for i, c in enumerate(columns, start=1):
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN {c} COMMENT {_quote(COLUMN_TEXT[c])}")
            rows.append((table.split(".")[-1], i, c, COLUMN_TEXT[c]))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, description string")


def table_descriptions_at(spark: SparkSession, base: str) -> DataFrame:
    """Build the model tables from the raw votes, make sure the run log exists, and describe them all."""
    build_models(read_raw_votes(spark, base))
    if stored_table(spark, RUN_LOG_TABLE) is None:
        replace_table(spark.createDataFrame([], RUN_LOG_SCHEMA), RUN_LOG_TABLE)
    return describe_tables(spark)
