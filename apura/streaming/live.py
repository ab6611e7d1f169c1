"""Structured Streaming jobs: results kept current while rows arrive.

Each job is a streaming aggregation whose state holds one row per group
(options x municipalities, or hours x tasks), never one per input row. The
state lives in the query's checkpoint, so a stop and restart neither drops
nor double-counts a row. In complete mode every micro-batch hands the whole
aggregate to ``foreachBatch``, which derives shares and ranks in batch mode
and replaces the published table, so a replayed batch is harmless.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.functions.labels import PRESIDENT, normalized_status
from apura.operators.tally import asc_last, share_and_rank, winner_flag
from apura.plans.election import MUNICIPAL_CONTEST, NATIONAL_COLUMNS, OPTION, fact_base, staged_votes
from apura.sources.ingest import load_rows
from apura.sources.tables import RAW_COLUMNS, RAW_SCHEMA, RUN_LOG_SCHEMA, read_stored, replace_table


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear: files ``<folder>/<name>*``, or files of any name in such folders."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*")


def _run(agg: DataFrame, publish, checkpoint: str, mode: str = "complete") -> None:
    query = (
        agg.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def national_totals_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming state: presidential votes per round, option, municipality and state."""
    fact = fact_base(staged_votes(raw_stream)).where(F.col("nome_cargo") == PRESIDENT)
    return fact.groupBy("turno", *OPTION, "codigo_municipio", "uf").agg(
        F.sum("quantidade_votos").cast("long").alias("votes")
    )


def national_from_state(state: DataFrame) -> DataFrame:
    """National results from the per-municipality state rows."""
    grouped = state.groupBy("turno", *OPTION).agg(
        F.sum("votes").cast("long").alias("total_votos"),
        F.count_distinct("codigo_municipio").alias("municipios_com_votos"),
        F.count_distinct("uf").alias("estados_com_votos"),
    ).withColumn("updated_at", F.current_timestamp())
    ranked = share_and_rank(
        grouped, ["turno"], "total_votos", "percentual_nacional", "ranking_nacional", asc_last(*OPTION)
    )
    return ranked.select(*NATIONAL_COLUMNS)


def live_national_totals(raw_stream: DataFrame, result_table: str, checkpoint: str) -> DataFrame:
    """Keep national presidential results current in ``result_table`` as raw rows stream in."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(national_from_state(batch), result_table)

    _run(national_totals_state(raw_stream), publish, checkpoint)
    return read_stored(raw_stream.sparkSession, result_table)


def municipal_totals_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming state: votes per municipal result row (round, state, municipality, office, option)."""
    fact = fact_base(staged_votes(raw_stream))
    return fact.groupBy("turno", "uf", "codigo_municipio", "nome_municipio", "nome_cargo", *OPTION).agg(
        F.sum("quantidade_votos").cast("long").alias("total_votos_municipio")
    )


LEADER_COLUMNS = [
    "turno", "codigo_municipio", "nome_cargo", "uf", "nome_municipio", "numero_candidato", "nome_candidato",
    "tipo_voto", "total_votos_municipio", "percentual_no_municipio", "vencedor_municipio",
]


def leaders_from_state(state: DataFrame) -> DataFrame:
    """The first-ranked row of every municipal contest, from the state rows."""
    ranked = share_and_rank(
        state,
        MUNICIPAL_CONTEST,
        "total_votos_municipio",
        "percentual_no_municipio",
        "_rank",
        asc_last("numero_candidato", "nome_candidato", "uf", "nome_municipio", "tipo_voto"),
    )
    return ranked.where(F.col("_rank") == 1).withColumn(
        "vencedor_municipio", winner_flag("_rank", "tipo_voto")
    ).select(*LEADER_COLUMNS)


def live_municipality_leaders(raw_stream: DataFrame, result_table: str, checkpoint: str) -> DataFrame:
    """Keep the leader of every municipal contest current in ``result_table``."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(leaders_from_state(batch), result_table)

    _run(municipal_totals_state(raw_stream), publish, checkpoint)
    return read_stored(raw_stream.sparkSession, result_table)


def hourly_failures_state(log_stream: DataFrame) -> DataFrame:
    """Streaming state: failed events per hour of start and task; no watermark, so late events count."""
    failed = log_stream.where(
        F.col("start_time").isNotNull() & (normalized_status(F.col("status")) == "failed")
    )
    return failed.groupBy(F.window(F.col("start_time"), "1 hour").alias("w"), "task_id").agg(
        F.count(F.lit(1)).alias("failures")
    )


def live_hourly_task_failures(log_stream: DataFrame, result_table: str, checkpoint: str) -> DataFrame:
    """Keep failed-event counts per task and hour current in ``result_table``."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        out = batch.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "task_id",
            "failures",
        )
        replace_table(out, result_table)

    _run(hourly_failures_state(log_stream), publish, checkpoint)
    return read_stored(log_stream.sparkSession, result_table)


def stream_raw_load(listing_stream: DataFrame, table_dir: str, checkpoint: str, quarantine_dir: str) -> DataFrame:
    """Load landed files as they arrive, appending each batch's rows to the raw table at ``table_dir``.

    Records with over-long text go to ``quarantine_dir`` and don't stop the stream.

    Every micro-batch writes its own folder ``batch=<id>`` in overwrite mode,
    so a batch replayed after a failure replaces its own rows instead of
    adding them again; the checkpoint makes a restart resume after the last
    committed batch, so no file is loaded twice.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows, held = load_rows(batch, load_time)
        held.write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/batch={batch_id}")
        rows.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")

    _run(listing_stream, publish, checkpoint, mode="append")
    spark = listing_stream.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.parquet(table_dir).select(*RAW_COLUMNS)


# Jobs over an input folder. What a stream has read and counted is kept under the warehouse, for each folder apart,
# so the next session goes on after the last batch.

LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def kept_stream(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    """The folder for the state of stream ``name`` over input folder ``base``, and the name of its result table."""
    key = f"{name}_{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/streams/{key}", f"marts.{key}"


def live_national_totals_at(spark: SparkSession, base: str) -> DataFrame:
    folder, table = kept_stream(spark, "live_national_totals", base)
    return live_national_totals(table_stream(spark, base, "raw_votes", RAW_SCHEMA), table, f"{folder}/checkpoint")


def live_municipality_leaders_at(spark: SparkSession, base: str) -> DataFrame:
    folder, table = kept_stream(spark, "live_municipality_leaders", base)
    return live_municipality_leaders(table_stream(spark, base, "raw_votes", RAW_SCHEMA), table, f"{folder}/checkpoint")


def hourly_task_failures_at(spark: SparkSession, base: str) -> DataFrame:
    folder, table = kept_stream(spark, "hourly_task_failures", base)
    return live_hourly_task_failures(table_stream(spark, base, "execution_log", RUN_LOG_SCHEMA), table, f"{folder}/checkpoint")


def raw_load_stream_at(spark: SparkSession, base: str) -> DataFrame:
    folder, _ = kept_stream(spark, "raw_load_stream", base)
    return stream_raw_load(table_stream(spark, base, "landed_files", LISTING_SCHEMA), f"{folder}/table", f"{folder}/checkpoint", f"{folder}/quarantine")
