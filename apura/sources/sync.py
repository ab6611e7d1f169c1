"""A raw vote table kept in line with the raw file zone, loading only files that changed.

The table is kept in two parts. ``<table>_records`` only grows: each run adds the
records of the files it loads, marked with their path and the run's load id.
``<table>_files`` lists every file of the zone with its digest and the load that holds
its records, and is replaced in one step at the end of a run. So a run that fails
leaves the table as it was, one that is repeated counts nothing twice, and rows of
unchanged files are never written again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.sources.files import COPY_BYTES, is_csv_path
from apura.sources.ingest import TOO_LONG, clean_records, judged_records
from apura.sources.splits import arrow_uri
from apura.sources.tables import RAW_COLUMNS, RAW_SCHEMA, append_table, cut_lineage, replace_table, stored_table

FILES_SCHEMA = "path string, digest string, load_id string, rows bigint"


def file_digests(listing: DataFrame) -> DataFrame:
    """Path and SHA-256 digest of every '.csv' file, from its ``content`` or, without that column, from storage."""
    files = listing.where(is_csv_path(F.col("path")))
    if "content" in listing.columns:
        return files.select("path", F.sha2("content", 256).alias("digest"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, digests = batch.column("path").to_pylist(), []
            for path in paths:
                storage, name = pafs.FileSystem.from_uri(arrow_uri(path))
                digest = hashlib.sha256()
                with storage.open_input_stream(name) as file:
                    while part := file.read(COPY_BYTES):
                        digest.update(part)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "digest": pa.array(digests, pa.string())})

    tasks = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(read, "path string, digest string")


def _current(spark: SparkSession, table: str) -> DataFrame | None:
    """All records of the loads that the list of files names, or None before the first run."""
    files, records = stored_table(spark, f"{table}_files"), stored_table(spark, f"{table}_records")
    if files is None or records is None:
        return None
    return records.join(files.select("path", "load_id"), ["path", "load_id"], "left_semi")


def synced_rows(spark: SparkSession, table: str) -> DataFrame:
    """The raw table as of the last complete run; empty before the first."""
    records = _current(spark, table)
    return spark.createDataFrame([], RAW_SCHEMA) if records is None else records.where("reason is null").select(*RAW_COLUMNS)


def synced_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Records that only over-long text keeps out of the table: path, line, reason, raw_text and load time."""
    names = "path string, line bigint, reason string, raw_text string, created_at timestamp_ntz"
    records = _current(spark, table)
    if records is None:
        return spark.createDataFrame([], names)
    return records.where("reason is not null").select("path", "line", "reason", "raw_text", "created_at")


def file_changes(digests: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every path of the zone or of the last run with its change, both digests, and the load and rows of the last run.

    A file has changed when its bytes have, whatever its modification time says.
    """
    both = digests.join(loaded.withColumnRenamed("digest", "old_digest"), "path", "full")
    change = (
        F.when(F.col("old_digest").isNull(), "added")
        .when(F.col("digest").isNull(), "removed")
        .when(F.col("digest") != F.col("old_digest"), "changed")
        .otherwise("unchanged")
    )
    return both.select("path", change.alias("change"), "digest", "load_id", F.coalesce("rows", F.lit(0)).alias("rows_before"))


def sync_zone(listing: DataFrame, table: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Bring raw table ``table`` in line with the '.csv' files of ``listing``, and say what happened to each file.

    One row per file of the zone or of the last run: path, change (added, removed,
    changed or unchanged), rows_before and rows_after. Only added and changed files are
    parsed. Read the table with ``synced_rows``.
    """
    spark, load_id = listing.sparkSession, uuid.uuid4().hex
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    loaded = stored_table(spark, f"{table}_files")
    loaded = spark.createDataFrame([], FILES_SCHEMA) if loaded is None else loaded
    changes = cut_lineage(file_changes(file_digests(listing), loaded), "changes")
    fresh = F.col("change").isin("added", "changed")
    judged = judged_records(listing.join(changes.where(fresh).select("path"), "path", "left_semi"))
    held = judged.where(F.col("reason") == TOO_LONG).select("path", "line", "reason", "raw_text", F.lit(load_time).cast("timestamp_ntz").alias("created_at"))
    records = clean_records(judged, load_time, ["path", "line"]).unionByName(held, allowMissingColumns=True)
    records = append_table(records.withColumn("load_id", F.lit(load_id)), f"{table}_records")
    counts = records.where((F.col("load_id") == load_id) & F.col("reason").isNull()).groupBy("path").agg(F.count(F.lit(1)).alias("loaded"))
    after = F.when(fresh, F.coalesce("loaded", F.lit(0))).when(F.col("change") == "removed", 0).otherwise(F.col("rows_before"))
    outcome = cut_lineage(changes.join(counts, "path", "left").withColumn("rows_after", after), "outcome")
    files = outcome.where("change != 'removed'").select("path", "digest", F.when(fresh, load_id).otherwise(F.col("load_id")).alias("load_id"), F.col("rows_after").alias("rows"))
    replace_table(files, f"{table}_files")
    return outcome.select("path", "change", "rows_before", "rows_after")
