"""Reading the input tables and storing the model tables.

Input tables are Parquet files ``<base>/<name>.parquet``. Stored tables go
through the session catalog into a staging and a marts namespace under the
session's warehouse. They outlive the session: a new one finds them again.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("nr_turno", T.IntegerType()),
        T.StructField("cd_eleicao", T.IntegerType()),
        T.StructField("sg_uf", T.StringType()),
        T.StructField("cd_municipio", T.IntegerType()),
        T.StructField("nm_municipio", T.StringType()),
        T.StructField("nu_zona", T.IntegerType()),
        T.StructField("nu_secao", T.IntegerType()),
        T.StructField("cd_cargo", T.IntegerType()),
        T.StructField("ds_cargo_pergunta", T.StringType()),
        T.StructField("nr_votavel", T.IntegerType()),
        T.StructField("nm_votavel", T.StringType()),
        T.StructField("qt_votos", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("execution_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("error_message", T.StringType()),
    ]
)

STAGING_DB = "staging"
MARTS_DB = "marts"
RAW_TABLE = f"{STAGING_DB}.staging_eleicoes"
RUN_LOG_TABLE = f"{STAGING_DB}.pipeline_execution_log"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_raw_votes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_votes").select(*RAW_COLUMNS)


def read_run_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "execution_log").select(*RUN_LOG_SCHEMA.fieldNames())


def ensure_namespace(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def _versions(spark: SparkSession, name: str) -> tuple[str, str | None]:
    """The folder that holds the versions of stored table ``name``, and its newest complete version."""
    db, table = name.split(".", 1) if "." in name else (spark.catalog.currentDatabase(), name)
    ensure_namespace(spark, db)
    folder = f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{table}.versions"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(path):
        return folder, None
    names = sorted(f.getPath().getName() for f in files.listStatus(path))
    done = [n for n in names if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return folder, f"{folder}/{done[-1]}" if done else None


def _register(spark: SparkSession, name: str, folder: str) -> DataFrame:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """Stored table ``name``, or None if it was never written.

    A catalog that forgets its tables with the session is told again where the
    newest complete version lies.
    """
    _, newest = _versions(spark, name)
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return _register(spark, name, newest) if newest else None


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """Stored table ``name``, which must exist."""
    stored = stored_table(spark, name)
    if stored is None:
        raise LookupError(f"table {name} was never written")
    return stored


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as stored table ``name``, replacing it in full, and return the stored table.

    Each version gets a folder of its own, and the table is switched to it once it
    is complete: a write that fails leaves the old version in place, and ``df``
    may read the table that it replaces. Older versions stay on storage.
    """
    spark = df.sparkSession
    folder, _ = _versions(spark, name)
    version = f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return _register(spark, name, version)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to stored table ``name`` by column name, creating the table if it was never written."""
    stored = stored_table(df.sparkSession, name)
    if stored is None:
        return replace_table(df, name)
    aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in stored.columns])
    aligned.write.insertInto(name)
    return df.sparkSession.table(name)


def shared_scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder under the session's checkpoint directory, removed when the driver's JVM ends.

    Executors of a cluster only share what ``spark.checkpoint.dir`` names, so a
    session on a cluster without it is refused. On a local master a temporary
    folder of this machine serves.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="apura-"))
    folder = f"{sc.getCheckpointDir().rstrip('/')}/{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once to shared storage and read it back, so that nothing before it is computed again.

    The copy outlives lost executors, and is compressed and read by column.
    """
    folder = f"{shared_scratch(df.sparkSession, label)}/data"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
