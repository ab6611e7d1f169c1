"""The run log: appending task events and monitoring views over it.

The log holds one row per task execution event. Appends never rewrite
earlier rows; the views are plain aggregates and a top-k over the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.functions.labels import normalized_status
from apura.functions.timing import seconds_between
from apura.sources.tables import RUN_LOG_SCHEMA, append_table, cut_lineage, read_run_log, replace_table

RUN_LOG_COLUMNS = RUN_LOG_SCHEMA.fieldNames()
# Column widths of the run log table.
DAG_ID_WIDTH = 100
TASK_ID_WIDTH = 100
STATUS_WIDTH = 20


def _latest_order() -> Column:
    """Orders events by start time (NULL oldest), then id."""
    return F.struct(F.col("start_time").isNotNull(), F.col("start_time"), F.col("id"))


def run_status(log: DataFrame, n: int = 100, tie_columns: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` events with the newest execution date (NULL first), ties to the greater id.

    ``tie_columns`` break remaining ties (descending) when ids can repeat.
    """
    return (
        log.orderBy(F.desc_nulls_first("execution_date"), F.desc("id"), *[F.desc(c) for c in tie_columns])
        .limit(n)
        .select(
            "id",
            "dag_id",
            "task_id",
            "execution_date",
            "status",
            "records_processed",
            seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
            "error_message",
        )
    )


def task_durations(log: DataFrame) -> DataFrame:
    """Duration statistics per workflow and task."""
    d = seconds_between(F.col("start_time"), F.col("end_time"))
    return (
        log.withColumn("_d", d)
        .groupBy("dag_id", "task_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count("_d").alias("timed_runs"),
            F.avg("_d").alias("mean_seconds"),
            F.min("_d").alias("min_seconds"),
            F.max("_d").alias("max_seconds"),
            F.sum("_d").alias("total_seconds"),
        )
    )


def task_status_counts(log: DataFrame) -> DataFrame:
    """Events per task and normalised status, with the failure rate."""
    s = normalized_status(F.col("status"))
    counts = {name: F.count_if(s == value) for name, value in
              [("success", "success"), ("failed", "failed"), ("running", "running"),
               ("retry", "up_for_retry"), ("skipped", "skipped")]}
    grouped = log.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("events"), *[c.alias(name) for name, c in counts.items()]
    )
    known = F.col("success") + F.col("failed") + F.col("running") + F.col("retry") + F.col("skipped")
    return grouped.select(
        "dag_id", "task_id", "events", "success", "failed", "running", "retry", "skipped",
        (F.col("events") - known).alias("other"),
        (F.col("failed").cast("double") / F.col("events").cast("double")).alias("failure_rate"),
    )


def stuck_runs(log: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Events with no end time, started at or before ``as_of`` (default: newest start in the log)."""
    spark = log.sparkSession
    if as_of is None:
        ref = "(SELECT max(start_time) FROM {log})"
    else:
        ref = "CAST('" + as_of.strftime("%Y-%m-%d %H:%M:%S.%f") + "' AS TIMESTAMP_NTZ)"
    return spark.sql(
        "SELECT id, dag_id, task_id, status, start_time, "
        f"CAST(timestampdiff(MICROSECOND, start_time, {ref}) AS DOUBLE) / 3600000000.0 AS open_hours "
        f"FROM {{log}} WHERE end_time IS NULL AND start_time IS NOT NULL AND start_time <= {ref}",
        log=log,
    )


def latest_task_status(log: DataFrame) -> DataFrame:
    """The most recent event per workflow and task (greatest start time, NULL oldest, then id)."""
    state = F.struct("id", "execution_date", "status", "records_processed", "start_time", "end_time")
    latest = log.groupBy("dag_id", "task_id").agg(F.max_by(state, _latest_order()).alias("_s"))
    return latest.select("dag_id", "task_id", "_s.*")


def merge_task_status(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Fold new events into a stored latest-status table; the same as recomputing over the whole log."""
    update = latest_task_status(events)
    return latest_task_status(stored.unionByName(update))


def daily_runs(log: DataFrame) -> DataFrame:
    """Events, failures and records processed per day of start and workflow."""
    return (
        log.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"), "dag_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(normalized_status(F.col("status")) == "failed").alias("failures"),
            F.coalesce(F.sum("records_processed"), F.lit(0)).cast("long").alias("records"),
        )
    )


def run_retries(log: DataFrame) -> DataFrame:
    """Task executions of one workflow run date attempted twice or more, with the final status."""
    keys = ["dag_id", "task_id", "execution_date"]
    cond = F.col("dag_id").isNotNull() & F.col("task_id").isNotNull() & F.col("execution_date").isNotNull()
    grouped = log.where(cond).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.max_by("status", _latest_order()).alias("final_status"),
    )
    return grouped.where(F.col("attempts") >= 2)


def error_signature(message: Column) -> Column:
    """The last non-blank line of an error message, without outer white space."""
    lines = F.split(message, r"\r\n|\r|\n")
    non_blank = F.filter(lines, lambda line: F.regexp_replace(line, r"\s", "") != "")
    last = F.element_at(non_blank, -1)
    return F.when(F.size(non_blank) > 0, F.regexp_replace(last, r"^\s+|\s+$", ""))


def error_signatures(log: DataFrame) -> DataFrame:
    """Errors grouped by task and signature, with first and last sighting."""
    return (
        log.withColumn("signature", error_signature(F.col("error_message")))
        .where(F.col("signature").isNotNull())
        .groupBy("task_id", "signature")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def new_run_events(events: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Rows to append to the log for ``events``: fresh ids, the append time, default times.

    ``events`` has dag_id, task_id and status and may have records_processed,
    error_message, start_time and end_time. Ids are random 63-bit numbers, so
    writers at the same time don't get the same ones. Over-wide dag_id, task_id or status fails the whole batch.
    """
    for c in ("records_processed", "error_message", "start_time", "end_time"):
        if c not in events.columns:
            kind = {"records_processed": "int", "error_message": "string"}.get(c, "timestamp_ntz")
            events = events.withColumn(c, F.lit(None).cast(kind))
    too_wide = events.where(
        (F.length("dag_id") > DAG_ID_WIDTH) | (F.length("task_id") > TASK_ID_WIDTH) | (F.length("status") > STATUS_WIDTH)
    )
    if too_wide.limit(1).count() > 0:
        raise ValueError("run log batch rejected: dag_id, task_id or status is longer than its column")
    stamp = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    number = F.xxhash64("dag_id", "task_id", stamp, F.uuid())
    return events.select(
        F.shiftrightunsigned(number, 1).alias("id"),
        F.col("dag_id").cast("string"),
        F.col("task_id").cast("string"),
        stamp.alias("execution_date"),
        F.col("status").cast("string"),
        F.col("records_processed").cast("int"),
        F.coalesce(F.col("start_time").cast("timestamp_ntz"), stamp).alias("start_time"),
        F.col("end_time").cast("timestamp_ntz"),
        F.col("error_message").cast("string"),
    )


def append_run_events(spark, table: str, events: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Append ``events`` to the run log table ``table`` (created if absent); return the new rows."""
    rows = cut_lineage(new_run_events(events, now), "run-events")
    append_table(rows, table)
    return rows


# Jobs over an input folder holding execution_log.parquet.


def run_status_at(spark, base: str) -> DataFrame:
    return run_status(read_run_log(spark, base))


def task_durations_at(spark, base: str) -> DataFrame:
    return task_durations(read_run_log(spark, base))


def task_status_counts_at(spark, base: str) -> DataFrame:
    return task_status_counts(read_run_log(spark, base))


def stuck_runs_at(spark, base: str) -> DataFrame:
    return stuck_runs(read_run_log(spark, base))


def latest_task_status_at(spark, base: str, table: str = "marts.latest_task_status") -> DataFrame:
    """Store the status as of a week before the newest start, then merge the last week's events into it."""
    log = read_run_log(spark, base)
    newest = log.agg(F.max("start_time").alias("m")).first()["m"]
    cut = F.lit(newest - dt.timedelta(days=7) if newest else dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    older = log.where(F.coalesce(F.col("start_time") < cut, F.lit(True)))
    newer = log.where(F.col("start_time") >= cut)
    stored = replace_table(latest_task_status(older), table)
    merged = cut_lineage(merge_task_status(stored, newer))
    return replace_table(merged, table)


def daily_runs_at(spark, base: str) -> DataFrame:
    return daily_runs(read_run_log(spark, base))


def run_retries_at(spark, base: str) -> DataFrame:
    return run_retries(read_run_log(spark, base))


def error_signatures_at(spark, base: str) -> DataFrame:
    return error_signatures(read_run_log(spark, base))



def task_concurrency(log: DataFrame) -> DataFrame:
    """Per hour in which a task starts: starts, tasks running already, and the most that ran at once, with the first such moment.

    Starts and ends are counted per moment, minute and hour. Hours are summed up in
    order, then minutes within their hour and moments within their minute, so no task
    orders more than one row an hour, or what one minute holds.
    """
    timed = log.where("end_time > start_time").select("start_time", "end_time")
    starts = timed.select(F.col("start_time").alias("time"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    ends = timed.select(F.col("end_time").alias("time"), F.lit(0).alias("started"), F.lit(1).alias("ended"))
    # The beginning of each hour with a start is a moment of its own.
    openings = starts.select(F.date_trunc("hour", "time").cast("timestamp_ntz").alias("time")).distinct().selectExpr("time", "0 started", "0 ended")
    moments = starts.union(ends).union(openings).groupBy("time").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    unit = lambda name: F.date_trunc(name, "time").cast("timestamp_ntz").alias(name)
    moments = cut_lineage(moments.select("*", unit("hour"), unit("minute")), "moments")
    net, before = F.sum(F.col("started") - F.col("ended")), lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda w: F.coalesce(F.sum("net").over(before(w)), F.lit(0))
    hours = moments.groupBy("hour").agg(net.alias("net")).select("hour", earlier(Window.orderBy("hour")).alias("in_hour"))
    minutes = moments.groupBy("hour", "minute").agg(net.alias("net")).select("hour", "minute", earlier(Window.partitionBy("hour").orderBy("minute")).alias("in_minute"))
    running = net.over(Window.partitionBy("minute").orderBy("time")) + F.col("in_hour") + F.col("in_minute")
    counted = moments.join(minutes, ["hour", "minute"]).join(hours, "hour").withColumn("running", running)
    opening = F.col("time") == F.col("hour")
    return (
        counted.groupBy("hour")
        .agg(
            F.sum("started").alias("started"),
            F.max(F.when(opening, F.col("running") - F.col("started"))).alias("already_running"),
            F.max("running").alias("peak"),
            F.min_by("time", F.struct(-F.col("running"), F.col("time"))).alias("peak_time"),
        )
        .where("started > 0")
    )


def task_concurrency_at(spark, base: str) -> DataFrame:
    return task_concurrency(read_run_log(spark, base))
