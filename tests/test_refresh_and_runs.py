"""Incremental refresh equals a full recompute; run-log views on rows built by the test.

Run-log rows below are invented for the test.
"""

import datetime as dt

from apura.plans import election as E
from apura.plans import runs as R
from apura.plans.incremental import incremental_results, refresh_municipal_results
from apura.sources.tables import RUN_LOG_SCHEMA, read_raw_votes
from conftest import data_dir, spark_rows


def test_incremental_equals_full(spark):
    raw = read_raw_votes(spark, data_dir("sf0.01"))
    newest = raw.selectExpr("max(created_at) AS c").first()["c"]
    cut = newest - dt.timedelta(days=14)
    refreshed = incremental_results(raw, "marts.test_incremental", cutoff=cut)
    full = E.municipality_results(E.fact_base(E.staged_votes(raw)))
    assert spark_rows(refreshed, skip=("updated_at",)) == spark_rows(full, skip=("updated_at",))


def test_votes_are_not_shuffled_to_find_touched_contests(spark):
    staged = E.staged_votes(read_raw_votes(spark, data_dir("sf0.01")))
    stored = E.municipality_results(E.fact_base(staged))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        refreshed = refresh_municipal_results(stored, staged, staged.where("codigo_municipio = 7190"))
        plan = refreshed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def _log(spark):
    t = dt.datetime(2022, 10, 1, 8, 0, 0)
    rows = [
        (1, "d", "load", t, " Failed\n", None, t, None, "Traceback\n  line\nValueError: bad\n\n"),
        (2, "d", "load", t, "success", 10, t + dt.timedelta(hours=1), t + dt.timedelta(hours=1, seconds=1.5), ""),
        (3, "d", "load", t, "running", -1, None, None, None),
        (4, "D", "build", None, "SKIPPED", None, t, t - dt.timedelta(seconds=2), "x\r\ny \r\n"),
    ]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def test_status_view_and_durations(spark):
    log = _log(spark)
    status = R.run_status(log).collect()
    assert [r.id for r in status] == [4, 3, 2, 1]
    assert {r.id: r.duration_seconds for r in status} == {4: -2.0, 3: None, 2: 1.5, 1: None}
    d = {(r.dag_id, r.task_id): r for r in R.task_durations(log).collect()}
    assert (d[("d", "load")].runs, d[("d", "load")].timed_runs, d[("d", "load")].total_seconds) == (3, 1, 1.5)


def test_counts_latest_and_signatures(spark):
    log = _log(spark)
    c = {(r.dag_id, r.task_id): r for r in R.task_status_counts(log).collect()}
    assert (c[("d", "load")].failed, c[("d", "load")].success, c[("d", "load")].running) == (1, 1, 1)
    latest = {(r.dag_id, r.task_id): r.id for r in R.latest_task_status(log).collect()}
    assert latest[("d", "load")] == 2
    merged = R.merge_task_status(R.latest_task_status(log.where("id <> 2")), log.where("id = 2"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, R.latest_task_status(log).collect()))
    sigs = {(r.task_id, r.signature) for r in R.error_signatures(log).collect()}
    assert sigs == {("load", "ValueError: bad"), ("build", "y")}
