"""Streaming results equal batch results; invariants hold on the odd tables (nulls, repeats)."""

import os
import shutil
import tempfile

from apura.plans import contests as C
from apura.plans import election as E
from apura.plans import runs
from apura.sources.tables import RAW_COLUMNS, RAW_SCHEMA, RUN_LOG_SCHEMA
from apura.streaming import live
from conftest import data_dir, spark_rows


def test_live_national_equals_batch_and_restart_does_not_double_count(spark):
    base = data_dir("sf0.01")
    checkpoint = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    stream = live.table_stream(spark, base, "raw_votes", RAW_SCHEMA)
    first = live.live_national_totals(stream, "marts.test_live_national", checkpoint)
    batch = E.national_results_at(spark, base)
    assert spark_rows(first, skip=("updated_at",)) == spark_rows(batch, skip=("updated_at",))
    again = live.live_national_totals(
        live.table_stream(spark, base, "raw_votes", RAW_SCHEMA), "marts.test_live_national", checkpoint
    )
    assert spark_rows(again, skip=("updated_at",)) == spark_rows(batch, skip=("updated_at",))


def test_live_leaders_are_rank_one_rows(spark):
    base = data_dir("sf0.01")
    stream = live.table_stream(spark, base, "raw_votes", RAW_SCHEMA)
    leaders = live.live_municipality_leaders(stream, "marts.test_live_leaders", tempfile.mkdtemp(dir="/tmp"))
    muni = E.municipality_results_at(spark, base).where("ranking_no_municipio = 1").select(*live.LEADER_COLUMNS)
    assert spark_rows(leaders) == spark_rows(muni)


def test_invariants_on_odd_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert all(r.consistent for r in C.level_consistency_at(spark, base).collect())
    assert all(r.valid for r in C.contest_invariants_at(spark, base).collect())
    fact = E.vote_fact_at(spark, base)
    staged = E.staged_votes_at(spark, base)
    assert fact.count() == staged.count()


def test_streams_go_on_in_the_next_session(spark, tmp_path):
    """What a stream counted outlives the session that counted it, and later files are added to it."""
    votes = spark.read.parquet(f"{data_dir('sf0.001')}/raw_votes.parquet").select(*RAW_COLUMNS)
    first, second = votes.where("nu_zona % 2 = 0"), votes.where("nu_zona % 2 <> 0 or nu_zona is null")

    def arrives(rows, name):
        rows.coalesce(1).write.parquet(f"{tmp_path}/written/{name}")
        (part,) = (tmp_path / "written" / name).glob("*.parquet")
        shutil.copy(part, tmp_path / f"{name}.parquet")

    arrives(first, "raw_votes_1")
    total = lambda: live.live_national_totals_at(spark, str(tmp_path)).selectExpr("sum(total_votos)").first()[0]
    assert total() == total() == E.national_results(E.fact_base(E.staged_votes(first))).selectExpr("sum(total_votos)").first()[0]
    arrives(second, "raw_votes_2")
    # A new session's catalog knows no tables.
    spark.sql(f"DROP TABLE {live.kept_stream(spark, 'live_national_totals', str(tmp_path))[1]}")
    assert total() == E.national_results(E.fact_base(E.staged_votes(votes))).selectExpr("sum(total_votos)").first()[0]


def stored_in_parts(spark, folder, name, columns):
    """A copy of an input table as a folder of part files."""
    spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").select(*columns).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_hourly_failures_of_a_log_stored_in_parts(spark, tmp_path):
    base = stored_in_parts(spark, tmp_path, "execution_log", RUN_LOG_SCHEMA.fieldNames())
    counted = live.hourly_task_failures_at(spark, base).selectExpr("sum(failures)").first()[0]
    assert counted == runs.daily_runs_at(spark, base).selectExpr("sum(failures)").first()[0] > 0


def test_live_leaders_of_votes_stored_in_parts(spark, tmp_path):
    base = stored_in_parts(spark, tmp_path, "raw_votes", RAW_COLUMNS)
    leaders = E.municipality_results_at(spark, base).where("ranking_no_municipio = 1").select(*live.LEADER_COLUMNS)
    assert spark_rows(live.live_municipality_leaders_at(spark, base)) == spark_rows(leaders) != []


def test_live_national_totals_of_votes_stored_in_parts(spark, tmp_path):
    base = stored_in_parts(spark, tmp_path, "raw_votes", RAW_COLUMNS)
    got = live.live_national_totals_at(spark, base)
    assert spark_rows(got, skip=("updated_at",)) == spark_rows(E.national_results_at(spark, base), skip=("updated_at",)) != []
