"""The jobs against their DuckDB statements over the sf0.01 tables."""

import pytest

from apura.plans import analysis_sql as A
from apura.plans import audit, contests, runs
from apura.plans import election as E
from apura.plans import election_sql as Q
from conftest import data_dir, duckdb_rows, spark_rows

CASES = [
    ("staged_votes", E.staged_votes_at, Q.STAGED_VOTES_SQL),
    ("vote_fact", E.vote_fact_at, Q.VOTE_FACT_SQL),
    ("national_results", E.national_results_at, Q.NATIONAL_RESULTS_SQL),
    ("state_results", E.state_results_at, Q.STATE_RESULTS_SQL),
    ("municipality_results", E.municipality_results_at, Q.MUNICIPALITY_RESULTS_SQL),
    ("top_national_candidates", E.top_national_candidates_at, Q.TOP_NATIONAL_CANDIDATES_SQL),
    ("president_by_state", E.president_by_state_at, Q.PRESIDENT_BY_STATE_SQL),
    ("municipalities_won", E.municipalities_won_at, Q.MUNICIPALITIES_WON_SQL),
    ("vote_type_breakdown", contests.vote_type_breakdown_at, A.VOTE_TYPE_BREAKDOWN_SQL),
    ("zone_results", contests.zone_results_at, A.ZONE_RESULTS_SQL),
    ("contest_summary", contests.contest_summary_at, A.CONTEST_SUMMARY_SQL),
    ("exact_duplicate_rows", audit.exact_duplicate_rows_at, A.EXACT_DUPLICATE_ROWS_SQL),
    ("repeated_loads", audit.repeated_loads_at, A.REPEATED_LOADS_SQL),
    ("municipality_freshness", audit.municipality_freshness_at, A.MUNICIPALITY_FRESHNESS_SQL),
    ("staging_rejects", audit.staging_rejects_at, A.STAGING_REJECTS_SQL),
    ("task_durations", runs.task_durations_at, A.TASK_DURATIONS_SQL),
    ("daily_runs", runs.daily_runs_at, A.DAILY_RUNS_SQL),
    ("run_retries", runs.run_retries_at, A.RUN_RETRIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, name, job, sql):
    base = data_dir("sf0.01")
    ours = spark_rows(job(spark, base), skip=("updated_at",))
    theirs = duckdb_rows(sql, base, ["raw_votes", "execution_log"], skip=("updated_at",))
    assert len(ours) == len(theirs)
    assert ours == theirs
