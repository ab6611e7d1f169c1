"""Checks taken while tables are written give what checks of the stored tables give."""

from __future__ import annotations

import pytest
from conftest import data_dir

from apura.operators.quality import ELECTION_CHECKS, QualityCheckFailed, Watch, quality_suite, run_checks
from apura.plans.build import build_models


def test_checks_while_writing_equal_checks_after(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_votes.parquet")
    watch = Watch()
    # An office without a label of its own breaks two lists of accepted values.
    tables = build_models(raw, offices=(1, 3, 5, 6), namespace_prefix="watched_", watch=watch)
    seen = {tuple(r) for r in run_checks(tables, broken=watch.broken()).collect()}
    after = {tuple(r) for r in run_checks(tables).collect()}
    assert seen == after and len(seen) == len(ELECTION_CHECKS) == 35
    assert ("stg_eleicoes", "codigo_cargo", "accepted_values", 1, False) in seen


def test_failed_checks_are_stored_and_can_fail_the_run(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_votes.parquet")
    tables = {c.table: spark.createDataFrame([], ", ".join({f"{k.column} string" for k in ELECTION_CHECKS if k.table == c.table})) for c in ELECTION_CHECKS}
    tables["staging_eleicoes"] = raw.selectExpr("cast(null as int) as qt_votos").limit(3)
    with pytest.raises(QualityCheckFailed, match="1 data-quality checks failed"):
        quality_suite(tables, "marts.test_quality", raise_on_failure=True)
    failed = spark.table("marts.test_quality").where("not passed").collect()
    assert [(r.table_name, r.failures) for r in failed] == [("staging_eleicoes", 3)]
