"""Rows are dealt out by their group, in tasks of bounded size, before anything is summed up."""

from apura.operators import gathering
from apura.plans import audit, contests, election, levels
from conftest import data_dir


def dealt_out_first(df):
    """Whether no aggregate stands between the input and the step that deals out its rows."""
    _, found, below = df._jdf.queryExecution().executedPlan().toString().rpartition("REPARTITION_BY_NUM")
    return bool(found) and "Aggregate" not in below


def test_groups_stay_together_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 100)
    rows = gathering.gathered(spark.range(5000).selectExpr("id % 1000 AS k"), ["k"])
    parts = rows.rdd.glom().map(lambda part: [r.k for r in part]).collect()
    assert len(parts) == 50 and max(map(len, parts)) < 300
    assert sum(len(set(part)) for part in parts) == 1000


def test_many_rows_are_dealt_out_without_collecting_them(spark, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 10)
    rows = gathering.gathered(spark.range(5000).selectExpr("id % 1000 AS k"), ["k"])
    assert rows.rdd.getNumPartitions() == 200
    assert rows.groupBy("k").count().where("count = 5").count() == 1000


def test_municipal_results(spark):
    assert dealt_out_first(election.municipality_results_at(spark, data_dir("sf0.001")))


def test_contests_are_ranked_in_as_many_tasks_as_their_rows_need(spark, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 500)
    fact = election.result_input_at(spark, data_dir("sf0.001"))
    results = election.municipality_results(fact)
    assert results._jdf.queryExecution().executedPlan().toString().count(f", {gathering.partitions_for(fact)}), REPARTITION_BY_NUM") == 2


def test_results_with_deputies(spark):
    assert dealt_out_first(election.deputy_results_at(spark, data_dir("sf0.001")))


def test_zone_results(spark):
    assert dealt_out_first(contests.zone_results_at(spark, data_dir("sf0.001")))


def test_exact_duplicates(spark):
    assert dealt_out_first(audit.exact_duplicate_rows_at(spark, data_dir("sf0.001")))


def test_repeated_loads_are_found_with_one_shuffle(spark):
    found = audit.repeated_loads_at(spark, data_dir("sf0.001"))
    assert dealt_out_first(found) and found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_bitmaps_of_numbers_seen(spark):
    assert dealt_out_first(levels.seen_numbers(election.staged_votes_at(spark, data_dir("sf0.001"))))


def test_results_of_all_levels(spark):
    assert dealt_out_first(levels.results_drilldown_at(spark, data_dir("sf0.001")))
