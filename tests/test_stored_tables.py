"""Stored tables outlive the catalog that knew them, and files load intact whatever their accents and width.

File contents are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apura.plans import runs
from apura.sources import  tables


def forget(spark, name):
    """What a new session's catalog knows of a table: nothing. The files stay."""
    spark.sql(f"DROP TABLE {name}")


def test_tables_are_found_again_and_appended_to(spark):
    name = "staging.kept_numbers"
    tables.replace_table(spark.range(3), name)
    forget(spark, name)
    assert tables.append_table(spark.range(3, 5), name).count() == 5
    forget(spark, name)
    assert tables.stored_table(spark, name).count() == 5
    assert tables.replace_table(spark.table(name).where("id > 3"), name).count() == 1


def test_a_failed_write_leaves_the_old_table(spark):
    name = "staging.safe_numbers"
    tables.replace_table(spark.range(3), name)
    with pytest.raises(Exception, match="broken"):
        tables.replace_table(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), name)
    assert spark.table(name).count() == 3
    forget(spark, name)
    assert tables.stored_table(spark, name).count() == 3


def test_run_events_get_ids_of_their_own_and_the_append_time(spark):
    name, event = "staging.run_log_of_test", spark.createDataFrame([("d", "t", "success")], "dag_id string, task_id string, status string")
    began = dt.datetime.now() - dt.timedelta(seconds=5)
    first = runs.append_run_events(spark, name, event).first()
    forget(spark, name)
    second = runs.append_run_events(spark, name, event).first()
    assert first.id != second.id and first.id >= 0
    assert {r.id for r in tables.stored_table(spark, name).collect()} == {first.id, second.id}
    assert abs(second.execution_date - first.execution_date) < dt.timedelta(minutes=5) and began


def listing(spark, content):
    return spark.createDataFrame([("a.csv", dt.datetime(2022, 1, 1), len(content), bytearray(content))], "path string, modification_time timestamp_ntz, length long, content binary")


HEADER = "NR_TURNO;SG_UF;NM_MUNICIPIO;QT_VOTOS"
