"""Shared Spark session and helpers for the tests.

Input tables are read from the folder named by TEST_DATA_DIR (holding
sf0.001, sf0.01 and sf0.1). Each run writes its warehouse and checkpoints
into a fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from apura.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="apura-tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, skip=()):
    cols = [c for c in df.columns if c not in skip]
    return rows_of([r.asDict() for r in df.collect()], cols)


def duckdb_rows(sql: str, base: str, tables: list[str], skip=()):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in skip]
    records = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return rows_of(records, cols)
