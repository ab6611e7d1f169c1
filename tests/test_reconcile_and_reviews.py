"""Loads compared and repaired, sections reviewed and busy hours found, against plain Python over rows made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from apura.plans import runs
from apura.plans.election import staged_votes
from apura.sources.tables import  RUN_LOG_SCHEMA

DAY = dt.datetime(2022, 10, 2)


def vote(rng, created=DAY):
    """One raw row of a tiny election; NULLs and repeats are common."""
    number = rng.choice([13, 22, 95, None])
    return (rng.choice([1, 2, None]), 1, "SP", rng.choice([10, 20]), "X", rng.choice([1, None]), rng.choice([1, 2, 3]), rng.choice([1, 3]), "P", number, "A", rng.randint(1, 3), created)


def test_task_concurrency(spark):
    rng = random.Random(4)
    spans = [(DAY + dt.timedelta(minutes=rng.randint(0, 600)), rng.choice([0, -5, 1, 20, 60, 500])) for _ in range(300)]
    spans = [(s, s + dt.timedelta(minutes=m)) for s, m in spans] + [(DAY, None), (None, DAY)]
    log = [(i, "d", "t", DAY, "success", None, s, e, None) for i, (s, e) in enumerate(spans)]
    got = {r.hour: tuple(r)[1:] for r in runs.task_concurrency(spark.createDataFrame(log, RUN_LOG_SCHEMA)).collect()}
    timed = [(s, e) for s, e in spans if s and e and e > s]
    expected = {}
    for hour in {s.replace(minute=0) for s, _ in timed}:
        until = hour + dt.timedelta(hours=1)
        moments = sorted({hour} | {s for s, _ in timed if hour <= s < until})
        running = {m: sum(s <= m < e for s, e in timed) for m in moments}
        peak = max(running.values())
        expected[hour] = (sum(hour <= s < until for s, _ in timed), sum(s < hour < e for s, e in timed), peak, min(m for m in moments if running[m] == peak))
    assert got == expected
