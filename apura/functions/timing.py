"""Time arithmetic on timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microseconds as the fraction; NULL if either is NULL."""
    delta = F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))
    return delta.cast("double") / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double."""
    delta = F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))
    return delta.cast("double") / F.lit(3_600_000_000.0)
