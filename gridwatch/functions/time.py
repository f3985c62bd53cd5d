"""Instants, run identifiers and elapsed-time expressions.

All times are wall-clock times without a zone (TIMESTAMP_NTZ).  Operators
take their instant as an argument and never read the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_ID_FORMAT = "%Y%m%d%H%M%S"


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """Accept a datetime or `yyyy-MM-dd HH:mm:ss` text; keep whole seconds."""
    if isinstance(value, str):
        value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    if value.tzinfo is not None:
        raise ValueError("instants are wall-clock times without a zone")
    return value.replace(microsecond=0)


def instant_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    text = as_instant(value).strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def run_id_of(value: dt.datetime | str) -> str:
    return as_instant(value).strftime(RUN_ID_FORMAT)


def whole_minutes(start: Column, end: Column) -> Column:
    """Elapsed whole minutes, truncated, from start to end."""
    return F.timestamp_diff("MINUTE", start, end)


def exact_minutes(start: Column, end: Column) -> Column:
    """Elapsed minutes as a double, from the microsecond difference."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 60_000_000.0


def epoch_seconds(col: Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock time, zone-free."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col)


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col)


def from_epoch_seconds(col: Column) -> Column:
    """Inverse of epoch_seconds."""
    return F.timestamp_add("SECOND", col, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
