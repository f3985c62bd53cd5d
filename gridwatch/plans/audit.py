"""Audit views over the run table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.plans.store import OK, SOURCE_UNAVAILABLE


def run_gaps(runs: DataFrame, interval: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Gaps between successive OK runs longer than the schedule's interval,
    with the number of missed runs and of failed runs inside each gap.

    The run table holds one small row per run, so one ordered window over it
    is cheap; failed runs inside a gap are the difference of a running count
    at its two ends.
    """
    seconds = int(interval.total_seconds())
    order = Window.orderBy("as_of", "run_id")
    counted = runs.filter(F.col("status").isin(OK, SOURCE_UNAVAILABLE)).withColumn(
        "failed_so_far",
        F.sum((F.col("status") == SOURCE_UNAVAILABLE).cast("int")).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    good = counted.filter(F.col("status") == OK)
    nxt = Window.orderBy("as_of", "run_id")
    pairs = good.select(
        F.col("as_of").alias("gap_start"),
        F.lead("as_of").over(nxt).alias("gap_end"),
        F.col("failed_so_far").alias("f0"),
        F.lead("failed_so_far").over(nxt).alias("f1"),
    ).filter(F.col("gap_end").isNotNull())
    span = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / 1_000_000
    return pairs.filter(span > seconds).select(
        "gap_start",
        "gap_end",
        (F.floor(span / seconds) - 1).cast("bigint").alias("missed_runs"),
        (F.col("f1") - F.col("f0")).cast("bigint").alias("failed_runs"),
    )
