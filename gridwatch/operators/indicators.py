"""Service indicators over whole periods: daily activity, customer-minutes,
SLA compliance, restoration times, and approximate distributions.

Every indicator is one aggregation with partial (map-side) aggregation, so a
set or day holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import exact_minutes, instant_lit, whole_minutes


def _ci():
    return F.coalesce(F.col("ci"), F.lit(0))


def daily_set_activity(clean: DataFrame, critical: DataFrame) -> DataFrame:
    """Openings, closings and opened impact per set and calendar day."""
    opened = clean.select(
        "conjunto",
        F.to_date("opened_at").alias("day"),
        F.lit(1).alias("o"),
        F.lit(0).alias("c"),
        _ci().alias("ci_o"),
    )
    closed = clean.filter(F.col("closed_at").isNotNull()).select(
        "conjunto", F.to_date("closed_at").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c"), F.lit(0).cast("bigint").alias("ci_o")
    )
    per_day = opened.unionByName(closed).groupBy("conjunto", "day").agg(
        F.sum("o").cast("bigint").alias("n_opened"),
        F.sum("c").cast("bigint").alias("n_closed"),
        F.sum("ci_o").cast("bigint").alias("ci_opened"),
    )
    flagged = per_day.join(critical.select("conjunto", F.lit(True).alias("crit")), "conjunto", "left")
    return flagged.select(
        "conjunto", "day", "n_opened", "n_closed", "ci_opened", F.coalesce(F.col("crit"), F.lit(False)).alias("is_critical")
    )


def customer_minutes_interrupted(crit_occ: DataFrame, cut_off: dt.datetime | str) -> DataFrame:
    """Customer-minutes of interruption per set and calendar month: ci times
    the exact outage minutes falling in each month, open occurrences running
    to the cut-off."""
    end = F.coalesce(F.col("closed_at"), instant_lit(cut_off))
    spans = crit_occ.select("conjunto", "ci", "opened_at", end.alias("end")).filter(F.col("end") > F.col("opened_at"))
    months = spans.withColumn(
        "month",
        F.explode(
            F.sequence(
                F.trunc(F.to_date("opened_at"), "month"),
                F.trunc(F.to_date("end"), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ),
    )
    month_start = F.col("month").cast("timestamp_ntz")
    month_end = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    lo = F.greatest(F.col("opened_at"), month_start)
    hi = F.least(F.col("end"), month_end)
    pieces = months.select("conjunto", "month", "ci", exact_minutes(lo, hi).alias("minutes")).filter(
        F.col("minutes") > 0
    )
    return pieces.groupBy("conjunto", "month").agg(
        F.sum(_ci() * F.col("minutes")).alias("cmi"),
        F.count(F.lit(1)).alias("n_occurrences"),
    )


def sla_compliance_monthly(crit_occ: DataFrame) -> DataFrame:
    """Share of closed occurrences restored within their SLA, per set and
    month of closing."""
    closed = crit_occ.filter(F.col("closed_at").isNotNull() & F.col("sla_minutes").isNotNull())
    within = whole_minutes(F.col("opened_at"), F.col("closed_at")) <= F.col("sla_minutes")
    per = closed.groupBy("conjunto", F.trunc(F.to_date("closed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.count_if(within).alias("n_within"),
    )
    return per.withColumn("compliance", (F.col("n_within") / F.col("n_closed")).cast("double"))


def restore_time_by_set(crit_occ: DataFrame) -> DataFrame:
    """Mean, impact-weighted mean and longest restoration time per set."""
    closed = crit_occ.filter(F.col("closed_at").isNotNull()).withColumn(
        "minutes", exact_minutes(F.col("opened_at"), F.col("closed_at"))
    )
    per = closed.groupBy("conjunto").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.sum(_ci() * F.col("minutes")).alias("_weighted"),
        F.sum(_ci()).alias("_weight"),
    )
    return per.select(
        "conjunto",
        "n_closed",
        "mean_minutes",
        "max_minutes",
        F.when(F.col("_weight") != 0, F.col("_weighted") / F.col("_weight")).alias("ci_weighted_minutes"),
    )


def approx_service_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of restoration minutes per
    regional (rank error at most 1/accuracy of the group size)."""
    closed = clean.filter(F.col("closed_at").isNotNull()).withColumn(
        "minutes", whole_minutes(F.col("opened_at"), F.col("closed_at"))
    )
    per = closed.groupBy("regional").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return per.select(
        "regional",
        "n_closed",
        F.col("p")[0].cast("bigint").alias("p50"),
        F.col("p")[1].cast("bigint").alias("p90"),
        F.col("p")[2].cast("bigint").alias("p99"),
    )


def approx_daily_affected_sets(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Openings per day, exact, and the approximate number of distinct sets
    that opened an occurrence that day (HyperLogLog++)."""
    return clean.groupBy(F.to_date("opened_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_openings"),
        F.approx_count_distinct("conjunto", rsd).alias("affected_sets"),
    )
