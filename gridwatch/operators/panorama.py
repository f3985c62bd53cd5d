"""Panoramas: per-set summaries of open critical occurrences, and how they change.

A panorama aggregates on conjunto.  The hottest set can hold a large share of
all rows, but every aggregate here is algebraic (count, sum, max), so Spark's
partial aggregation collapses each set to one row per input partition before
the shuffle; no task ever holds a set's raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.operators.status import (
    BREACHED,
    is_open,
    join_critical,
    open_critical,
    service_minutes,
)

NEW, UP, DOWN, SAME, CLEARED = "NEW", "UP", "DOWN", "SAME", "CLEARED"


def _ci():
    return F.coalesce(F.col("ci"), F.lit(0))


def panorama_of(open_occ: DataFrame) -> DataFrame:
    """Summarise open occurrences (with sla_status and service_minutes) per set."""
    return open_occ.groupBy("conjunto").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.sum(_ci()).alias("ci_total"),
        F.count_if(F.col("sla_status") == BREACHED).alias("n_breached"),
        F.max("service_minutes").alias("max_service_minutes"),
    )


def panorama(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Count, impact, breaches and longest service time of each critical set's
    open occurrences at as_of; sets with none have no row."""
    return panorama_of(open_critical(clean, critical, as_of))


def breakdown_of(open_occ: DataFrame) -> DataFrame:
    return open_occ.groupBy("conjunto", "regional", "abrangencia").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.sum(_ci()).alias("ci_total"),
    )


def impact_breakdown(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open critical occurrences at as_of by set, regional and scope."""
    return breakdown_of(open_critical(clean, critical, as_of))


def trend_of(prev_open, n_open):
    delta = n_open - prev_open
    return (
        F.when(prev_open == 0, NEW)
        .when(n_open == 0, CLEARED)
        .when(delta > 0, UP)
        .when(delta < 0, DOWN)
        .otherwise(SAME)
    )


def panorama_delta(previous: DataFrame, current: DataFrame, critical: DataFrame) -> DataFrame:
    """Signed change per set between a stored previous panorama and the
    current one.  Sets no longer critical are dropped from the previous side,
    so they are never reported as cleared."""
    prev = previous.join(critical, "conjunto", "left_semi").select(
        "conjunto", F.col("n_open").alias("prev_open")
    )
    both = prev.join(current, "conjunto", "full")
    prev_open = F.coalesce(F.col("prev_open"), F.lit(0).cast("bigint"))
    n_open = F.coalesce(F.col("n_open"), F.lit(0).cast("bigint"))
    return both.select(
        "conjunto",
        prev_open.alias("prev_open"),
        n_open.alias("n_open"),
        (n_open - prev_open).alias("delta"),
        trend_of(prev_open, n_open).alias("trend"),
        F.coalesce(F.col("ci_total"), F.lit(0).cast("bigint")).alias("ci_total"),
        F.coalesce(F.col("n_breached"), F.lit(0).cast("bigint")).alias("n_breached"),
        F.col("max_service_minutes"),
    )


def panorama_delta_between(
    clean: DataFrame,
    critical: DataFrame,
    prev_as_of: dt.datetime | str,
    as_of: dt.datetime | str,
) -> DataFrame:
    """The delta between the panoramas at two instants of the same data,
    computed in one scan and one aggregation instead of two panoramas and a
    full outer join."""
    was, now = is_open(prev_as_of), is_open(as_of)
    rows = join_critical(clean.filter(was | now), critical).select(
        "ci",
        "conjunto",
        was.alias("was_open"),
        now.alias("now_open"),
        service_minutes(as_of).alias("service_minutes"),
        (F.col("sla_minutes") - service_minutes(as_of) < 0).alias("breached"),
    )
    per_set = rows.groupBy("conjunto").agg(
        F.count_if("was_open").alias("prev_open"),
        F.count_if("now_open").alias("n_open"),
        F.sum(F.when(F.col("now_open"), _ci()).otherwise(0)).alias("ci_total"),
        F.count_if(F.col("now_open") & F.coalesce(F.col("breached"), F.lit(False))).alias("n_breached"),
        F.max(F.when(F.col("now_open"), F.col("service_minutes"))).alias("max_service_minutes"),
    )
    return per_set.select(
        "conjunto",
        "prev_open",
        "n_open",
        (F.col("n_open") - F.col("prev_open")).alias("delta"),
        trend_of(F.col("prev_open"), F.col("n_open")).alias("trend"),
        "ci_total",
        "n_breached",
        "max_service_minutes",
    )


def top_sets_by_ci(pano: DataFrame, ranks: int = 10) -> DataFrame:
    """Sets whose rank by ci_total (1 + number of sets with more) is at most
    `ranks`; tied sets share a rank.

    Only the `ranks` largest distinct ci_total values can have such a rank,
    since each further value has at least `ranks` sets above it.  Those
    values, with their set counts, come from a distributed top-k over the
    per-value counts; ranks are computed over these at most `ranks` rows and
    broadcast back to the panorama, so no window ever spans all sets and
    nothing passes through the driver."""
    values = pano.groupBy("ci_total").agg(F.count(F.lit(1)).alias("n"))
    top = values.orderBy(F.col("ci_total").desc()).limit(ranks)
    ahead = Window.orderBy(F.col("ci_total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.select(
        "ci_total", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1).cast("int").alias("rank")
    ).filter(F.col("rank") <= ranks)
    return pano.join(F.broadcast(ranked), "ci_total").select("conjunto", "rank", "ci_total", "n_open")


def regional_rollup(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open count, impact and distinct sets by regional and scope, with
    regional subtotals and a grand total."""
    occ = open_critical(clean, critical, as_of)
    rolled = occ.rollup("regional", "abrangencia").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_open"),
        F.sum(_ci()).alias("ci_total"),
        F.count_distinct("conjunto").alias("n_sets"),
    )
    level = F.when(F.col("gid") == 0, "scope").when(F.col("gid") == 1, "regional").otherwise("total")
    return rolled.select(level.alias("level"), "regional", "abrangencia", "n_open", "ci_total", "n_sets")


def critical_share_by_regional(
    clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Share of open occurrences and customers that fall in critical sets, per regional."""
    flagged = clean.filter(is_open(as_of)).join(
        critical.select("conjunto", F.lit(True).alias("crit")), "conjunto", "left"
    )
    crit = F.coalesce(F.col("crit"), F.lit(False))
    per = flagged.groupBy("regional").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count_if(crit).alias("n_open_critical"),
        F.sum(_ci()).alias("ci_total"),
        F.sum(F.when(crit, _ci()).otherwise(0)).alias("ci_critical"),
    )
    share = F.when(F.col("ci_total") != 0, F.col("ci_critical") / F.col("ci_total"))
    return per.withColumn("ci_share", share.cast("double"))
