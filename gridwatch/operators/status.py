"""Per-occurrence status at an instant: open or not, service time, SLA."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.functions import instant_lit, whole_minutes

BREACHED = "BREACHED"
WITHIN = "WITHIN"
UNKNOWN = "UNKNOWN"


def is_open(as_of: dt.datetime | str):
    """Open over [opened_at, closed_at): one that closes at as_of is not open."""
    t = instant_lit(as_of)
    return (F.col("opened_at") <= t) & (F.col("closed_at").isNull() | (F.col("closed_at") > t))


def open_at(clean: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Clean occurrences open at as_of."""
    return clean.filter(is_open(as_of))


def service_minutes(as_of: dt.datetime | str):
    """Whole minutes from opened_at to the earlier of closed_at and as_of;
    null before the opening."""
    t = instant_lit(as_of)
    end = F.least(F.col("closed_at"), t)
    return F.when(F.col("opened_at") <= t, whole_minutes(F.col("opened_at"), end))


def with_service_time(occ: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return occ.withColumn("service_minutes", service_minutes(as_of))


def with_sla(occ: DataFrame) -> DataFrame:
    """Add sla_remaining and sla_status from sla_minutes and service_minutes."""
    remaining = F.col("sla_minutes") - F.col("service_minutes")
    status = F.when(remaining.isNull(), UNKNOWN).when(remaining < 0, BREACHED).otherwise(WITHIN)
    return occ.withColumn("sla_remaining", remaining).withColumn("sla_status", status)


def join_critical(occ: DataFrame, critical: DataFrame) -> DataFrame:
    """Occurrences whose set is critical; a semi join, so rows never repeat."""
    return occ.join(critical, "conjunto", "left_semi").select(*occ.columns)


def open_critical(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open occurrences of critical sets at as_of, with service time and SLA."""
    return with_sla(with_service_time(join_critical(open_at(clean, as_of), critical), as_of))


def sla_breaches(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open critical occurrences past their SLA limit at as_of."""
    return open_critical(clean, critical, as_of).filter(F.col("sla_status") == BREACHED).select(
        "occurrence_id",
        "conjunto",
        "regional",
        "abrangencia",
        "ci",
        "opened_at",
        "service_minutes",
        "sla_minutes",
        (F.col("service_minutes") - F.col("sla_minutes")).alias("overdue_minutes"),
    )


def stale_open_occurrences(
    clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str, days: int = 7
) -> DataFrame:
    """Occurrences of any set open at as_of for more than `days` days."""
    t = instant_lit(as_of)
    flagged = clean.join(
        critical.select("conjunto", F.lit(True).alias("is_critical")), "conjunto", "left"
    )
    return (
        open_at(flagged, as_of)
        .filter(F.col("opened_at") < F.timestamp_add("DAY", F.lit(-days), t))
        .select(
            "occurrence_id",
            "conjunto",
            "regional",
            "opened_at",
            F.timestamp_diff("DAY", F.col("opened_at"), t).alias("open_days"),
            F.coalesce(F.col("is_critical"), F.lit(False)).alias("is_critical"),
        )
    )


def breach_risk(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """How likely each open critical occurrence within its SLA limit is to miss
    it: of the occurrences of the same scope closed by as_of that took at least
    as long as this one has so far, the share that took longer than its limit.

    Durations are counted per scope and whole minute.  The minutes that open
    occurrences ask about join them as rows of count 0, so one running total
    from the longest duration down answers all of them."""
    at_risk = open_critical(clean, critical, as_of).filter(F.col("sla_status") == WITHIN)
    past = clean.filter(F.col("closed_at") <= instant_lit(as_of)).select(
        "abrangencia", whole_minutes(F.col("opened_at"), F.col("closed_at")).alias("minutes"), F.lit(1).alias("n")
    )
    asked = at_risk.select(
        "abrangencia", F.explode(F.array(F.col("service_minutes"), F.col("sla_minutes") + 1)).alias("minutes"), F.lit(0).alias("n")
    )
    per_minute = past.unionByName(asked).groupBy("abrangencia", "minutes").agg(F.sum("n").alias("n"))
    longest_first = Window.partitionBy("abrangencia").orderBy(F.col("minutes").desc())
    lasted = per_minute.select(
        F.col("abrangencia").alias("scope"),
        "minutes",
        F.sum("n").over(longest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
    )

    def at_least(minutes, name):
        found = lasted.select("scope", F.col("minutes").alias(f"{name}_minutes"), F.col("n").alias(name))
        return found, F.col("abrangencia").eqNullSafe(F.col("scope")) & (minutes == F.col(f"{name}_minutes"))

    similar, same_time = at_least(F.col("service_minutes"), "n_similar")
    longer, past_limit = at_least(F.col("sla_minutes") + 1, "n_longer")
    return (
        at_risk.join(similar, same_time)
        .drop("scope")
        .join(longer, past_limit)
        .select(
            "occurrence_id",
            "conjunto",
            "regional",
            "abrangencia",
            "ci",
            "service_minutes",
            "sla_remaining",
            "n_similar",
            F.when(F.col("n_similar") > 0, F.col("n_longer") / F.col("n_similar")).alias("breach_risk"),
        )
    )
