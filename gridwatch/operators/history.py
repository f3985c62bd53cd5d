"""Whole-period views of critical sets: history at ticks, rising streaks,
concurrency peaks, outage episodes and repeat offenders.

All of them avoid windows that span a whole set: per-set work is either
pre-aggregated to one row per (set, tick) or computed with the two-level
running totals of `gridwatch.functions.scan`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.functions import as_instant, epoch_micros, from_epoch_seconds
from gridwatch.functions.scan import running
from gridwatch.operators.panorama import trend_of
from gridwatch.operators.status import join_critical

def _open_end():
    """Latest representable wall-clock time, standing for "still open"."""
    return F.expr("TIMESTAMP_NTZ '9999-12-31 23:59:59'")


def _tick_rows(
    clean: DataFrame, critical: DataFrame, start, end, step: dt.timedelta
) -> tuple[DataFrame, int]:
    """Per set, one row per tick at which its open count changes: (conjunto, k, n_open)."""
    start, end = as_instant(start), as_instant(end)
    step_s = int(step.total_seconds())
    last_k = int((end - start).total_seconds() // step_s)
    t0 = int((start - dt.datetime(1970, 1, 1)).total_seconds())
    occ = join_critical(clean, critical)

    def first_tick(col):
        # First tick at or after the instant, counted from `start`.
        return F.greatest(F.lit(0), F.ceil((epoch_micros(col) - F.lit(t0 * 1_000_000)) / F.lit(step_s * 1_000_000)))

    changes = occ.select("conjunto", first_tick(F.col("opened_at")).alias("k"), F.lit(1).alias("d")).unionByName(
        occ.filter(F.col("closed_at").isNotNull()).select(
            "conjunto", first_tick(F.col("closed_at")).alias("k"), F.lit(-1).alias("d")
        )
    )
    per_tick = changes.filter(F.col("k") <= last_k).groupBy("conjunto", "k").agg(F.sum("d").alias("d"))
    # Bounded by the number of ticks per set: the rows are already aggregated.
    w = Window.partitionBy("conjunto").orderBy("k")
    counted = per_tick.select(
        "conjunto",
        "k",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n_open"),
        F.coalesce(F.lead("k").over(w), F.lit(last_k + 1)).alias("next_k"),
    ).withColumn("before", F.coalesce(F.lag("n_open").over(w), F.lit(0)))
    return counted, t0


def history_ticks(
    clean: DataFrame,
    critical: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    step: dt.timedelta = dt.timedelta(hours=12),
) -> DataFrame:
    """Rows (conjunto, k, as_of, prev_open, n_open, delta, trend) for every tick
    at which either count is above 0."""
    counted, t0 = _tick_rows(clean, critical, start, end, step)
    step_s = int(step.total_seconds())
    # A segment of constant count covers ticks k .. next_k - 1; a zero
    # segment only contributes its first tick (when the count just fell).
    last = F.when(F.col("n_open") > 0, F.col("next_k") - 1).otherwise(F.col("k"))
    expanded = counted.select(
        "conjunto", "k", "n_open", "before", F.explode(F.sequence(F.col("k"), last)).alias("tick")
    )
    prev_open = F.when(F.col("tick") == F.col("k"), F.col("before")).otherwise(F.col("n_open"))
    rows = expanded.select(
        "conjunto",
        F.col("tick").alias("k"),
        prev_open.cast("bigint").alias("prev_open"),
        F.col("n_open").cast("bigint").alias("n_open"),
    ).filter((F.col("prev_open") > 0) | (F.col("n_open") > 0))
    return rows.select(
        "k",
        from_epoch_seconds(F.lit(t0) + F.col("k") * F.lit(step_s)).alias("as_of"),
        "conjunto",
        "prev_open",
        "n_open",
        (F.col("n_open") - F.col("prev_open")).alias("delta"),
        trend_of(F.col("prev_open"), F.col("n_open")).alias("trend"),
    )


def panorama_history(
    clean: DataFrame,
    critical: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    step: dt.timedelta = dt.timedelta(hours=12),
) -> DataFrame:
    """Each critical set's open count and change at every tick from start to
    end inclusive, in one job."""
    return history_ticks(clean, critical, start, end, step).drop("k")


def trend_streaks(history: DataFrame, min_ticks: int = 3) -> DataFrame:
    """Maximal runs of consecutive ticks with a positive delta, of at least
    `min_ticks` ticks.  Needs the tick index `k` of `history_ticks`."""
    rising = history.filter(F.col("delta") > 0)
    w = Window.partitionBy("conjunto").orderBy("k")
    islands = rising.withColumn("island", F.col("k") - F.row_number().over(w))
    return (
        islands.groupBy("conjunto", "island")
        .agg(
            F.min("as_of").alias("streak_start"),
            F.max("as_of").alias("streak_end"),
            F.count(F.lit(1)).alias("n_ticks"),
            F.sum("delta").alias("total_rise"),
            F.max("n_open").alias("peak_open"),
        )
        .filter(F.col("n_ticks") >= min_ticks)
        .drop("island")
    )


def concurrent_peak(crit_occ: DataFrame) -> DataFrame:
    """Each set's largest number of simultaneously open occurrences over
    [opened_at, closed_at), and the earliest instant it is reached."""
    events = crit_occ.select("conjunto", F.col("opened_at").alias("t"), F.lit(1).alias("d")).unionByName(
        crit_occ.filter(F.col("closed_at").isNotNull()).select(
            "conjunto", F.col("closed_at").alias("t"), F.lit(-1).alias("d")
        )
    )
    per_instant = events.groupBy("conjunto", "t").agg(F.sum("d").alias("d"))
    counts = running(per_instant, ["conjunto"], "t", "d", "n")
    best = counts.groupBy("conjunto").agg(
        F.max("n").alias("peak_open"),
        F.min_by("t", F.struct((-F.col("n")).alias("neg"), F.col("t"))).alias("at"),
    )
    return best.select(
        "conjunto",
        F.col("peak_open").cast("bigint").alias("peak_open"),
        F.when(F.col("peak_open") > 0, F.col("at")).alias("peak_at"),
    )


def outage_episodes(crit_occ: DataFrame) -> DataFrame:
    """Merge each set's occurrences whose spans [opened_at, closed_at] overlap
    or touch, transitively, into episodes.

    Occurrences that open at the same instant touch, so they are aggregated to
    one row per set and instant first; a storm hour of a busy set then costs
    its windows at most one row per instant."""
    ci = F.coalesce(F.col("ci"), F.lit(0))
    opened = crit_occ.groupBy("conjunto", "opened_at").agg(
        F.max(F.coalesce(F.col("closed_at"), _open_end())).alias("end"),
        F.max("closed_at").alias("closed_at"),
        F.count_if(F.col("closed_at").isNull()).alias("n_unclosed"),
        F.count(F.lit(1)).alias("n"),
        F.sum(ci).alias("ci_total"),
        F.max(ci).alias("ci_peak"),
    )
    # Latest end among the occurrences that opened before this instant.
    reach = running(opened, ["conjunto"], "opened_at", "end", "reach", how="max", inclusive=False)
    starts = reach.withColumn(
        "start_mark",
        F.when(F.col("reach").isNull() | (F.col("opened_at") > F.col("reach")), F.col("opened_at")),
    )
    # Each occurrence belongs to the latest episode start at or before it.
    member = running(starts, ["conjunto"], "opened_at", "start_mark", "episode_start", how="max")
    return member.groupBy("conjunto", "episode_start").agg(
        F.when(F.sum("n_unclosed") == 0, F.max("closed_at")).alias("episode_end"),
        F.sum("n").alias("n_occurrences"),
        F.sum("ci_total").alias("ci_total"),
        F.max("ci_peak").cast("bigint").alias("ci_peak"),
    )


def repeat_offenders(crit_occ: DataFrame, threshold: int = 20, days: int = 7) -> DataFrame:
    """Sets with at least `threshold` openings within some `days`-day window
    (t - days, t] ending at one of their openings.

    Openings are counted per set and instant.  They count from that instant on
    and no longer once `days` days have passed, so a running total gives the
    openings in the window, at a cost that doesn't depend on how many it holds."""
    opened = crit_occ.groupBy("conjunto", F.col("opened_at").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    steps = F.array(
        F.struct("t", F.col("n").alias("d"), F.lit(True).alias("opening")),
        F.struct(F.timestamp_add("DAY", F.lit(days), F.col("t")).alias("t"), (-F.col("n")).alias("d"), F.lit(False).alias("opening")),
    )
    per_instant = (
        opened.select("conjunto", F.inline(steps)).groupBy("conjunto", "t").agg(F.sum("d").alias("d"), F.max("opening").alias("opening"))
    )
    counted = running(per_instant, ["conjunto"], "t", "d", "in_window").filter("opening")
    return (
        counted.groupBy("conjunto")
        .agg(
            F.max("in_window").cast("bigint").alias("max_in_7_days"),
            F.min(F.when(F.col("in_window") >= threshold, F.col("t"))).alias("first_reached_at"),
        )
        .filter(F.col("max_in_7_days") >= threshold)
    )


def regional_open_timeline(
    clean: DataFrame,
    critical: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    step: dt.timedelta = dt.timedelta(hours=12),
) -> DataFrame:
    """Open critical occurrences and their customers per regional at every
    tick from start to end inclusive; ticks with none open have no row.

    As in the history, each occurrence adds its count and CI at the first tick
    at or after its opening and removes them at the first tick at or after its
    closing, so the per-regional window runs over aggregated ticks only."""
    start, end = as_instant(start), as_instant(end)
    step_s = int(step.total_seconds())
    last_k = int((end - start).total_seconds() // step_s)
    t0 = int((start - dt.datetime(1970, 1, 1)).total_seconds())
    occ = join_critical(clean, critical)
    ci = F.coalesce(F.col("ci"), F.lit(0))

    def first_tick(col):
        return F.greatest(F.lit(0), F.ceil((epoch_micros(col) - F.lit(t0 * 1_000_000)) / F.lit(step_s * 1_000_000)))

    changes = occ.select(
        "regional", first_tick(F.col("opened_at")).alias("k"), F.lit(1).alias("d"), ci.alias("c")
    ).unionByName(
        occ.filter(F.col("closed_at").isNotNull()).select(
            "regional", first_tick(F.col("closed_at")).alias("k"), F.lit(-1).alias("d"), (-ci).alias("c")
        )
    )
    per_tick = changes.filter(F.col("k") <= last_k).groupBy("regional", "k").agg(
        F.sum("d").alias("d"), F.sum("c").alias("c")
    )
    w = Window.partitionBy("regional").orderBy("k")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    counted = per_tick.select(
        "regional",
        "k",
        F.sum("d").over(upto).alias("n_open"),
        F.sum("c").over(upto).alias("ci_open"),
        F.coalesce(F.lead("k").over(w), F.lit(last_k + 1)).alias("next_k"),
    ).filter(F.col("n_open") > 0)
    expanded = counted.select(
        "regional", "n_open", "ci_open", F.explode(F.sequence(F.col("k"), F.col("next_k") - 1)).alias("tick")
    )
    return expanded.select(
        from_epoch_seconds(F.lit(t0) + F.col("tick") * F.lit(step_s)).alias("as_of"),
        "regional",
        F.col("n_open").cast("bigint").alias("n_open"),
        F.col("ci_open").cast("bigint").alias("ci_open"),
    )


def unusual_load(
    clean: DataFrame, critical: DataFrame, start: dt.datetime | str, end: dt.datetime | str, times: int = 3
) -> DataFrame:
    """Hours at which a critical set had far more open occurrences than is
    normal for it at that hour of the week.

    normal is the median of the set's open count at the same hour of every
    week from start to end, and spread the median distance from it; an hour
    stands out if it lies more than `times` spreads (of at least 1) above.
    Hours with nothing open have no row in the history.  They are added as
    zeros to the short list of counts per set and hour of the week."""
    start, end = as_instant(start), as_instant(end)
    n_hours = int((end - start).total_seconds() // 3600) + 1
    hour = F.col("k") % 168
    weekly = (
        history_ticks(clean, critical, start, end, dt.timedelta(hours=1))
        .where("n_open > 0")
        .groupBy("conjunto", hour.alias("hour"))
        .agg(F.collect_list(F.struct("as_of", "n_open")).alias("hours"))
        .withColumn("n_weeks", F.ceil((F.lit(n_hours) - F.col("hour")) / 168).cast("int"))
    )

    def every_week(values, other):
        # In order, with `other` for each week in which nothing was open.
        return F.array_sort(F.concat(values, F.array_repeat(other, F.col("n_weeks") - F.size("hours"))))

    def middle(name):
        low, high = F.floor((F.col("n_weeks") - 1) / 2).cast("int"), F.floor(F.col("n_weeks") / 2).cast("int")
        return (F.get(name, low) + F.get(name, high)) / 2.0

    counts = F.transform("hours", lambda h: h.n_open.cast("double"))
    normal = weekly.withColumn("sorted", every_week(counts, F.lit(0.0))).withColumn("normal", middle("sorted"))
    away = F.transform("hours", lambda h: F.abs(h.n_open - F.col("normal")))
    known = normal.withColumn("sorted", every_week(away, F.col("normal"))).withColumn("spread", middle("sorted"))
    return (
        known.select("conjunto", "normal", "spread", F.inline("hours"))
        .where(F.col("n_open") - F.col("normal") > times * F.greatest("spread", F.lit(1.0)))
        .select("conjunto", "as_of", "n_open", "normal", "spread")
    )
