"""The occurrence change feed: deriving it from the extract, de-duplicating
it, and reconciling it with the extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.functions import as_instant, epoch_micros, from_epoch_seconds, set_name
from gridwatch.functions.scan import running


def derive_change_feed(clean: DataFrame) -> DataFrame:
    """One opening (+1 at opened_at) per occurrence and one closing (-1 at
    closed_at) per closed occurrence."""
    opening = clean.select("occurrence_id", "conjunto", F.lit(1).alias("sign"), "ci", F.col("opened_at").alias("event_ts"))
    closing = clean.filter(F.col("closed_at").isNotNull()).select(
        "occurrence_id", "conjunto", F.lit(-1).alias("sign"), "ci", F.col("closed_at").alias("event_ts")
    )
    return opening.unionByName(closing)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once, with its set name normalised.  Copies of a change
    are identical in every column, so an exact distinct (hash aggregation
    with map-side partial aggregation) removes them."""
    return changes.distinct().withColumn("conjunto", set_name(F.col("conjunto")))


_ISSUES = [
    "CI",
    "CLOSE_TIME",
    "MISSING_CLOSING",
    "MISSING_IN_EXTRACT",
    "MISSING_OPENING",
    "OPEN_TIME",
    "SET",
    "UNEXPECTED_CLOSING",
]


def reconcile_feed(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Incidents on which the change feed and the extract disagree, with the
    sorted list of issues."""
    extract = clean.select(
        "occurrence_id",
        F.col("conjunto").alias("x_set"),
        F.col("ci").alias("x_ci"),
        "opened_at",
        "closed_at",
        F.lit(True).alias("in_extract"),
    )
    # Redelivered copies stay: every check asks only whether some change fails it.
    feed = changes.select("occurrence_id", "change_id", set_name(F.col("conjunto")).alias("conjunto"), "sign", "ci", "event_ts")
    both = feed.join(extract, "occurrence_id", "full")
    has_change = F.col("change_id").isNotNull()
    per = both.groupBy("occurrence_id").agg(
        F.max(F.coalesce(F.col("in_extract"), F.lit(False))).alias("in_extract"),
        F.max(F.col("closed_at").isNotNull()).alias("closed_in_extract"),
        F.count_if(F.col("sign") == 1).alias("n_open"),
        F.count_if(F.col("sign") == -1).alias("n_close"),
        F.count_if((F.col("sign") == 1) & (F.col("event_ts") != F.col("opened_at"))).alias("open_diff"),
        F.count_if((F.col("sign") == -1) & (F.col("event_ts") != F.col("closed_at"))).alias("close_diff"),
        F.count_if(F.col("conjunto").isNotNull() & F.col("x_set").isNotNull() & (F.col("conjunto") != F.col("x_set"))).alias(
            "set_diff"
        ),
        F.count_if(has_change & F.col("in_extract") & ~F.col("ci").eqNullSafe(F.col("x_ci"))).alias("ci_diff"),
    )
    ix = F.col("in_extract")
    checks = {
        "CI": F.col("ci_diff") > 0,
        "CLOSE_TIME": F.col("close_diff") > 0,
        "MISSING_CLOSING": ix & F.col("closed_in_extract") & (F.col("n_close") == 0),
        "MISSING_IN_EXTRACT": ~ix,
        "MISSING_OPENING": ix & (F.col("n_open") == 0),
        "OPEN_TIME": F.col("open_diff") > 0,
        "SET": F.col("set_diff") > 0,
        "UNEXPECTED_CLOSING": ix & ~F.coalesce(F.col("closed_in_extract"), F.lit(False)) & (F.col("n_close") > 0),
    }
    issues = F.filter(F.array(*[F.when(checks[name], F.lit(name)) for name in _ISSUES]), lambda x: x.isNotNull())
    return per.select("occurrence_id", issues.alias("issues")).filter(F.size("issues") > 0)


def set_sessions(changes: DataFrame, gap_minutes: int = 30, min_changes: int = 5) -> DataFrame:
    """Bursts of activity per set: maximal runs of changes, in event-time
    order, each less than `gap_minutes` after the one before; sessions of at
    least `min_changes` changes.  Changes with no set are left out.

    Changes at one instant always share a session, so they are counted per set
    and instant first.  The previous instant of each and the start of its
    session are running maxima, computed with the two-level scan so that a busy
    set is spread over many tasks."""
    instants = (
        changes.filter(F.col("conjunto").isNotNull())
        .groupBy("conjunto", "event_ts")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.count_if(F.col("sign") == 1).alias("n_openings"))
    )
    before = running(instants, ["conjunto"], "event_ts", "event_ts", "prev_ts", how="max", inclusive=False)
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("event_ts"))
    marked = before.withColumn(
        "start_mark", F.when(F.col("prev_ts").isNull() | (gap >= gap_minutes * 60_000_000), F.col("event_ts"))
    )
    member = running(marked, ["conjunto"], "event_ts", "start_mark", "session_start", how="max")
    return (
        member.groupBy("conjunto", "session_start")
        .agg(
            F.max("event_ts").alias("session_end"),
            F.sum("n_changes").alias("n_changes"),
            F.sum("n_openings").alias("n_openings"),
        )
        .filter(F.col("n_changes") >= min_changes)
        .select("conjunto", "session_start", "session_end", "n_changes", "n_openings")
    )


def restate_panoramas(
    changes: DataFrame, critical: DataFrame, start: dt.datetime | str, end: dt.datetime | str, step: dt.timedelta
) -> DataFrame:
    """Where monitoring was wrong at the time: the ticks from start to end
    inclusive at which a critical set's open count or CI, by the changes
    received until then, differs from that by all changes known now.

    A change counts from the first tick at or after its event, and was known
    from the first tick at or after its receipt too.  Both are summed per set
    and tick before the running totals, so a window holds one row per tick."""
    start, end = as_instant(start), as_instant(end)
    step_s = int(step.total_seconds())
    last = int((end - start).total_seconds() // step_s)
    t0 = int((start - dt.datetime(1970, 1, 1)).total_seconds())

    def tick(col):
        return F.greatest(F.lit(0), F.ceil((epoch_micros(col) - F.lit(t0 * 1_000_000)) / F.lit(step_s * 1_000_000)))

    named = distinct_changes(changes).join(critical, "conjunto", "left_semi").filter(F.col("event_ts").isNotNull())
    ci, none = F.col("sign") * F.coalesce(F.col("ci"), F.lit(0)), F.lit(0)

    def counted(at, known_open, actual_open, known_ci, actual_ci):
        return F.struct(
            tick(at).alias("k"),
            known_open.alias("known_open"),
            actual_open.alias("actual_open"),
            known_ci.alias("known_ci"),
            actual_ci.alias("actual_ci"),
        )

    effects = F.array(
        counted(F.col("event_ts"), none, F.col("sign"), none.cast("bigint"), ci),
        counted(F.greatest("event_ts", "ingested_at"), F.col("sign"), none, ci, none.cast("bigint")),
    )
    figures = ["known_open", "actual_open", "known_ci", "actual_ci"]
    per_tick = (
        named.select("conjunto", F.inline(effects))
        .filter(F.col("k") <= last)
        .groupBy("conjunto", "k")
        .agg(*[F.sum(c).alias(c) for c in figures])
    )
    w = Window.partitionBy("conjunto").orderBy("k")
    totals = per_tick.select(
        "conjunto",
        "k",
        F.coalesce(F.lead("k").over(w), F.lit(last + 1)).alias("next_k"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in figures],
    )
    wrong = totals.filter((F.col("known_open") != F.col("actual_open")) | (F.col("known_ci") != F.col("actual_ci")))
    return wrong.select("*", F.explode(F.sequence(F.col("k"), F.col("next_k") - 1)).alias("tick")).select(
        from_epoch_seconds(F.lit(t0) + F.col("tick") * F.lit(step_s)).alias("as_of"), "conjunto", *figures
    )
