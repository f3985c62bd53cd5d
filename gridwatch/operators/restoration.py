"""How long outages last: survival curves and percentiles over any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.functions import epoch_seconds, exact_minutes, instant_lit, whole_minutes
from gridwatch.operators.status import with_service_time

# Size parameter of the daily quantile sketches: ranks are off by about 0.25 %.
SKETCH_SIZE = 2000

# Hours before an opening that tell how busy the crews are.
BUSY_HOURS = 3

# Learned occurrences that a group needs for an estimate of its own.
ENOUGH = 200


def restoration_curve(clean: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per scope, the chance that an outage is over after a number of minutes.

    This is the Kaplan-Meier estimate.  An occurrence still open at as_of
    counts as at risk up to its age, so long outages aren't left out for not
    having ended.  Durations are counted per scope and whole minute first; the
    windows see one row per distinct duration, however many occurrences."""
    rows = with_service_time(clean, as_of).where(F.col("service_minutes").isNotNull())
    over = F.coalesce(F.col("closed_at") <= instant_lit(as_of), F.lit(False))
    per_minute = rows.groupBy("abrangencia", F.col("service_minutes").alias("minutes")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(over).alias("n_restored")
    )
    longer = Window.partitionBy("abrangencia").orderBy(F.col("minutes").desc()).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("abrangencia").orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_minute.withColumn("n_at_risk", F.sum("n").over(longer))
        .where("n_restored > 0")
        .withColumn("share_restored", 1 - F.product(1 - F.col("n_restored") / F.col("n_at_risk")).over(shorter))
        .select("abrangencia", "minutes", "n_at_risk", "n_restored", "share_restored")
    )


def daily_restoration(clean: DataFrame) -> DataFrame:
    """A small summary of restoration minutes per closing day and regional:
    their number and a quantile sketch that merges with others."""
    closed = clean.where(F.col("closed_at").isNotNull())
    minutes = whole_minutes(F.col("opened_at"), F.col("closed_at"))
    return closed.groupBy(F.to_date("closed_at").alias("day"), "regional").agg(
        F.count(F.lit(1)).alias("n_closed"), F.kll_sketch_agg_bigint(minutes, SKETCH_SIZE).alias("sketch")
    )


def rolling_percentiles(daily: DataFrame, first: str, last: str, days: int = 28) -> DataFrame:
    """Percentiles of restoration minutes over the `days` days that end with
    each day from first to last, from the summaries of daily_restoration alone."""
    ends = F.sequence(F.greatest("day", F.lit(first).cast("date")), F.least(F.date_add("day", days - 1), F.lit(last).cast("date")))
    reached = (F.col("day") <= F.lit(last).cast("date")) & (F.date_add("day", days - 1) >= F.lit(first).cast("date"))
    merged = (
        daily.where(reached)
        .withColumn("period_end", F.explode(ends))
        .groupBy("period_end", "regional")
        .agg(F.sum("n_closed").alias("n_closed"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.select("period_end", "regional", "n_closed", *[quantile(q / 100).alias(f"p{q}") for q in (50, 90, 99)])


def _with_load(clean: DataFrame, known_until) -> DataFrame:
    """Add `load`: how many outages opened in the hours before each one,
    against what was usual at that hour of the day up to known_until, in powers of two."""
    hour = F.floor(epoch_seconds(F.col("opened_at")) / 3600)
    per_hour = clean.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    recent = per_hour.select(F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + BUSY_HOURS)).alias("hour"), "n").groupBy("hour").agg(F.sum("n").alias("recent"))
    last = F.floor(epoch_seconds(known_until) / 3600)
    usual = (
        recent.where(F.col("hour") <= last)
        .groupBy((F.col("hour") % 24).alias("of_day"))
        .agg((F.sum("recent") / (F.floor((F.max("hour") - F.min("hour")) / 24) + 1)).alias("usual"))
    )
    known = recent.withColumn("of_day", F.col("hour") % 24).join(usual, "of_day", "left")
    load = F.round(F.log2((F.col("recent") + 1) / (F.coalesce("usual", F.lit(0)) + 1))).cast("int")
    return clean.withColumn("hour", hour).join(known.select("hour", load.alias("load")), "hour", "left").drop("hour").fillna(0, ["load"])


def estimate_restoration(clean: DataFrame, learn_until: dt.datetime | str) -> DataFrame:
    """How long each occurrence opened after learn_until will probably take,
    from what was known when it opened.

    The estimate is the median of the occurrences closed by learn_until with
    the same scope that opened under a similar load: a storm makes every
    outage longer.  Where fewer than 200 were alike, the median of the same load
    counts, then that of all."""
    until = instant_lit(learn_until)
    rows = _with_load(clean, until).withColumn("actual_minutes", exact_minutes(F.col("opened_at"), F.col("closed_at")))
    learned = rows.where(F.col("closed_at") <= until)
    median = F.percentile_approx("actual_minutes", 0.5, 10_000)
    # One row for each scope and load, each load, and everything.
    groups = (
        learned.rollup("load", "abrangencia")
        .agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"), median.alias("median"))
        .where((F.col("n") >= ENOUGH) | (F.col("level") == 3))
    )
    alike = groups.where("level = 0").select(F.col("load").alias("load_a"), F.col("abrangencia").alias("scope"), F.col("median").alias("alike"))
    loaded = groups.where("level = 1").select("load", F.col("median").alias("loaded"))
    overall = groups.where("level = 3").select("median").first()
    return (
        rows.where(F.col("opened_at") > until)
        .join(alike, (F.col("load") == F.col("load_a")) & F.col("abrangencia").eqNullSafe(F.col("scope")), "left")
        .join(loaded, "load", "left")
        .select("occurrence_id", "actual_minutes", F.coalesce("alike", "loaded", F.lit(overall[0] if overall and overall[0] is not None else 0.0)).alias("estimated_minutes"))
    )
