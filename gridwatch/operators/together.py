"""Sets that tend to be out at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import epoch_micros
from gridwatch.functions.scan import running

_DAY = 86_400_000_000

# Spans of one regional and day that a task compares with the day's others.
TOGETHER = 1000


def out_spans(occ: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, low, high): the times, in microseconds, during which at least one
    closed occurrence of a key lasted; spans that touch are one."""
    spans = occ.where(F.col("closed_at") > F.col("opened_at")).groupBy(*keys, "opened_at").agg(F.max("closed_at").alias("end"))
    reach = running(spans, keys, "opened_at", "end", "reach", how="max", inclusive=False)
    fresh = F.when(F.col("reach").isNull() | (F.col("opened_at") > F.col("reach")), F.col("opened_at"))
    member = running(reach.withColumn("fresh", fresh), keys, "opened_at", "fresh", "start", how="max")
    return member.groupBy(*keys, "start").agg(F.max("end").alias("end")).select(
        *keys, epoch_micros(F.col("start")).alias("low"), epoch_micros(F.col("end")).alias("high")
    )


def sets_failing_together(occ: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Pairs of sets in one regional that were out at the same time: how often,
    for how long, and as a share of the time in which either was out.

    Occurrences without a regional or a closing are left out.  Spans meet by
    regional and day, and a pair of spans counts on the day on which the later
    one starts.  The spans of a busy day are dealt to several tasks on one side
    and copied to each of them on the other."""
    spans = out_spans(occ.where(F.col("regional").isNotNull()), ["regional", "conjunto"])
    days = F.sequence(F.floor(F.col("low") / _DAY), F.floor((F.col("high") - 1) / _DAY))
    daily = spans.withColumn("day", F.explode(days))
    busy = daily.groupBy("regional", "day").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("parts"))
    dealt = daily.join(busy, ["regional", "day"])
    some = dealt.select("regional", "day", F.pmod(F.xxhash64("conjunto"), "parts").cast("int").alias("part"), F.col("conjunto").alias("set_a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    others = dealt.select("regional", "day", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("conjunto").alias("set_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    start = F.greatest("low_a", "low_b")
    both = (
        some.join(others, ["regional", "day", "part"])
        .where((F.col("set_a") < F.col("set_b")) & (start < F.least("high_a", "high_b")) & (F.floor(start / _DAY) == F.col("day")))
        .groupBy("regional", "set_a", "set_b")
        .agg(F.count(F.lit(1)).alias("n_overlaps"), F.sum(F.least("high_a", "high_b") - start).alias("together"))
    )
    total = spans.groupBy("regional", "conjunto").agg(F.sum(F.col("high") - F.col("low")).alias("total"))
    for side in ("a", "b"):
        both = both.join(total.select("regional", F.col("conjunto").alias(f"set_{side}"), F.col("total").alias(f"total_{side}")), ["regional", f"set_{side}"])
    return both.select(
        "regional",
        "set_a",
        "set_b",
        "n_overlaps",
        (F.col("together") / 60_000_000).alias("minutes_together"),
        (F.col("together") / (F.col("total_a") + F.col("total_b") - F.col("together"))).alias("overlap_share"),
    )
