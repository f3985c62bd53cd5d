"""Running totals per key that stay balanced when one key is very large.

A window `partitionBy(key).orderBy(time)` sends all of a key's rows to one
task, and one set can carry a large share of all occurrences.  The running
total is computed in two levels instead:

1. rows are cut into time buckets per key, and each bucket computes its own
   running total with a window over (key, bucket);
2. each bucket's total is aggregated (one row per key and bucket), and an
   exclusive running total over the buckets of each key gives the offset
   every row adds to its local value.

Sum and max are associative, so the result equals the single-window one.
A task holds at most one key's rows of one bucket, and the second level
holds one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.functions.time import epoch_seconds

_AGG = {"sum": F.sum, "max": F.max}


def running(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str | Column,
    out: str,
    how: str = "sum",
    tiebreak: Sequence[str | Column] = (),
    inclusive: bool = True,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add `out`: the running `how` of `value` per `keys`, in order of
    (`time_col`, *tiebreak), over the rows up to and including the current
    one (or strictly before it when `inclusive` is false).

    The order must be total within a key for the result to be deterministic.
    Missing values count as nothing: a sum over no rows is 0, a max is null.
    """
    agg = _AGG[how]
    value = F.col(value) if isinstance(value, str) else value
    bucketed = df.withColumn("_bucket", F.floor(epoch_seconds(F.col(time_col)) / bucket_seconds)).withColumn(
        "_value", value
    )
    last = Window.currentRow if inclusive else -1
    local_w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_col, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, last)
    )
    local = bucketed.withColumn("_local", agg("_value").over(local_w))
    before_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(agg("_value").alias("_total"))
        .select(*keys, "_bucket", agg("_total").over(before_w).alias("_offset"))
    )
    joined = local.join(offsets, [*keys, "_bucket"])
    if how == "sum":
        result = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        result = F.greatest(F.col("_offset"), F.col("_local"))
    return joined.withColumn(out, result).drop("_bucket", "_value", "_local", "_offset")


def rank_descending(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add `out`: 1 plus the number of rows with a larger `value` (a whole
    number from 0 on, without nulls); rows with equal values share a rank.

    Values are counted once each and dealt to ranges that widen with the
    value.  Every range ranks its own values, and the totals of the ranges
    above it, one row per range, give the offset: no task sees all rows."""
    span = F.floor(F.log2(F.col(value) + 1.0) * 16)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_span", span)
    larger = Window.partitionBy("_span").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("_span").agg(F.sum("_n").alias("_total")).select("_span", F.sum("_total").over(above).alias("_offset"))
    ranks = (
        counts.withColumn("_before", F.sum("_n").over(larger))
        .join(offsets, "_span")
        .select(value, (1 + F.coalesce("_before", F.lit(0)) + F.coalesce("_offset", F.lit(0))).alias(out))
    )
    return df.join(ranks, value)
