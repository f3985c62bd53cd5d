"""A current status table per critical set, upserted from each run's delta.

The table has one row per set ever reported, so it is bounded by the number
of sets.  Each upsert writes a new version directory and returns its path;
the previous version is never rewritten in place, so a failed upsert leaves
the last good version intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gridwatch.functions import instant_lit
from gridwatch.schemas import schema_of

STATUS = schema_of("conjunto string, n_open bigint, trend string, last_change_at timestamp_ntz")


def upsert_set_status(
    spark: SparkSession,
    current: str | None,
    delta: DataFrame,
    as_of: dt.datetime | str,
    target: str,
) -> str:
    """Merge a run's delta rows into the status table at `current` (None when
    there is none yet) and write the result to `target`."""
    old = (
        spark.read.schema(STATUS).parquet(current)
        if current
        else spark.createDataFrame([], STATUS)
    )
    new = delta.select(
        "conjunto",
        F.col("n_open").alias("new_open"),
        F.col("trend").alias("new_trend"),
        F.lit(True).alias("in_delta"),
    )
    merged = old.join(new, "conjunto", "full")
    changed = F.col("in_delta") & (F.col("new_trend") != "SAME")
    merged.select(
        "conjunto",
        F.when(F.col("in_delta"), F.col("new_open")).otherwise(F.col("n_open")).alias("n_open"),
        F.when(F.col("in_delta"), F.col("new_trend")).otherwise(F.col("trend")).alias("trend"),
        F.when(changed, instant_lit(as_of)).otherwise(F.col("last_change_at")).alias("last_change_at"),
    ).write.mode("overwrite").parquet(target)
    return target
