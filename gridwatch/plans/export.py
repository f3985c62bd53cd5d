"""Exporting critical occurrences as a table partitioned by opening day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.operators.status import join_critical, with_service_time, with_sla

EXPORT_COLUMNS = [
    "occurrence_id",
    "conjunto",
    "regional",
    "abrangencia",
    "ci",
    "opened_at",
    "closed_at",
    "sla_minutes",
    "service_minutes",
    "sla_remaining",
    "sla_status",
    "opened_day",
]


def critical_export(clean: DataFrame, critical: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    occ = with_sla(with_service_time(join_critical(clean, critical), as_of))
    return occ.withColumn("opened_day", F.to_date("opened_at")).select(*EXPORT_COLUMNS)


def export_critical_occurrences(
    spark: SparkSession,
    clean: DataFrame,
    critical: DataFrame,
    as_of: dt.datetime | str,
    path: str,
) -> DataFrame:
    """Write the export partitioned by opened_day, replacing only the
    partitions written (dynamic partition overwrite), and return the table.

    Spark gathers each day's rows and splits a day that outgrows the advisory
    partition size, so a storm day is written by as many tasks as it needs."""
    rows = critical_export(clean, critical, as_of)
    (
        rows.hint("rebalance", F.col("opened_day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("opened_day")
        .parquet(path)
    )
    # The schema is given, as a table without rows has no file to take it from.
    return spark.read.schema(rows.schema).parquet(path)
