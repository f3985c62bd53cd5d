"""Every version of the criticality workbook, with its period of validity.

Under a root folder, `workbooks/run_id=<yyyyMMddHHmmss>` holds the set names
and flags of the version that came into force at that instant, and
`workbook_versions` one record per version.  The record is written last, so a
version that was only half stored doesn't exist, and storing a version again
replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwatch.functions import as_instant, instant_lit, run_id_of
from gridwatch.operators.criticality import normalised_matrix
from gridwatch.plans import store
from gridwatch.schemas import schema_of

ROWS = "workbooks"
VERSIONS = "workbook_versions"

_ROWS = schema_of("run_id string, conjunto string, critical boolean")
_VERSIONS = schema_of("run_id string, valid_from timestamp_ntz")


def store_version(spark: SparkSession, root: str, matrix: DataFrame, valid_from: dt.datetime | str) -> None:
    """Keep a workbook that is in force from an instant on: one row per set."""
    version = run_id_of(valid_from)
    rows = normalised_matrix(matrix).where(F.col("conjunto").isNotNull()).groupBy("conjunto").agg(F.bool_or("critical").alias("critical"))
    store.write_run_table(rows, root, ROWS, version)
    store.write_run_table(spark.createDataFrame([(version, as_instant(valid_from))], _VERSIONS), root, VERSIONS, version)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, valid_from, valid_to) of every version; the latest has no end."""
    # One row per version of a workbook that people edit by hand.
    following = Window.orderBy("valid_from")
    return store.read_table(spark, root, VERSIONS, _VERSIONS).withColumn("valid_to", F.lead("valid_from").over(following))


def critical_at_opening(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    """Occurrences whose set was critical in the version in force when they
    opened, and whether it is critical in the latest version too."""
    versions = read_versions(spark, root).orderBy("valid_from").collect()
    if not versions:
        return clean.select("occurrence_id", "conjunto", "opened_at", F.col("opened_at").alias("valid_from"), F.lit(True).alias("critical_now")).limit(0)
    begins = F.array(*[F.struct(instant_lit(v.valid_from).alias("valid_from"), F.lit(v.run_id).alias("run_id")) for v in versions])
    in_force = F.array_max(F.filter(begins, lambda v: v.valid_from <= F.col("opened_at")))
    critical = store.read_table(spark, root, ROWS, _ROWS).where("critical").select("run_id", "conjunto")
    now = critical.where(F.col("run_id") == versions[-1].run_id).select("conjunto", F.lit(True).alias("now"))
    return (
        clean.select("occurrence_id", "conjunto", "opened_at", in_force.alias("version"))
        .select("occurrence_id", "conjunto", "opened_at", "version.valid_from", "version.run_id")
        .join(critical, ["run_id", "conjunto"], "left_semi")
        .join(now, "conjunto", "left")
        .select("occurrence_id", "conjunto", "opened_at", "valid_from", F.coalesce("now", F.lit(False)).alias("critical_now"))
    )
