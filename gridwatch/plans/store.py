"""The monitor's state folder.

Every run writes into its own partition, `run_id=<yyyyMMddHHmmss>`, of a few
Parquet tables under one root:

    root/staging     the run's extract, staged once so every step reads the same rows
    root/differing   the occurrence ids whose rows in the extract differ
    root/normalised  the normalised rows that decide what is rejected and what is open
    root/open        the critical occurrences open at the run's instant
    root/quarantine  rejected extract rows with their reason
    root/outbox      the run's alerts
    root/panorama    the run's panorama
    root/delta       the run's per-set change against the previous good run
    root/breakdown   the run's open occurrences by set, regional and scope
    root/runs        one run record per committed run
    root/receipts    delivery receipts, one `call_id=` partition per delivery call

A run exists only once its run record is written, and the record is written
last.  Writing a run's partition replaces it, so a retried run leaves one copy
of everything.  Readers select runs with partition filters, so Spark prunes
the other runs' files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwatch import schemas
from gridwatch.functions import as_instant, instant_lit

STAGING = "staging"
DIFFERING = "differing"
NORMALISED = "normalised"
OPEN = "open"
QUARANTINE = "quarantine"
OUTBOX = "outbox"
PANORAMA = "panorama"
RUNS = "runs"
DELTA = "delta"
BREAKDOWN = "breakdown"
RECEIPTS = "receipts"

OK = "OK"
SOURCE_UNAVAILABLE = "SOURCE_UNAVAILABLE"


def with_run_id(schema: T.StructType) -> T.StructType:
    if "run_id" in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])


def table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def run_dir(root: str, table: str, run_id: str) -> str:
    return f"{table_dir(root, table)}/run_id={run_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def write_run_table(df: DataFrame, root: str, table: str, run_id: str) -> None:
    """Replace one run's partition of a table.  An empty frame still leaves
    a readable, empty partition."""
    df.drop("run_id").write.mode("overwrite").parquet(run_dir(root, table, run_id))


def keep_run_table(df: DataFrame, root: str, table: str, run_id: str) -> DataFrame:
    """Write one run's rows and return a frame that reads them back, so that
    several steps share them and a lost executor costs none of them."""
    write_run_table(df, root, table, run_id)
    return df.sparkSession.read.schema(df.schema).parquet(run_dir(root, table, run_id))


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All runs of a table, run_id as a string partition column, in schema order."""
    full = with_run_id(schema)
    path = table_dir(root, table)
    if not path_exists(spark, path):
        return empty(spark, full).select(*schema.fieldNames())
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def read_run_table(
    spark: SparkSession, root: str, table: str, schema: T.StructType, run_id: str
) -> DataFrame:
    """One run's rows, with the run_id column dropped when the schema lacks it."""
    path = run_dir(root, table, run_id)
    if not path_exists(spark, path):
        return empty(spark, schema)
    stored = T.StructType([f for f in schema.fields if f.name != "run_id"])
    return spark.read.schema(stored).parquet(path).withColumn("run_id", F.lit(run_id)).select(*schema.fieldNames())


# Panorama ------------------------------------------------------------------


def write_panorama(panorama: DataFrame, root: str, run_id: str) -> None:
    write_run_table(panorama.select(*schemas.PANORAMA.fieldNames()), root, PANORAMA, run_id)


def read_panorama(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return read_run_table(spark, root, PANORAMA, schemas.PANORAMA, run_id)


def write_delta(delta: DataFrame, root: str, run_id: str) -> None:
    write_run_table(delta.select(*schemas.DELTA.fieldNames()), root, DELTA, run_id)


def read_delta(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return read_run_table(spark, root, DELTA, schemas.DELTA, run_id)


def write_breakdown(breakdown: DataFrame, root: str, run_id: str) -> None:
    write_run_table(breakdown.select(*schemas.BREAKDOWN.fieldNames()), root, BREAKDOWN, run_id)


def read_breakdown(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return read_run_table(spark, root, BREAKDOWN, schemas.BREAKDOWN, run_id)


# Outbox --------------------------------------------------------------------


def write_alerts(alerts: DataFrame, root: str, run_id: str) -> None:
    write_run_table(alerts.select(*schemas.ALERTS.fieldNames()), root, OUTBOX, run_id)


def read_outbox(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    if run_id is None:
        return read_table(spark, root, OUTBOX, schemas.ALERTS)
    return read_run_table(spark, root, OUTBOX, schemas.ALERTS, run_id)


# Run records ---------------------------------------------------------------

def failure(exc: Exception) -> str:
    """What is kept of an error: its class and, if there is one, its SQL state.
    Messages can hold connection strings, so they are never stored."""
    state = getattr(exc, "getSqlState", lambda: None)()
    return f"{type(exc).__name__} (SQLSTATE {state})" if state else type(exc).__name__


def record_run(
    spark: SparkSession,
    root: str,
    run_id: str,
    as_of: dt.datetime | str,
    status: str,
    n_extracted: int | None = None,
    n_rejected: int | None = None,
    n_open: int | None = None,
    n_alerts: int | None = None,
    error: str | None = None,
) -> None:
    """Write the run record, which commits the run."""
    row = (run_id, as_instant(as_of), status, n_extracted, n_rejected, n_open, n_alerts, error)
    df = spark.createDataFrame([row], schemas.RUNS)
    write_run_table(df, root, RUNS, run_id)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run table: one row per committed run."""
    return read_table(spark, root, RUNS, schemas.RUNS)


def committed_run(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether the run's record has been written (its write job committed)."""
    return path_exists(spark, f"{run_dir(root, RUNS, run_id)}/_SUCCESS")


def previous_good_run(spark: SparkSession, root: str, as_of: dt.datetime | str) -> str | None:
    """run_id of the latest OK run strictly before as_of, if any."""
    rows = (
        read_runs(spark, root)
        .filter((F.col("status") == OK) & (F.col("as_of") < instant_lit(as_of)))
        .orderBy(F.col("as_of").desc())
        .select("run_id")
        .limit(1)
        .collect()
    )
    return rows[0]["run_id"] if rows else None


def previous_panorama(spark: SparkSession, root: str, as_of: dt.datetime | str) -> DataFrame:
    """The panorama stored by the latest OK run before as_of; no rows when
    there is none."""
    run_id = previous_good_run(spark, root, as_of)
    if run_id is None:
        return empty(spark, schemas.PANORAMA)
    return read_panorama(spark, root, run_id)


# Receipts ------------------------------------------------------------------


def read_receipts(spark: SparkSession, root: str) -> DataFrame:
    path = table_dir(root, RECEIPTS)
    if not path_exists(spark, path):
        return empty(spark, schemas.RECEIPTS)
    return spark.read.schema(schemas.RECEIPTS).parquet(path)

