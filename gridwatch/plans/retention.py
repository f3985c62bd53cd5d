"""Freeing the state folder of what no later run needs.

Expiring touches committed runs only, and of these the panoramas that no later
run compares with and the alerts that were delivered.  A run's partition is
replaced by what is left of it; run records and receipts stay, so an expired
run remains committed.

It can stop at any point and be repeated.  What stays of a run's alerts is
first written to `expired/` beside the outbox, then put in the place of the
old partition.  If that was interrupted, the next call takes it from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.functions import instant_lit
from gridwatch.plans import store

EXPIRED = "expired"


def _complete(spark: SparkSession, root: str, table: str, run_id: str) -> bool:
    return store.path_exists(spark, f"{store.run_dir(root, table, run_id)}/_SUCCESS")


def has_panorama(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether the run's panorama is still stored; it may have no rows."""
    return _complete(spark, root, store.PANORAMA, run_id) and not _complete(spark, f"{root}/{EXPIRED}", store.PANORAMA, run_id)


def _drop_panorama(spark: SparkSession, root: str, run_id: str) -> None:
    if has_panorama(spark, root, run_id):
        none = store.empty(spark, schemas.PANORAMA)
        # The mark comes first: an emptied panorama must never pass for a run without open occurrences.
        store.write_panorama(none, f"{root}/{EXPIRED}", run_id)
        store.write_panorama(none, root, run_id)


def _drop_delivered(spark: SparkSession, root: str, run_id: str) -> None:
    aside = f"{root}/{EXPIRED}"
    if _complete(spark, root, store.OUTBOX, run_id):
        delivered = store.read_receipts(spark, root).where("delivered").select("alert_id")
        alerts = store.read_outbox(spark, root, run_id)
        if alerts.join(delivered, "alert_id", "left_semi").isEmpty():
            return
        store.write_alerts(alerts.join(delivered, "alert_id", "left_anti"), aside, run_id)
    if _complete(spark, aside, store.OUTBOX, run_id):
        store.write_alerts(store.read_outbox(spark, aside, run_id), root, run_id)


def expire_state(
    spark: SparkSession, root: str, before: dt.datetime | str, after_run: Callable[[str], None] | None = None
) -> DataFrame:
    """Expire what belongs to runs before an instant: their panoramas, except
    that of the latest good run, and their delivered alerts.

    Returns one row per run record: run_id, status, has_panorama and n_alerts,
    the alerts left in the outbox.  `after_run`, when given, is called with
    each run_id as soon as its state has expired."""
    latest = store.previous_good_run(spark, root, "9999-12-31 00:00:00")
    runs = store.read_runs(spark, root).select("run_id", "status", (F.col("as_of") < instant_lit(before)).alias("old")).orderBy("run_id").collect()
    for run in runs:
        if run.old:
            if run.run_id != latest:
                _drop_panorama(spark, root, run.run_id)
            _drop_delivered(spark, root, run.run_id)
            if after_run is not None:
                after_run(run.run_id)
    kept = spark.createDataFrame(
        [(r.run_id, r.status, has_panorama(spark, root, r.run_id)) for r in runs], "run_id string, status string, has_panorama boolean"
    )
    left = store.read_outbox(spark, root).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    return kept.join(left, "run_id", "left").select("run_id", "status", "has_panorama", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_alerts"))
