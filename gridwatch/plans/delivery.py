"""Delivering alerts through a caller's sender, with receipts.

Only alerts of committed runs (runs with a run record) are sent.  An alert
is pending until it has a receipt with delivered true; failed receipts are
kept and the alert is retried on the next call.  Sending happens inside
Spark tasks (mapInPandas), so a retried task may send an alert twice:
delivery is at least once, and the sender gets alert_id to drop repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import gridwatch
from gridwatch import schemas
from gridwatch.operators.alerts import format_digests
from gridwatch.plans import store
from gridwatch.session import ship_by_value

# A sender takes one alert (alert_id, run_id, kind, conjunto, message) and
# raises on failure.
Sender = Callable[[dict], None]


def pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Outbox alerts of committed runs without a successful receipt."""
    committed = store.read_runs(spark, root).select("run_id")
    delivered = store.read_receipts(spark, root).filter(F.col("delivered")).select("alert_id")
    return (
        store.read_outbox(spark, root)
        .join(committed, "run_id", "left_semi")
        .join(delivered, "alert_id", "left_anti")
        .select(*schemas.ALERTS.fieldNames())
    )


def _sending(sender: Sender) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for alert in batch.to_dict("records"):
                try:
                    sender(alert)
                    out.append((alert["alert_id"], True, None))
                except Exception as exc:
                    out.append((alert["alert_id"], False, store.failure(exc)))
            yield pd.DataFrame(out, columns=["alert_id", "delivered", "error"])

    return send


def deliver_alerts(
    spark: SparkSession, root: str, sender: Sender, parallelism: int | None = None
) -> DataFrame:
    """Send every pending alert once and append this call's receipts; returns them."""
    ship_by_value(gridwatch)
    pending = pending_alerts(spark, root)
    if parallelism:
        pending = pending.repartition(parallelism, "alert_id")
    receipts = pending.mapInPandas(_sending(sender), schemas.ddl(schemas.RECEIPTS))
    call = f"{store.table_dir(root, store.RECEIPTS)}/call_id={uuid.uuid4().hex}"
    receipts.write.mode("overwrite").parquet(call)
    return spark.read.schema(schemas.RECEIPTS).parquet(call)


def delivery_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per committed run: alerts written, delivered, failed and still pending."""
    per_alert = store.read_receipts(spark, root).groupBy("alert_id").agg(
        F.max(F.col("delivered").cast("int")).alias("ok"), F.count(F.lit(1)).alias("n")
    )
    committed = store.read_runs(spark, root).select("run_id")
    alerts = store.read_outbox(spark, root).join(committed, "run_id", "left_semi").join(per_alert, "alert_id", "left")
    return alerts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(F.col("ok") == 1).alias("n_delivered"),
        F.count_if(F.col("ok") == 0).alias("n_failed"),
        F.count_if(F.col("n").isNull()).alias("n_pending"),
    )


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """One message per committed run that sums up its alerts, for channels
    with rate limits.  The outbox stays as it is."""
    runs = store.read_runs(spark, root)
    deltas = store.read_table(spark, root, store.DELTA, store.with_run_id(schemas.DELTA))
    breakdowns = store.read_table(spark, root, store.BREAKDOWN, store.with_run_id(schemas.BREAKDOWN))
    return format_digests(runs, deltas, breakdowns, store.read_outbox(spark, root))
