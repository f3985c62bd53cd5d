"""Watching the occurrence change feed as a stream.

The stream monitor keeps, per set, the net open count (sum of sign) and the
net impact (sum of sign times ci) over every distinct change.  State is one
row per set, and signed sums do not depend on arrival order, so late or
out-of-order changes need no watermark for the counts.

Copies of a change are dropped by streaming de-duplication on change_id.  It
has no watermark: a change counts whenever it arrives, so the state holds one
id per change, in the RocksDB store on disk (see gridwatch.session).

Each micro-batch sees the complete per-set state (complete output mode) and
runs the same alerting as a monitoring cycle inside foreachBatch: it reads
the criticality workbook afresh, keeps the critical sets with a positive
count, compares with the previous committed batch and writes alerts,
panorama and a run record.  The run_id is the zero-padded batch id; a batch
that is already committed (replayed after a restart) is skipped, so no
batch's output is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwatch import schemas
from gridwatch.functions import set_name
from gridwatch.operators.alerts import format_alerts
from gridwatch.operators.criticality import critical_sets
from gridwatch.operators.panorama import panorama_delta
from gridwatch.plans import store

Loader = Callable[[], DataFrame]

# Each batch's counts of all sets, beside the tables of gridwatch.plans.store.
COUNTS = "counts"


def read_change_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed as a stream of the Parquet files in a folder, or of those
    that match the glob `pattern`, when given: files, or folders that hold files."""
    reader = spark.readStream.schema(schemas.CHANGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Braces make any name a pattern: Spark streams a single file only if a pattern finds it.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}" if pattern else folder)


def distinct_change_stream(changes: DataFrame) -> DataFrame:
    """Each change once, however often, late or out of order it is delivered."""
    return changes.dropDuplicates(["change_id"])


def net_counts(changes: DataFrame) -> DataFrame:
    """Per set: net open count, net impact and the latest event time seen."""
    named = changes.withColumn("conjunto", set_name(F.col("conjunto"))).filter(F.col("conjunto").isNotNull())
    return named.groupBy("conjunto").agg(
        F.sum("sign").cast("bigint").alias("n_open"),
        F.sum(F.col("sign") * F.coalesce(F.col("ci"), F.lit(0))).cast("bigint").alias("ci_total"),
        F.max("event_ts").alias("last_event"),
    )


def batch_run_id(batch_id: int) -> str:
    return f"{batch_id:014d}"


def previous_run(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The latest committed run before a batch.  Batches are numbered without
    gaps, so this is nearly always the one before; only batches that came
    before any named set have no run."""
    for earlier in range(batch_id - 1, -1, -1):
        if store.committed_run(spark, root, batch_run_id(earlier)):
            return batch_run_id(earlier)
    return None


def alert_batch(spark: SparkSession, counts: DataFrame, batch_id: int, load_matrix: Loader, root: str) -> None:
    """Alerting for one micro-batch of complete per-set counts."""
    run_id = batch_run_id(batch_id)
    if store.committed_run(spark, root, run_id):
        return
    counts = store.keep_run_table(counts, root, COUNTS, run_id)
    as_of = counts.agg(F.max("last_event")).first()[0]
    if as_of is None:  # no change has named a set yet, so there is nothing to report
        return
    critical = critical_sets(load_matrix())
    current = (
        counts.join(critical, "conjunto", "left_semi")
        .filter(F.col("n_open") > 0)
        .select(
            "conjunto",
            "n_open",
            "ci_total",
            F.lit(None).cast("bigint").alias("n_breached"),
            F.lit(None).cast("bigint").alias("max_service_minutes"),
        )
    )
    previous_id = previous_run(spark, root, batch_id)
    previous = store.read_panorama(spark, root, previous_id) if previous_id else store.empty(spark, schemas.PANORAMA)
    delta = panorama_delta(previous, current, critical)
    alerts = format_alerts(delta, store.empty(spark, schemas.BREAKDOWN), run_id=run_id)
    store.write_alerts(alerts, root, run_id)
    store.write_panorama(current, root, run_id)
    stored = store.read_panorama(spark, root, run_id)
    n_open = stored.agg(F.coalesce(F.sum("n_open"), F.lit(0))).first()[0]
    store.record_run(
        spark,
        root,
        run_id,
        as_of,
        store.OK,
        n_open=int(n_open),
        n_alerts=store.read_outbox(spark, root, run_id).count(),
    )


def monitor_stream(
    spark: SparkSession,
    changes: DataFrame,
    load_matrix: Loader,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream monitor over a streaming change frame."""
    counts = net_counts(distinct_change_stream(changes))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: alert_batch(spark, df, batch_id, load_matrix, root))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def latest_panorama(spark: SparkSession, root: str) -> DataFrame:
    """The panorama of the latest committed batch: conjunto, n_open, ci_total."""
    run_id = store.read_runs(spark, root).agg(F.max("run_id")).first()[0]
    if run_id is None:
        return store.empty(spark, schemas.PANORAMA).select("conjunto", "n_open", "ci_total")
    return store.read_panorama(spark, root, run_id).select("conjunto", "n_open", "ci_total")
