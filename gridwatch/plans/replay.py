"""Replaying the monitoring cycle over a series of instants in bulk.

Replaying N instants with N separate cycles reads and cleans the extract N
times.  When every run already in the state folder is older than the first
instant, each replayed run compares with the run just before it (the first
with the last good stored run), so all panoramas, deltas and alerts can be
computed together: each open
critical occurrence is expanded to the instants at which it is open (at most
N rows per occurrence), and one aggregation per table gives every run's
rows.  Runs are then committed one at a time, in order, by writing their run
records; until its record exists a run does not exist, so a crash part-way
leaves a consistent state and the replay can simply be repeated.

All runs' rows are first computed into a folder of their own.  Each run then
gets its tables, replacing whatever a broken attempt left, and its run record
before the next run begins.

The result equals running `run_cycle` at each instant in turn with the
same extract and workbook.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.functions import as_instant, epoch_micros, from_epoch_seconds, run_id_of, whole_minutes
from gridwatch.operators.alerts import format_alerts
from gridwatch.operators.cleaning import clean_from_rows, rejected_from_rows
from gridwatch.operators.criticality import critical_sets
from gridwatch.operators.panorama import trend_of
from gridwatch.operators.status import join_critical
from gridwatch.plans import store
from gridwatch.plans.cycle import Loader, SourceUnavailable, keep_deciding_rows, replay_cycles, stage, write_counted


def _write_runs(df: DataFrame, root: str, table: str, schema) -> None:
    (
        df.select(*store.with_run_id(schema).fieldNames())
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store.table_dir(root, table))
    )


def open_by_instant(clean: DataFrame, critical: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """One row per (instant, open critical occurrence) for evenly spaced instants."""
    t0 = int((instants[0] - dt.datetime(1970, 1, 1)).total_seconds())
    step = int((instants[1] - instants[0]).total_seconds()) if len(instants) > 1 else 1
    last = len(instants) - 1
    occ = join_critical(clean, critical)

    def rel(col):
        # Position of an instant on the grid, in steps from the first instant.
        return (epoch_micros(col) - F.lit(t0 * 1_000_000)) / F.lit(step * 1_000_000)

    lo = F.greatest(F.lit(0), F.ceil(rel(F.col("opened_at"))))
    hi = F.least(F.lit(last), F.when(F.col("closed_at").isNull(), F.lit(last)).otherwise(F.ceil(rel(F.col("closed_at"))) - 1))
    spans = occ.select("*", lo.alias("k_lo"), hi.alias("k_hi")).filter(F.col("k_lo") <= F.col("k_hi"))
    at = spans.select("*", F.explode(F.sequence("k_lo", "k_hi")).alias("k")).withColumn(
        "as_of", from_epoch_seconds(F.lit(t0) + F.col("k") * F.lit(step))
    )
    service = whole_minutes(F.col("opened_at"), F.col("as_of"))
    return at.select(
        "k",
        F.date_format("as_of", "yyyyMMddHHmmss").alias("run_id"),
        "conjunto",
        "regional",
        "abrangencia",
        "ci",
        service.alias("service_minutes"),
        (F.col("sla_minutes") - service < 0).alias("breached"),
    )


def _evenly_spaced(instants: Sequence[dt.datetime]) -> bool:
    steps = {b - a for a, b in zip(instants, instants[1:])}
    return len(steps) <= 1 and all(s.total_seconds() > 0 for s in steps)


def bulk_replay(
    spark: SparkSession,
    load_extract: Loader,
    load_matrix: Loader,
    root: str,
    instants: Sequence[dt.datetime | str],
    after_run: Callable[[str, dt.datetime], None] | None = None,
) -> DataFrame:
    """Replay evenly spaced instants in bulk.  Runs already in the root must
    all lie before the first instant, which compares with the last good one
    among them; otherwise, or for irregular instants, this falls back to one
    cycle per instant."""
    instants = [as_instant(t) for t in instants]
    run_ids = [run_id_of(t) for t in instants]
    later = store.read_runs(spark, root).filter(F.col("as_of") >= instants[0]).limit(1).count() if instants else 0
    if not instants or later or not _evenly_spaced(instants):
        return replay_cycles(spark, load_extract, load_matrix, root, instants, after_run)
    try:
        staged, n_extracted = stage(spark, load_extract, root, run_ids[0])
    except SourceUnavailable:
        return replay_cycles(spark, load_extract, load_matrix, root, instants, after_run)

    critical = critical_sets(load_matrix())
    deciding = keep_deciding_rows(staged, critical, root, run_ids[0], instants[0], instants[-1])
    n_rejected = write_counted(rejected_from_rows(deciding), store.run_dir(root, store.QUARANTINE, run_ids[0]))
    rows = open_by_instant(clean_from_rows(deciding), critical, instants)

    ci = F.coalesce(F.col("ci"), F.lit(0))
    panoramas = rows.groupBy("k", "run_id", "conjunto").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.sum(ci).alias("ci_total"),
        F.count_if(F.coalesce(F.col("breached"), F.lit(False))).alias("n_breached"),
        F.max("service_minutes").alias("max_service_minutes"),
    )
    work = f"{store.run_dir(root, store.STAGING, run_ids[0])}-replay-{uuid.uuid4().hex}"
    _write_runs(panoramas.drop("k"), work, store.PANORAMA, schemas.PANORAMA)
    stored = store.read_table(spark, work, store.PANORAMA, store.with_run_id(schemas.PANORAMA)).filter(
        F.col("run_id").isin(run_ids)
    )
    k_of = F.create_map(*[x for i, r in enumerate(run_ids) for x in (F.lit(r), F.lit(i))])
    id_of = F.create_map(*[x for i, r in enumerate(run_ids) for x in (F.lit(i), F.lit(r))])
    current = stored.select(
        "*", k_of[F.col("run_id")].alias("k"), F.col("n_open").alias("now"), F.lit(0).cast("bigint").alias("before")
    )
    following = stored.select(
        "conjunto",
        (k_of[F.col("run_id")] + 1).alias("k"),
        F.lit(0).cast("bigint").alias("now"),
        F.col("n_open").alias("before"),
    ).filter(F.col("k") < len(instants))
    # The first instant compares with the last good run already in the root.
    earlier = (
        store.previous_panorama(spark, root, instants[0])
        .join(critical, "conjunto", "left_semi")
        .select("conjunto", F.lit(0).alias("k"), F.lit(0).cast("bigint").alias("now"), F.col("n_open").alias("before"))
    )
    both = current.select("conjunto", "k", "now", "before", "ci_total", "n_breached", "max_service_minutes").unionByName(
        following.unionByName(earlier), allowMissingColumns=True
    )
    per = both.groupBy("k", "conjunto").agg(
        F.sum("before").alias("prev_open"),
        F.sum("now").alias("n_open"),
        F.coalesce(F.max("ci_total"), F.lit(0)).cast("bigint").alias("ci_total"),
        F.coalesce(F.max("n_breached"), F.lit(0)).cast("bigint").alias("n_breached"),
        F.max("max_service_minutes").alias("max_service_minutes"),
    )
    deltas = per.select(
        id_of[F.col("k")].alias("run_id"),
        "conjunto",
        "prev_open",
        "n_open",
        (F.col("n_open") - F.col("prev_open")).alias("delta"),
        trend_of(F.col("prev_open"), F.col("n_open")).alias("trend"),
        "ci_total",
        "n_breached",
        "max_service_minutes",
    )
    _write_runs(deltas, work, store.DELTA, schemas.DELTA)
    stored_delta = store.read_table(spark, work, store.DELTA, store.with_run_id(schemas.DELTA)).filter(
        F.col("run_id").isin(run_ids)
    )
    breakdown = rows.groupBy("run_id", "conjunto", "regional", "abrangencia").agg(
        F.count(F.lit(1)).alias("n_open"), F.sum(ci).alias("ci_total")
    )
    _write_runs(breakdown, work, store.BREAKDOWN, schemas.BREAKDOWN)
    stored_breakdown = store.read_table(spark, work, store.BREAKDOWN, store.with_run_id(schemas.BREAKDOWN))
    _write_runs(format_alerts(stored_delta, stored_breakdown), work, store.OUTBOX, schemas.ALERTS)

    outbox = store.read_outbox(spark, work)
    n_alerts = {r["run_id"]: r["n"] for r in outbox.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_open = {
        r["run_id"]: r["n"] for r in stored.groupBy("run_id").agg(F.sum("n_open").alias("n")).collect()
    }
    for run_id, as_of in zip(run_ids, instants):
        store.write_panorama(store.read_panorama(spark, work, run_id), root, run_id)
        store.write_delta(store.read_delta(spark, work, run_id), root, run_id)
        store.write_breakdown(store.read_breakdown(spark, work, run_id), root, run_id)
        store.write_alerts(store.read_outbox(spark, work, run_id), root, run_id)
        store.record_run(
            spark,
            root,
            run_id,
            as_of,
            store.OK,
            n_extracted=n_extracted,
            n_rejected=n_rejected,
            n_open=int(n_open.get(run_id, 0)),
            n_alerts=int(n_alerts.get(run_id, 0)),
        )
        if after_run is not None:
            after_run(run_id, as_of)
    return store.read_outbox(spark, root).filter(F.col("run_id").isin(run_ids))
