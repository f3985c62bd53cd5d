"""One monitoring cycle, and series of cycles.

A cycle at instant `as_of`:

1. returns the stored alerts if the run is already committed (a committed
   run is final);
2. loads the extract, checks its columns and stages it once; if loading or
   staging fails, it writes one contingency alert and a SOURCE_UNAVAILABLE
   run record, leaves the panoramas alone and returns that alert;
3. reads the criticality workbook afresh and keeps the critical sets;
4. cleans the staged rows and quarantines the rejected ones;
5. compares the panorama at as_of with the one stored by the latest OK run
   before it, stores that delta, renders the alerts and writes them, then the
   panorama, then the run record, which commits the run.

The staged extract is the only large input.  Of its rows, only those that can
be rejected or open at the instant are normalised into the run's folder, where
they feed both the quarantine and the clean rows.  The open critical
occurrences are written once too; they feed the panorama, the breakdown and the
counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.functions import as_instant, run_id_of
from gridwatch.operators.alerts import contingency_alert, format_alerts
from gridwatch.operators.cleaning import clean_from_rows, deciding_rows, differing_ids, rejected_from_rows
from gridwatch.operators.criticality import critical_sets
from gridwatch.operators.panorama import breakdown_of, panorama_delta, panorama_of
from gridwatch.operators.status import open_critical
from gridwatch.plans import store
from gridwatch.sources.tables import SchemaMismatch, conform

Loader = Callable[[], DataFrame]


class SourceUnavailable(RuntimeError):
    """The extract could not be loaded or staged."""


def write_counted(df: DataFrame, path: str, total: str | None = None) -> int:
    """Write a frame as Parquet and return its row count (or the sum of the
    column `total`), observed during the write instead of by a second job."""
    seen = Observation()
    metric = F.count(F.lit(1)) if total is None else F.coalesce(F.sum(total), F.lit(0))
    df.observe(seen, metric.alias("value")).write.mode("overwrite").parquet(path)
    return int(seen.get["value"])


def stage(spark: SparkSession, load_extract: Loader, root: str, run_id: str) -> tuple[DataFrame, int]:
    """Load the extract, check its columns, and stage one unchanging copy;
    returns the staged rows and their count.

    A missing or mistyped column raises SchemaMismatch before anything is
    written.  Any other failure to load or stage raises SourceUnavailable.
    """
    try:
        extract = load_extract()
    except SchemaMismatch:
        raise
    except Exception as exc:
        raise SourceUnavailable(store.failure(exc)) from None
    extract = conform(extract, schemas.RAW_OCCURRENCES, "extract")
    path = store.run_dir(root, store.STAGING, run_id)
    try:
        n_rows = write_counted(extract, path)
    except Exception as exc:
        raise SourceUnavailable(store.failure(exc)) from None
    return spark.read.schema(schemas.RAW_OCCURRENCES).parquet(path), n_rows


def keep_deciding_rows(
    staged: DataFrame, critical: DataFrame, root: str, run_id: str, first: dt.datetime, last: dt.datetime
) -> DataFrame:
    """Write the staged rows that decide what is rejected and what is open from
    first to last, and return a frame that reads them back."""
    # Written first: a join with a small table of known size needs no shuffle of the extract.
    differing = store.keep_run_table(differing_ids(staged), root, store.DIFFERING, run_id)
    return store.keep_run_table(deciding_rows(staged, differing, critical, first, last), root, store.NORMALISED, run_id)


def stage_extract(spark: SparkSession, load_extract: Loader, root: str, run_id: str) -> DataFrame:
    """The staged extract of `stage`, without its count."""
    return stage(spark, load_extract, root, run_id)[0]


def _contingency(spark: SparkSession, root: str, run_id: str, as_of, error: str) -> DataFrame:
    store.write_alerts(contingency_alert(spark, as_of, run_id), root, run_id)
    store.record_run(spark, root, run_id, as_of, store.SOURCE_UNAVAILABLE, n_alerts=1, error=error)
    return store.read_outbox(spark, root, run_id)


def run_cycle(
    spark: SparkSession,
    load_extract: Loader,
    load_matrix: Loader,
    root: str,
    as_of: dt.datetime | str,
    before_commit: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run one cycle at as_of and return its alerts (see the module docstring).

    `before_commit`, when given, is called with the run_id after the run's
    outputs are written and before its run record commits it; an exception
    there leaves the run uncommitted, to be retried."""
    as_of = as_instant(as_of)
    run_id = run_id_of(as_of)
    if store.committed_run(spark, root, run_id):
        return store.read_outbox(spark, root, run_id)
    try:
        staged, n_extracted = stage(spark, load_extract, root, run_id)
    except SourceUnavailable as exc:
        return _contingency(spark, root, run_id, as_of, str(exc))

    critical = critical_sets(load_matrix())
    rows = keep_deciding_rows(staged, critical, root, run_id, as_of, as_of)
    n_rejected = write_counted(rejected_from_rows(rows), store.run_dir(root, store.QUARANTINE, run_id))
    open_occ = store.keep_run_table(open_critical(clean_from_rows(rows), critical, as_of), root, store.OPEN, run_id)
    current = panorama_of(open_occ)
    previous = store.previous_panorama(spark, root, as_of)
    store.write_delta(panorama_delta(previous, current, critical), root, run_id)
    delta = store.read_delta(spark, root, run_id)
    store.write_breakdown(breakdown_of(open_occ), root, run_id)
    alerts = format_alerts(delta, store.read_breakdown(spark, root, run_id), run_id=run_id)
    n_alerts = write_counted(
        alerts.select(*schemas.ALERTS.fieldNames()).drop("run_id"), store.run_dir(root, store.OUTBOX, run_id)
    )
    n_open = write_counted(
        current.select(*schemas.PANORAMA.fieldNames()), store.run_dir(root, store.PANORAMA, run_id), total="n_open"
    )

    outbox = store.read_outbox(spark, root, run_id)
    if before_commit is not None:
        before_commit(run_id)
    store.record_run(
        spark,
        root,
        run_id,
        as_of,
        store.OK,
        n_extracted=n_extracted,
        n_rejected=n_rejected,
        n_open=n_open,
        n_alerts=n_alerts,
    )
    return outbox


def replay_cycles(
    spark: SparkSession,
    load_extract: Loader,
    load_matrix: Loader,
    root: str,
    instants: Iterable[dt.datetime | str],
    after_run: Callable[[str, dt.datetime], None] | None = None,
) -> DataFrame:
    """Run cycles in order, committing each before the next; returns the
    union of their alerts."""
    run_ids = []
    for as_of in instants:
        as_of = as_instant(as_of)
        run_cycle(spark, load_extract, load_matrix, root, as_of)
        run_ids.append(run_id_of(as_of))
        if after_run is not None:
            after_run(run_ids[-1], as_of)
    return store.read_outbox(spark, root).filter(F.col("run_id").isin(run_ids))


def hourly(start: dt.datetime | str, end: dt.datetime | str, step: dt.timedelta = dt.timedelta(hours=1)):
    """Instants from start to end inclusive."""
    t, end = as_instant(start), as_instant(end)
    out = []
    while t <= end:
        out.append(t)
        t += step
    return out
