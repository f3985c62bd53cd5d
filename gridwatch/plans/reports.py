"""Ready-made reports over a data folder.

Each function takes a SparkSession and a folder holding `occurrences.parquet`,
`criticality.parquet` and `occurrence_changes.parquet`, and returns a
DataFrame.  They fix the reporting instants below; the operators they call
take any instant.

Reports that keep state (monitoring cycles, delivery) work in a fresh folder
under the session's `spark.checkpoint.dir`, which on a cluster must name a
shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridwatch.functions import as_instant, run_id_of
from gridwatch.operators import cleaning, criticality, feed, history, indicators, panorama, restoration, status, together
from gridwatch.operators.alerts import format_alerts
from gridwatch import schemas
from gridwatch.plans import cycle, export, replay, set_status, store
from gridwatch.streaming import feeds, incidents, monitor
from gridwatch.sources.tables import read_changes, read_criticality, read_occurrences, table_path

# Reporting instants.
AS_OF = as_instant("2024-04-10 18:00:00")
PREV_AS_OF = as_instant("2024-04-10 17:00:00")
CUT_OFF = as_instant("2024-07-01 00:00:00")
STALE_AS_OF = as_instant("2024-06-30 00:00:00")


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract of the folder, checked against its declared schema."""
    return read_occurrences(spark, table_path(folder, "occurrences"))


def matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The criticality workbook rows of the folder."""
    return read_criticality(spark, table_path(folder, "criticality"))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the folder, read as a batch."""
    return read_changes(spark, table_path(folder, "occurrence_changes"))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean occurrences of the folder."""
    return cleaning.clean_occurrences(occurrences(spark, folder))


def critical(spark: SparkSession, folder: str) -> DataFrame:
    """Critical sets of the folder's workbook."""
    return criticality.critical_sets(matrix(spark, folder))


def state_root(spark: SparkSession, name: str) -> str:
    """A new folder for one report's state under spark.checkpoint.dir."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for monitor state")
    return f"{base.rstrip('/')}/gridwatch/{name}-{uuid.uuid4().hex}"


# Cleaning and criticality ---------------------------------------------------


def clean_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """The extract normalised and cleaned: one usable row per occurrence."""
    return clean(spark, folder)


def rejected_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows, written to a quarantine table and read back."""
    root = state_root(spark, "quarantine")
    rejected = cleaning.rejected_occurrences(occurrences(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def critical_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct set names that the workbook flags as critical."""
    return critical(spark, folder)


def matrix_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook keys listed more than once, and whether their rows disagree."""
    return criticality.matrix_conflicts(matrix(spark, folder))


def unmatched_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets named by occurrences but missing from the workbook, and idle critical sets."""
    return criticality.unmatched_sets(clean(spark, folder), matrix(spark, folder))


def matrix_review(spark: SparkSession, folder: str) -> DataFrame:
    """The workbook's flags against the customer minutes that each set has lost."""
    return criticality.matrix_review(clean(spark, folder), matrix(spark, folder))


# Status at an instant ---------------------------------------------------------


def open_at(spark: SparkSession, folder: str) -> DataFrame:
    """Clean occurrences open at the reporting instant."""
    return status.open_at(clean(spark, folder), AS_OF)


def service_time(spark: SparkSession, folder: str) -> DataFrame:
    """Whole minutes of service of every clean occurrence at the reporting instant."""
    return status.with_service_time(clean(spark, folder), AS_OF).select(
        "occurrence_id", "conjunto", "opened_at", "closed_at", "sla_minutes", "service_minutes"
    )


def sla_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean occurrence judged against its own SLA limit at the reporting instant."""
    occ = status.with_sla(status.with_service_time(clean(spark, folder), AS_OF))
    return occ.select(
        "occurrence_id", "conjunto", "service_minutes", "sla_minutes", "sla_remaining", "sla_status"
    )


def join_critical(spark: SparkSession, folder: str) -> DataFrame:
    """Clean occurrences of critical sets."""
    return status.join_critical(clean(spark, folder), critical(spark, folder))


def sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Open critical occurrences past their SLA limit at the reporting instant."""
    return status.sla_breaches(clean(spark, folder), critical(spark, folder), AS_OF)


def stale_open_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences open for more than seven days at the stale-check instant."""
    return status.stale_open_occurrences(clean(spark, folder), critical(spark, folder), STALE_AS_OF)


# Panoramas ---------------------------------------------------------------------


def panorama_at(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per critical set: open count, impact, breaches and longest service time."""
    return panorama.panorama(clean(spark, folder), critical(spark, folder), as_of)


def impact_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Open critical occurrences by set, regional and scope."""
    return panorama.impact_breakdown(clean(spark, folder), critical(spark, folder), AS_OF)


def panorama_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Each critical set's change in open count between the two reporting instants."""
    return panorama.panorama_delta_between(
        clean(spark, folder), critical(spark, folder), PREV_AS_OF, AS_OF
    )


def format_alerts_at(spark: SparkSession, folder: str) -> DataFrame:
    """The Markdown alerts for the delta between the two reporting instants."""
    occ, crit = clean(spark, folder), critical(spark, folder)
    delta = panorama.panorama_delta_between(occ, crit, PREV_AS_OF, AS_OF)
    return format_alerts(delta, panorama.impact_breakdown(occ, crit, AS_OF), as_of=AS_OF)


def top_sets_by_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Critical sets ranked by interrupted customers, the top ten ranks."""
    return panorama.top_sets_by_ci(panorama_at(spark, folder))


def regional_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Open count, impact and sets by regional and scope, with subtotals and a total."""
    return panorama.regional_rollup(clean(spark, folder), critical(spark, folder), AS_OF)


def critical_share_by_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Share of open occurrences and customers in critical sets, per regional."""
    return panorama.critical_share_by_regional(clean(spark, folder), critical(spark, folder), AS_OF)


# Whole-period views ------------------------------------------------------------

HISTORY_START = as_instant("2024-01-01 12:00:00")
HISTORY_END = as_instant("2024-06-30 12:00:00")
HISTORY_STEP = dt.timedelta(hours=12)


def critical_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Clean occurrences of critical sets (the input of the whole-period views)."""
    return status.join_critical(clean(spark, folder), critical(spark, folder))


def panorama_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each critical set's open count and change every 12 hours of the period."""
    return history.panorama_history(
        clean(spark, folder), critical(spark, folder), HISTORY_START, HISTORY_END, HISTORY_STEP
    )


def trend_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least three ticks in which a critical set's open count kept rising."""
    ticks = history.history_ticks(clean(spark, folder), critical(spark, folder), HISTORY_START, HISTORY_END, HISTORY_STEP)
    return history.trend_streaks(ticks)


def concurrent_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each critical set's largest number of simultaneously open occurrences."""
    return history.concurrent_peak(critical_occurrences(spark, folder))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping or touching occurrences of each critical set merged into episodes."""
    return history.outage_episodes(critical_occurrences(spark, folder))


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Critical sets with 20 or more openings within some seven-day window."""
    return history.repeat_offenders(critical_occurrences(spark, folder))


def daily_set_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily openings, closings and opened impact per set."""
    return indicators.daily_set_activity(clean(spark, folder), critical(spark, folder))


def customer_minutes_interrupted(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-minutes of interruption per critical set and month."""
    return indicators.customer_minutes_interrupted(critical_occurrences(spark, folder), CUT_OFF)


def sla_compliance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of closed critical occurrences restored within their SLA, per month."""
    return indicators.sla_compliance_monthly(critical_occurrences(spark, folder))


def restore_time_by_set(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, impact-weighted mean and longest restoration time per critical set."""
    return indicators.restore_time_by_set(critical_occurrences(spark, folder))


def approx_service_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate restoration-time percentiles per regional."""
    return indicators.approx_service_percentiles(clean(spark, folder))


def approx_daily_affected_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Openings per day and the approximate number of sets affected."""
    return indicators.approx_daily_affected_sets(clean(spark, folder))


def restoration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per scope, the chance that an outage is over after a number of minutes."""
    return restoration.restoration_curve(clean(spark, folder), CUT_OFF)


def estimate_restoration(spark: SparkSession, folder: str) -> DataFrame:
    """How long each occurrence since April will probably take, by what was known when it opened."""
    return restoration.estimate_restoration(clean(spark, folder), "2024-04-01 00:00:00")


def rolling_restoration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Restoration percentiles per regional over the 28 days up to each day, from stored daily summaries."""
    path = f"{state_root(spark, 'restoration')}/daily"
    restoration.daily_restoration(clean(spark, folder)).write.parquet(path)
    return restoration.rolling_percentiles(spark.read.parquet(path), "2024-01-28", "2024-06-30")


def sets_failing_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of critical sets of one regional that were out at the same time."""
    return together.sets_failing_together(critical_occurrences(spark, folder))


def unusual_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hours at which a critical set had far more open occurrences than is normal at that hour of the week."""
    return history.unusual_load(clean(spark, folder), critical(spark, folder), "2024-01-01 00:00:00", "2024-06-30 23:00:00")


# Change feed -----------------------------------------------------------------------


def derive_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The derived feed, written as Parquet files a stream can read, and read back."""
    path = f"{state_root(spark, 'derived-feed')}/changes"
    feed.derive_change_feed(clean(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents on which the change feed and the extract disagree."""
    return feed.reconcile_feed(clean(spark, folder), changes(spark, folder))


def restate_panoramas(spark: SparkSession, folder: str) -> DataFrame:
    """Hours at which late changes left a critical set's figures wrong at the time."""
    return feed.restate_panoramas(
        changes(spark, folder), critical(spark, folder), "2024-01-01 00:00:00", CUT_OFF, dt.timedelta(hours=1)
    )


def recover_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected occurrences that the change feed can repair."""
    return cleaning.recover_rejected(occurrences(spark, folder), changes(spark, folder))


def breach_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each open critical occurrence is to miss its SLA limit."""
    return status.breach_risk(clean(spark, folder), critical(spark, folder), AS_OF)


def ingest_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """The occurrence files checked against the declared schema and staged
    as one unchanging copy; returns the staged rows."""
    root = state_root(spark, "ingest")
    return cycle.stage_extract(spark, extract_loader(spark, folder), root, "ingest")


# Monitoring cycles and state ---------------------------------------------------------


def extract_loader(spark: SparkSession, folder: str):
    """A loader that reads the folder's extract afresh when called."""
    return lambda: spark.read.parquet(table_path(folder, "occurrences"))


def matrix_loader(spark: SparkSession, folder: str):
    """A loader that reads the folder's workbook afresh when called."""
    return lambda: matrix(spark, folder)


def run_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles at 17:00 and then 18:00 on a fresh state folder; the 18:00 alerts."""
    root = state_root(spark, "run-cycle")
    load, mat = extract_loader(spark, folder), matrix_loader(spark, folder)
    cycle.run_cycle(spark, load, mat, root, PREV_AS_OF)
    return cycle.run_cycle(spark, load, mat, root, AS_OF)


def first_run_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The first cycle on an empty state folder: every open critical set is NEW."""
    root = state_root(spark, "first-run")
    return cycle.run_cycle(spark, extract_loader(spark, folder), matrix_loader(spark, folder), root, AS_OF)


def rerun_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """17:00, 18:00, then 18:00 again: the repeat returns the stored alerts."""
    root = state_root(spark, "rerun")
    load, mat = extract_loader(spark, folder), matrix_loader(spark, folder)
    for as_of in (PREV_AS_OF, AS_OF):
        cycle.run_cycle(spark, load, mat, root, as_of)
    return cycle.run_cycle(spark, load, mat, root, AS_OF)


REPLAY_START = as_instant("2024-04-08 00:00:00")
REPLAY_END = as_instant("2024-04-12 00:00:00")


def replay_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly cycles from 2024-04-08 to 2024-04-12 inclusive, in order."""
    root = state_root(spark, "replay")
    instants = cycle.hourly(REPLAY_START, REPLAY_END)
    return replay.bulk_replay(spark, extract_loader(spark, folder), matrix_loader(spark, folder), root, instants)


def merge_set_status(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly cycles over 2024-04-10, upserting the set status table after each."""
    root = state_root(spark, "set-status")
    current: list[str | None] = [None]

    def upsert(run_id: str, as_of: dt.datetime) -> None:
        delta = store.read_delta(spark, root, run_id)
        target = f"{root}/set_status/version={run_id}"
        current[0] = set_status.upsert_set_status(spark, current[0], delta, as_of, target)

    instants = cycle.hourly("2024-04-10 00:00:00", "2024-04-11 00:00:00")
    replay.bulk_replay(
        spark, extract_loader(spark, folder), matrix_loader(spark, folder), root, instants, after_run=upsert
    )
    return spark.read.schema(set_status.STATUS).parquet(current[0])


def export_critical_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Critical occurrences with service time and SLA status at the cut-off,
    written as a table partitioned by opening day."""
    path = f"{state_root(spark, 'export')}/critical_occurrences"
    return export.export_critical_occurrences(spark, clean(spark, folder), critical(spark, folder), CUT_OFF, path)


def panorama_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the 18:00 panorama for its run (twice, replacing) and read it back."""
    root = state_root(spark, "roundtrip")
    pano = panorama_at(spark, folder)
    for _ in range(2):
        store.write_panorama(pano, root, run_id_of(AS_OF))
    return store.read_panorama(spark, root, run_id_of(AS_OF))


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 18:00 alerts to a fresh outbox twice and read them back."""
    root = state_root(spark, "outbox")
    alerts = format_alerts_at(spark, folder)
    for _ in range(2):
        store.write_alerts(alerts, root, run_id_of(AS_OF))
    return store.read_outbox(spark, root, run_id_of(AS_OF))


# Streams over the change feed -------------------------------------------------------


def change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the folder as a file stream."""
    return monitor.read_change_stream(spark, folder, pattern="occurrence_changes.parquet")


def _monitor_root(spark: SparkSession, folder: str) -> str:
    root = state_root(spark, "stream-monitor")
    query = monitor.monitor_stream(
        spark, change_stream(spark, folder), matrix_loader(spark, folder), f"{root}/state", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return f"{root}/state"


def monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Net open count and impact per critical set after the whole feed."""
    return monitor.latest_panorama(spark, _monitor_root(spark, folder))


def stream_batch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every micro-batch's alerts from the stream monitor."""
    return store.read_outbox(spark, _monitor_root(spark, folder))


def stream_ingest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed landed exactly once, set names normalised."""
    root = state_root(spark, "stream-ingest")
    feeds.ingest_changes(change_stream(spark, folder), f"{root}/changes", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.CHANGES).parquet(f"{root}/changes")


def stream_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes received more than six hours after they happened."""
    root = state_root(spark, "stream-late")
    feeds.late_changes(change_stream(spark, folder), f"{root}/late", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(feeds.LATE_CHANGES).parquet(f"{root}/late")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Openings, closings and opened impact per hour of event time."""
    root = state_root(spark, "stream-hourly")
    feeds.hourly_counts(change_stream(spark, folder), f"{root}/hourly", f"{root}/checkpoint").awaitTermination()
    return feeds.read_latest(
        spark, f"{root}/hourly", "window_start timestamp_ntz, n_openings bigint, n_closings bigint, ci_opened bigint"
    )


def _occurrence_state(spark: SparkSession, folder: str) -> DataFrame:
    root = state_root(spark, "stream-state")
    feeds.occurrence_state(spark, change_stream(spark, folder), f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return feeds.read_state(spark, f"{root}/state")


def stream_occurrence_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident's current state, upserted from the change feed."""
    return _occurrence_state(spark, folder)


def stream_sla_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents whose closing did not come within their SLA, by event time."""
    return feeds.sla_timeouts(_occurrence_state(spark, folder), clean(spark, folder))


def stream_set_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over the change table landed exactly once by the ingest stream."""
    return feed.set_sessions(stream_ingest_changes(spark, folder))


def regional_open_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Open critical occurrences and CI per regional every 12 hours of the period."""
    return history.regional_open_timeline(
        clean(spark, folder), critical(spark, folder), HISTORY_START, HISTORY_END, HISTORY_STEP
    )


def stream_restoration_times(spark: SparkSession, folder: str) -> DataFrame:
    """How fast outages were restored, per set and day of opening, followed from the feed."""
    root = state_root(spark, "stream-restoration")
    incidents.restoration_times(spark, change_stream(spark, folder), f"{root}/times", f"{root}/checkpoint").awaitTermination()
    return incidents.read_restoration_times(spark, f"{root}/times")


def stream_sla_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms of incidents past their SLA limit, raised and withdrawn as the feed arrives."""
    root = state_root(spark, "stream-alarms")
    clean(spark, folder).select("occurrence_id", "conjunto", "sla_minutes").write.parquet(f"{root}/limits")
    limits = spark.read.parquet(f"{root}/limits")
    incidents.sla_alarms(spark, change_stream(spark, folder), limits, f"{root}/alarms", f"{root}/checkpoint").awaitTermination()
    return incidents.read_alarms(spark, f"{root}/alarms")
