"""Figures and alarms per incident, kept current from the change feed.

Both streams merge an incident's changes in the state store, so it doesn't
matter in which order or how often they arrive.  Each micro-batch gets only
the incidents it changed and appends them to a table, as `batch=<id>`.  What
has to be worked out anew is then read from that table by partition: the days
whose incidents changed, or the alarms that have come due.  A replayed batch
overwrites its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwatch.functions import exact_minutes, set_name
from gridwatch.plans import store
from gridwatch.schemas import schema_of

_INCIDENTS = schema_of("batch string, day date, occurrence_id bigint, conjunto string, opened_at timestamp_ntz, closed_at timestamp_ntz")
_FIGURES = schema_of("batch string, conjunto string, day date, n_opened bigint, n_open bigint, mean_minutes double, max_minutes double")
_LIMITS = schema_of(
    "batch string, day date, occurrence_id bigint, conjunto string, deadline timestamp_ntz, alarm_at timestamp_ntz, "
    "closed_at timestamp_ntz, closing_seen timestamp_ntz"
)
_ALARMS = schema_of(
    "batch string, occurrence_id bigint, conjunto string, deadline timestamp_ntz, alarm_at timestamp_ntz, withdrawn_at timestamp_ntz, raised boolean"
)
_CLOCK = schema_of("now timestamp_ntz")


def merged_incidents(changes: DataFrame) -> DataFrame:
    """One row per incident: its set, and when its opening and closing happened
    and were received.  Copies of a change alter none of these."""
    opening, closing = F.col("sign") == 1, F.col("sign") == -1
    return (
        changes.withColumn("conjunto", set_name(F.col("conjunto")))
        .groupBy("occurrence_id")
        .agg(
            F.max("conjunto").alias("conjunto"),
            F.max(F.when(opening, F.col("event_ts"))).alias("opened_at"),
            F.max(F.when(opening, F.col("ingested_at"))).alias("opening_seen"),
            F.max(F.when(closing, F.col("event_ts"))).alias("closed_at"),
            F.max(F.when(closing, F.col("ingested_at"))).alias("closing_seen"),
        )
    )


def _label(batch_id: int) -> str:
    return f"{batch_id:014d}"


def _append(rows: DataFrame, path: str, batch: str, by: str | None = None) -> None:
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{path}/batch={batch}")


def _read(spark: SparkSession, path: str, schema, batch: str | None = None) -> DataFrame:
    """The rows of a table up to a batch, or of all."""
    if not store.path_exists(spark, path):
        return store.empty(spark, schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if batch is None else rows.where(F.col("batch") <= batch)


def _latest(rows: DataFrame, *columns: str) -> DataFrame:
    """Each incident as its latest batch left it."""
    newest = rows.groupBy("occurrence_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("occurrence_id", "row.*")


def _start(incidents: DataFrame, publish, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = incidents.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Restoration times -----------------------------------------------------------------


def restoration_times(
    spark: SparkSession, changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep, per set and day of opening, how many incidents opened, how many
    are still open and how long the others took.

    A late change corrects its day: the figures of every day that a batch
    touches are worked out again from that day's incidents."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        label = _label(batch_id)
        opened = batch.where(F.col("opened_at").isNotNull()).withColumn("day", F.to_date("opened_at"))
        _append(opened.select("day", "occurrence_id", "conjunto", "opened_at", "closed_at"), f"{path}/incidents", label, by="day")
        incidents = _read(spark, f"{path}/incidents", _INCIDENTS, label)
        touched = incidents.where(F.col("batch") == label).select("day").distinct()
        current = _latest(incidents.join(touched, "day", "left_semi"), "day", "conjunto", "opened_at", "closed_at")
        minutes = exact_minutes(F.col("opened_at"), F.col("closed_at"))
        figures = current.groupBy("conjunto", "day").agg(
            F.count(F.lit(1)).alias("n_opened"),
            F.count_if(F.col("closed_at").isNull()).alias("n_open"),
            F.avg(minutes).alias("mean_minutes"),
            F.max(minutes).alias("max_minutes"),
        )
        _append(figures, f"{path}/figures", label)

    return _start(merged_incidents(changes), publish, checkpoint, trigger)


def read_restoration_times(spark: SparkSession, path: str) -> DataFrame:
    """The current figures: of each day, those of the latest batch that touched it."""
    figures = _read(spark, f"{path}/figures", _FIGURES)
    newest = figures.groupBy("day").agg(F.max("batch").alias("batch"))
    return figures.join(newest, ["day", "batch"], "left_semi").select("conjunto", "day", "n_opened", "n_open", "mean_minutes", "max_minutes")


# SLA alarms ------------------------------------------------------------------------


def _now(spark: SparkSession, path: str, batch_id: int) -> dt.datetime | None:
    """When the newest change up to a batch was received."""
    rows = store.read_run_table(spark, path, "clock", _CLOCK, _label(batch_id)).collect() if batch_id >= 0 else []
    return rows[0].now if rows else None


def _instant(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def sla_alarms(
    spark: SparkSession, changes: DataFrame, limits: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Raise an alarm for each incident that passes its SLA limit, and withdraw
    it if a delayed closing shows that the limit was met.

    ``limits`` has occurrence_id, conjunto and sla_minutes.  Time is what the
    feed shows: it stands at the latest ``ingested_at``.  An incident is due at
    its deadline, or when its opening arrives after that.  Each batch decides
    on the incidents that have come due since the batch before and on those
    due ones that it changed; no other incident is read."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        label = _label(batch_id)
        _append(batch, f"{path}/changed", label)
        changed = spark.read.schema(batch.schema).parquet(f"{path}/changed/batch={label}")
        seen = changed.agg(F.max(F.greatest("opening_seen", "closing_seen"))).first()[0]
        before = _now(spark, path, batch_id - 1)
        now = max((t for t in (seen, before) if t is not None), default=None)
        if now is None:
            return
        store.write_run_table(spark.createDataFrame([(now,)], _CLOCK), path, "clock", label)
        known = limits.where(F.col("sla_minutes").isNotNull()).select("occurrence_id", F.col("conjunto").alias("name"), "sla_minutes")
        timed = (
            changed.where(F.col("opened_at").isNotNull())
            .join(known, "occurrence_id")
            .withColumn("deadline", F.timestamp_add("MINUTE", F.col("sla_minutes") + 1, F.col("opened_at")))
            .withColumn("alarm_at", F.greatest("deadline", "opening_seen"))
        )
        columns = ["deadline", "alarm_at", "closed_at", "closing_seen"]
        _append(timed.select(F.to_date("alarm_at").alias("day"), "occurrence_id", F.col("name").alias("conjunto"), *columns), f"{path}/timed", label, by="day")

        rows = _read(spark, f"{path}/timed", _LIMITS, label).where((F.col("day") <= _instant(now).cast("date")) & (F.col("alarm_at") <= _instant(now)))
        fresh = F.col("batch") == label
        if before is not None:
            fresh |= (F.col("day") >= _instant(before).cast("date")) & (F.col("alarm_at") > _instant(before))
        due = _latest(rows.where(fresh), "conjunto", *columns)
        met = F.coalesce(F.col("closed_at") < F.col("deadline"), F.lit(False))
        decided = due.select(
            "occurrence_id",
            "conjunto",
            "deadline",
            "alarm_at",
            F.when(met, F.col("closing_seen")).alias("withdrawn_at"),
            (~met | (F.col("closing_seen") > F.col("alarm_at"))).alias("raised"),
        )
        _append(decided, f"{path}/alarms", label)

    return _start(merged_incidents(changes), publish, checkpoint, trigger)


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """One row per raised alarm, with the time of its withdrawal if there was one."""
    columns = ["conjunto", "deadline", "alarm_at", "withdrawn_at"]
    return _latest(_read(spark, f"{path}/alarms", _ALARMS), *columns, "raised").where("raised").drop("raised")
