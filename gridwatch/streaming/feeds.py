"""Streaming jobs over the occurrence change feed.

All of them start from the de-duplicated change stream of
`gridwatch.streaming.monitor` and run with a checkpoint, so a restart
resumes where the last committed micro-batch ended.  Sinks are either
Spark's file sink (exactly once through its commit log) or foreachBatch
writes keyed by batch id, which a replayed batch overwrites with the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwatch import schemas
from gridwatch.functions import set_name, whole_minutes
from gridwatch.plans import store
from gridwatch.streaming.monitor import distinct_change_stream

LATE_AFTER = "6 hours"
LATE_SECONDS = 6 * 3600
LATE_CHANGES = f"{schemas.ddl(schemas.CHANGES)}, lateness_minutes bigint"


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or {"availableNow": True}))


def ingest_changes(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every distinct change once to a Parquet table, set names normalised."""
    landed = distinct_change_stream(changes).withColumn("conjunto", set_name(F.col("conjunto")))
    writer = landed.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


def _is_late(col_event="event_ts", col_ingested="ingested_at"):
    return F.timestamp_diff("MICROSECOND", F.col(col_event), F.col(col_ingested)) > LATE_SECONDS * 1_000_000


def late_changes(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Side table of changes received more than six hours after they happened,
    with their lateness in whole minutes."""
    late = distinct_change_stream(changes).filter(_is_late()).withColumn(
        "lateness_minutes", whole_minutes(F.col("event_ts"), F.col("ingested_at"))
    )
    writer = late.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


def hourly_counts(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Openings, closings and opened impact per clock hour of event time,
    leaving out late changes (judged per row, so batch boundaries do not
    matter).  State is one row per hour; each batch replaces the result table."""
    on_time = distinct_change_stream(changes).filter(~_is_late())
    counts = on_time.groupBy(F.window("event_ts", "1 hour").start.alias("window_start")).agg(
        F.count_if(F.col("sign") == 1).alias("n_openings"),
        F.count_if(F.col("sign") == -1).alias("n_closings"),
        F.sum(F.when(F.col("sign") == 1, F.coalesce(F.col("ci"), F.lit(0))).otherwise(0)).cast("bigint").alias(
            "ci_opened"
        ),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:014d}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, trigger).start()


def latest_batch_dir(spark: SparkSession, path: str) -> str | None:
    """The newest committed `batch=` directory under path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(
        s.getPath().getName()
        for s in fs.listStatus(hpath)
        if s.getPath().getName().startswith("batch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    return f"{path}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed `batch=` directory under path, or no rows."""
    latest = latest_batch_dir(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


# Incident state -----------------------------------------------------------------

STATE_COLUMNS = ["occurrence_id", "conjunto", "ci", "opened_at", "closed_at", "is_open"]
STATE_SCHEMA = (
    "occurrence_id bigint, conjunto string, ci bigint, opened_at timestamp_ntz, "
    "closed_at timestamp_ntz, is_open boolean"
)


def incident_state(changes: DataFrame) -> DataFrame:
    """Per incident: its set name (from any change that names one), ci, the
    time of its opening and of its closing (null until that change has
    arrived) and whether it is open.  Maxima do not depend on arrival order or
    on copies, so a closing that arrives first is completed when its opening arrives."""
    named = changes.withColumn("conjunto", set_name(F.col("conjunto")))
    merged = named.groupBy("occurrence_id").agg(
        F.max("conjunto").alias("conjunto"),
        F.max("ci").alias("ci"),
        F.max(F.when(F.col("sign") == 1, F.col("event_ts"))).alias("opened_at"),
        F.max(F.when(F.col("sign") == -1, F.col("event_ts"))).alias("closed_at"),
    )
    return merged.withColumn("is_open", F.col("opened_at").isNotNull() & F.col("closed_at").isNull())


COMPACTED = "-compacted"


def occurrence_state(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep one row per incident, upserted by occurrence_id.

    The merged row of each incident lives in the streaming state store,
    partitioned by occurrence_id.  Update mode hands each micro-batch only the
    incidents it changed, and the batch writes them as `batch=<id>` of the
    table, so the work per batch follows the batch, not the table.  A replayed
    batch overwrites its own directory with the same rows.  The current table
    is the latest row of each incident (see `read_state`).  Every
    `compact_every` batches the current table is also written as a compacted
    base, so readers never merge more than that many batches on top of it."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch={batch_id:014d}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_state(spark, path, batch_id)

    writer = (
        incident_state(changes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, trigger).start()


def _latest_base(spark: SparkSession, path: str) -> str | None:
    """The batch label of the newest committed compacted base, if any."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    labels = [
        st.getPath().getName()[len("batch="):]
        for st in fs.listStatus(hpath)
        if st.getPath().getName().endswith(COMPACTED)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(labels) if labels else None


def read_state(spark: SparkSession, path: str, upto: str | None = None) -> DataFrame:
    """The incident-state table: the row of each incident from the latest
    batch that changed it.  Batches before the newest compacted base are
    pruned by partition; `upto` keeps only batches up to that label."""
    schema = STATE_SCHEMA + ", batch string"
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(schema).parquet(path)
    if upto is not None:
        rows = rows.filter(F.col("batch") <= upto)
    base = _latest_base(spark, path)
    if base is not None and (upto is None or base <= upto):
        rows = rows.filter(F.col("batch") >= base)
    latest = rows.groupBy("occurrence_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("batch")).alias("row")
    )
    return latest.select("occurrence_id", *[F.col(f"row.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def compact_state(spark: SparkSession, path: str, batch_id: int) -> None:
    """Write the table as of batch `batch_id` as a compacted base.  The base
    sorts after that batch and before the next, and is read back from the
    batches up to `batch_id` only, so a repeated compaction rewrites the
    same rows."""
    label = f"{batch_id:014d}"
    current = read_state(spark, path, upto=label)
    current.write.mode("overwrite").parquet(f"{path}/batch={label}{COMPACTED}")


def sla_timeouts(state: DataFrame, clean: DataFrame) -> DataFrame:
    """Incidents whose closing did not come within their SLA limit, judged by
    event time: deadline is opening + sla_minutes + 1 minute; an incident
    times out when it closed at or after the deadline, or has not closed and
    the deadline is at or before the latest event in the feed."""
    latest = state.agg(F.max(F.greatest("opened_at", "closed_at"))).first()[0]
    if latest is None:
        return state.select(
            "occurrence_id", "conjunto", "opened_at", F.col("opened_at").alias("deadline"), "closed_at"
        ).limit(0)
    limits = clean.select("occurrence_id", "sla_minutes", F.col("conjunto").alias("x_set"))
    timed = state.filter(F.col("opened_at").isNotNull()).join(limits, "occurrence_id").filter(
        F.col("sla_minutes").isNotNull()
    )
    deadline = F.timestamp_add("MINUTE", F.col("sla_minutes") + 1, F.col("opened_at"))
    latest_lit = F.expr(f"TIMESTAMP_NTZ '{latest.strftime('%Y-%m-%d %H:%M:%S.%f')}'")
    out = timed.withColumn("deadline", deadline).filter(
        (F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("deadline")))
        | (F.col("closed_at").isNull() & (F.col("deadline") <= latest_lit))
    )
    return out.select(
        "occurrence_id",
        F.coalesce(F.col("conjunto"), F.col("x_set")).alias("conjunto"),
        "opened_at",
        "deadline",
        "closed_at",
    )
