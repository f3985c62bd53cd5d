"""Fixed schemas of the monitor's inputs, state and outputs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema_of(text: str) -> T.StructType:
    """A StructType from `name type, ...` text (flat, nullable columns)."""
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_schema = schema_of


# The warehouse extract as delivered: closed_at is still raw text.
RAW_OCCURRENCES = _schema(
    "occurrence_id bigint, conjunto string, regional string, abrangencia string, "
    "ci bigint, opened_at timestamp_ntz, closed_at string, sla_minutes bigint"
)

# One usable row per occurrence, with a parsed close time.
OCCURRENCES = _schema(
    "occurrence_id bigint, conjunto string, regional string, abrangencia string, "
    "ci bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, sla_minutes bigint"
)

REJECTED = _schema(
    "occurrence_id bigint, conjunto string, regional string, abrangencia string, "
    "ci bigint, opened_at timestamp_ntz, closed_at_text string, sla_minutes bigint, "
    "reason string"
)

CRITICALITY = _schema("conjunto string, critico string")

CHANGES = _schema(
    "change_id bigint, occurrence_id bigint, conjunto string, sign int, ci bigint, "
    "event_ts timestamp_ntz, ingested_at timestamp_ntz"
)

PANORAMA = _schema(
    "conjunto string, n_open bigint, ci_total bigint, n_breached bigint, "
    "max_service_minutes bigint"
)

BREAKDOWN = _schema(
    "conjunto string, regional string, abrangencia string, n_open bigint, ci_total bigint"
)

DELTA = _schema(
    "conjunto string, prev_open bigint, n_open bigint, delta bigint, trend string, "
    "ci_total bigint, n_breached bigint, max_service_minutes bigint"
)

ALERTS = _schema("alert_id string, run_id string, kind string, conjunto string, message string")

RECEIPTS = _schema("alert_id string, delivered boolean, error string")

RUNS = _schema(
    "run_id string, as_of timestamp_ntz, status string, n_extracted bigint, "
    "n_rejected bigint, n_open bigint, n_alerts bigint, error string"
)


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, for mapInPandas / applyInPandas output types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
