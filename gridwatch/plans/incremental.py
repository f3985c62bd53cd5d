"""Loading from the warehouse only what changed since the last load.

Under a root folder, `extracts/run_id=<yyyyMMddHHmmss>` holds the rows that a
load delivered and `loads` one record per finished load, written last.  The
next load starts where the latest record ends.  The copy is merged when it is
read: of each occurrence the latest delivered row counts.  So a load costs as
much as what it delivers, however large the copy is, and a load that broke off
leaves nothing that a reader sees.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwatch import schemas
from gridwatch.functions import as_instant, run_id_of
from gridwatch.plans import store

EXTRACTS = "extracts"
LOADS = "loads"

_LOADS = schemas.schema_of("run_id string, loaded_at timestamp_ntz")
_EXTRACTS = T.StructType([*schemas.OCCURRENCES.fields, *_LOADS.fields])

# Reads what opened or closed after the first instant (None: from the beginning) and up to the second.
Source = Callable[[dt.datetime | None, dt.datetime], DataFrame]


def last_load(spark: SparkSession, root: str) -> dt.datetime | None:
    """The instant of the latest finished load."""
    return store.read_table(spark, root, LOADS, _LOADS).agg(F.max("loaded_at")).first()[0]


def load_changes(spark: SparkSession, source: Source, root: str, as_of: dt.datetime | str) -> None:
    """Load what changed since the last load.  An instant that is not after the
    last load's has been loaded already, and nothing is read."""
    as_of = as_instant(as_of)
    since = last_load(spark, root)
    if since is not None and since >= as_of:
        return
    run_id = run_id_of(as_of)
    delivered = source(since, as_of).select(*schemas.OCCURRENCES.fieldNames())
    store.write_run_table(delivered.withColumn("loaded_at", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")), root, EXTRACTS, run_id)
    store.write_run_table(spark.createDataFrame([(run_id, as_of)], _LOADS), root, LOADS, run_id)


def read_copy(spark: SparkSession, root: str) -> DataFrame:
    """The stored copy: one row per occurrence as last delivered, with the
    instants of the first and the last load that delivered it."""
    finished = store.read_table(spark, root, LOADS, _LOADS).select("run_id")
    rows = store.read_table(spark, root, EXTRACTS, _EXTRACTS).join(finished, "run_id", "left_semi")
    columns = [c for c in schemas.OCCURRENCES.fieldNames() if c != "occurrence_id"]
    return (
        rows.groupBy("occurrence_id")
        .agg(F.max_by(F.struct(*columns), "loaded_at").alias("row"), F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
        .select("occurrence_id", "row.*", "first_load", "last_load")
    )
