"""Reading the monitor's tables with their declared schemas.

Columns are selected by name and checked against the declared types before
any work starts, so a missing or mistyped column fails the job early with an
error that names it.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridwatch import schemas


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns by name, failing on a missing or mistyped one."""
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{what}: missing column {field.name!r}")
        if present[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in schema.fields])


def read_occurrences(spark: SparkSession, path: str) -> DataFrame:
    """The raw occurrence extract from Parquet files."""
    return conform(spark.read.parquet(path), schemas.RAW_OCCURRENCES, "occurrences")


def read_criticality(spark: SparkSession, path: str) -> DataFrame:
    """The criticality workbook's rows, exported to Parquet."""
    return conform(spark.read.parquet(path), schemas.CRITICALITY, "criticality")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The occurrence change feed, read as a batch."""
    return conform(spark.read.parquet(path), schemas.CHANGES, "occurrence_changes")


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
