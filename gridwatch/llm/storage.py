"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`. Where it is unset (a local
    session), a temporary folder takes its place for the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = tempfile.mkdtemp(prefix="gridwatch-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


class Scratch:
    """A new folder for one run's intermediate tables.

    Writing a table cuts the lineage: a lost executor costs the tasks of one
    step, never the steps before it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/gridwatch/{name}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write ``df`` as a table and return a DataFrame that reads it. The
        shuffle files of the write go as soon as it ends. A table can be split
        ``by`` a column, so that readers of one value skip the others' files."""
        before = self.spark.conf.get(_CLEAN, "false")
        self.spark.conf.set(_CLEAN, "true")
        try:
            writer = df.write.option("compression", "zstd")
            (writer.partitionBy(by) if by else writer).parquet(self.path(name))
        finally:
            self.spark.conf.set(_CLEAN, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that ``keep`` wrote and no later step reads."""
        jvm = self.spark._jvm
        for name in names:
            if name in self._made:
                where = jvm.org.apache.hadoop.fs.Path(self.path(name))
                where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
                self._made.discard(name)
