"""A SparkSession configured the way the monitor expects."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Keeps the state of streams on disk instead of in the executors' memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the jobs rely on: zone-free wall-clock times, adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition
# coalescing) and no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridwatch", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_by_value(*modules) -> None:
    """Serialise functions of these modules (and their submodules) by value
    when Spark sends them to Python workers, so executors can run them
    without the package being installed there."""
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
