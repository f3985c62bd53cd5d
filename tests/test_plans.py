"""Physical-plan checks: the workbook side is broadcast when small, and no
Python evaluation appears in the SQL-only operators."""

import datetime as dt

from pyspark.sql import functions as F

import fixture
from gridwatch.operators import cleaning, criticality, panorama
from gridwatch.plans import audit, export
from gridwatch.plans.store import OK, SOURCE_UNAVAILABLE


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_workbook_is_broadcast_and_no_python_runs(spark, data_dir):
    folder = data_dir / "sf0.001"
    raw = spark.read.parquet(str(folder / "occurrences.parquet"))
    matrix = spark.read.parquet(str(folder / "criticality.parquet"))
    delta = panorama.panorama_delta_between(
        cleaning.clean_occurrences(raw), criticality.critical_sets(matrix), "2024-04-10 17:00:00", "2024-04-10 18:00:00"
    )
    delta.collect()
    text = plan_of(delta)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = data_dir / "sf0.001"
    matrix = spark.read.parquet(str(folder / "criticality.parquet"))
    text = plan_of(criticality.critical_sets(matrix))
    assert "ReadSchema: struct<conjunto:string,critico:string>" in text


def test_export_overwrites_only_written_days(spark, tmp_path):
    clean = cleaning.clean_occurrences(fixture.occurrences(spark))
    crit = criticality.critical_sets(fixture.matrix(spark))
    path = str(tmp_path / "export")
    other = export.critical_export(clean, crit, fixture.t("12:00:00")).withColumn("opened_day", F.lit(dt.date(2024, 2, 1)))
    other.write.partitionBy("opened_day").parquet(path)
    first = export.export_critical_occurrences(spark, clean, crit, fixture.t("12:00:00"), path).collect()
    again = export.export_critical_occurrences(spark, clean, crit, fixture.t("12:00:00"), path)
    days = {r["opened_day"] for r in again.collect()}
    assert days == {dt.date(2024, 2, 1), dt.date(2024, 3, 1)}
    assert sorted(first) == sorted(again.collect())
    assert again.filter(F.col("opened_day") == dt.date(2024, 3, 1)).count() == 8


def test_run_gaps(spark):
    hours = [h for h in range(24) if not 5 <= h <= 8]
    runs = spark.createDataFrame(
        [
            (f"2024041{h:02d}", dt.datetime(2024, 4, 10, h), SOURCE_UNAVAILABLE if h == 12 else OK, None, None, None, 1, None)
            for h in hours
        ],
        "run_id string, as_of timestamp_ntz, status string, n_extracted bigint, n_rejected bigint, n_open bigint, n_alerts bigint, error string",
    )
    got = sorted(tuple(r) for r in audit.run_gaps(runs, dt.timedelta(hours=1)).collect())
    assert got == [
        (dt.datetime(2024, 4, 10, 4), dt.datetime(2024, 4, 10, 9), 4, 0),
        (dt.datetime(2024, 4, 10, 11), dt.datetime(2024, 4, 10, 13), 1, 1),
    ]
