"""Busy sets and repeated ids are spread over tasks; results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from gridwatch.operators import alerts, cleaning, feed, history
from gridwatch import schemas


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-01 {text}")


def occurrences(spark, rows):
    rows = [(i, s, "NORTE", "TRAFO", ci, a, b, 60) for i, (s, ci, a, b) in enumerate(rows)]
    return spark.createDataFrame(rows, schemas.OCCURRENCES)


def test_episodes_merge_spans_that_touch(spark):
    occ = occurrences(
        spark,
        [
            ("A", 5, t("10:00"), t("11:00")),
            ("A", None, t("10:00"), t("10:10")),
            ("A", 7, t("11:00"), t("11:30")),  # opens as the first closes
            ("A", 1, t("11:31"), None),
            ("A", 2, t("15:00"), t("15:05")),
            ("B", 3, t("10:30"), t("10:30")),
        ],
    )
    got = {tuple(r) for r in history.outage_episodes(occ).collect()}
    assert got == {
        ("A", t("10:00"), t("11:30"), 3, 12, 7),
        ("A", t("11:31"), None, 2, 3, 2),
        ("B", t("10:30"), t("10:30"), 1, 3, 3),
    }


def test_repeat_offenders_count_openings_at_one_instant(spark):
    day = dt.timedelta(days=1)
    rows = [("A", 1, t("10:00"), None)] * 3 + [("A", 1, t("10:00") + 7 * day, None), ("A", 1, t("09:59") + 7 * day, None)]
    got = history.repeat_offenders(occurrences(spark, rows), threshold=4).collect()
    # The three openings are exactly seven days old at the last one.
    assert [tuple(r) for r in got] == [("A", 4, t("09:59") + 7 * day)]


def test_sessions_end_at_a_gap_of_thirty_minutes(spark):
    at = [("10:00", 1), ("10:00", -1), ("10:29", 1), ("10:59", 1), ("11:00", -1)]
    rows = [(i, i, "A", sign, 1, t(x), t(x)) for i, (x, sign) in enumerate(at)]
    got = feed.set_sessions(spark.createDataFrame(rows, schemas.CHANGES), min_changes=2).collect()
    assert {tuple(r) for r in got} == {("A", t("10:00"), t("10:29"), 3, 2), ("A", t("10:59"), t("11:00"), 2, 1)}


def test_rows_of_a_repeated_id_are_spread(spark):
    raw = spark.range(4000).select(
        F.lit(7).cast("long").alias("occurrence_id"),
        F.lit("A").alias("conjunto"),
        F.lit("NORTE").alias("regional"),
        F.lit("TRAFO").alias("abrangencia"),
        F.col("id").alias("ci"),
        F.expr("TIMESTAMP_NTZ '2024-03-01 10:00:00'").alias("opened_at"),
        F.lit(None).cast("string").alias("closed_at"),
        F.lit(60).cast("long").alias("sla_minutes"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        sizes = [r["count"] for r in cleaning.rejected_occurrences(raw).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and len(sizes) > 2 and max(sizes) < 3000


def test_digests_sum_up_each_run(spark):
    runs = spark.createDataFrame(
        [("r1", t("10:00")), ("r2", t("11:00")), ("r3", t("12:00"))], "run_id string, as_of timestamp_ntz"
    )
    deltas = spark.createDataFrame(
        [("r1", "B_1", "NEW", 2, 2, 10), ("r1", "A", "NEW", 1, 1, 5), ("r1", "C", "CLEARED", 0, -4, 0)],
        "run_id string, conjunto string, trend string, n_open bigint, delta bigint, ci_total bigint",
    )
    breakdowns = spark.createDataFrame(
        [("r1", "A", "SUL", None, 1, 5), ("r1", "B_1", "SUL", None, 1, 4), ("r1", "B_1", "NORTE", "TRAFO", 1, 6)],
        "run_id string, conjunto string, regional string, abrangencia string, n_open bigint, ci_total bigint",
    )
    failed = alerts.contingency_alert(spark, t("12:00"), "r3")
    got = {r["run_id"]: r["message"] for r in alerts.format_digests(runs, deltas, breakdowns, failed).collect()}
    assert got["r1"].split("\n") == [
        "📋 *DIGEST* 2024-03-01 10:00:00: 3 alerts, 3 open (-1), CI 15",
        "🆕 *NEW* 3 open (+3), CI 15: A, B\\_1",
        "✅ *CLEARED* 0 open (-4), CI 0: C",
        "- NORTE / TRAFO: 1 open, CI 6",
        "- SUL / ?: 2 open, CI 9",
    ]
    assert got["r2"] == "📋 *DIGEST* 2024-03-01 11:00:00: 0 alerts, 0 open (+0), CI 0"
    assert got["r3"] == alerts.contingency_message(t("12:00"))


def test_repeat_offenders_never_add_up_a_window_anew(spark):
    # Spark adds up a sliding window again for every row, which takes time by the square of a set's openings.
    crowd = spark.range(5000).select(
        F.lit("A").alias("conjunto"), F.timestamp_add("SECOND", F.col("id"), F.expr("TIMESTAMP_NTZ '2024-03-01 10:00:00'")).alias("opened_at")
    )
    got = history.repeat_offenders(crowd)
    assert [tuple(r) for r in got.collect()] == [("A", 5000, t("10:00:19"))]
    assert "RangeFrame" not in got._jdf.queryExecution().toString()
