"""Golden tests of the operators on the hand-written fixture."""

import hashlib

import fixture
from gridwatch.operators import alerts, cleaning, criticality, panorama, status


def test_cleaning_keeps_one_row_per_usable_occurrence(spark):
    clean = cleaning.clean_occurrences(fixture.occurrences(spark))
    rows = {r["occurrence_id"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert rows[2]["conjunto"] == "ALFA" and rows[2]["closed_at"] is None
    assert rows[8]["conjunto"] == "SÃO JOSÉ"
    assert rows[6]["conjunto"] == "DELTA"


def test_rejected_rows_carry_the_first_reason(spark):
    rejected = cleaning.rejected_occurrences(fixture.occurrences(spark)).collect()
    reasons = sorted((r["occurrence_id"] or -1, r["reason"]) for r in rejected)
    assert reasons == [
        (-1, "NO_ID"),
        (11, "NO_SET"),
        (12, "BAD_CLOSE_TIME"),
        (13, "BAD_CLOSE_TIME"),
        (14, "BAD_CLOSE_TIME"),
        (15, "DUP_ID"),
        (15, "DUP_ID"),
        (16, "NO_OPEN_TIME"),
    ]


def test_clean_and_rejected_add_up_to_distinct_rows(spark):
    raw = fixture.occurrences(spark)
    distinct = cleaning.normalised_rows(raw).count()
    assert cleaning.clean_occurrences(raw).count() + cleaning.rejected_occurrences(raw).count() == distinct


def test_critical_sets_normalise_keys_and_flags(spark):
    got = {r["conjunto"] for r in criticality.critical_sets(fixture.matrix(spark)).collect()}
    assert got == {"ALFA", "BETA", "GAMA_1", "DELTA", "SÃO JOSÉ", "SIGMA"}


def test_matrix_repeats_change_nothing(spark):
    twice = fixture.matrix(spark).unionByName(fixture.matrix(spark))
    assert sorted(criticality.critical_sets(twice).collect()) == sorted(
        criticality.critical_sets(fixture.matrix(spark)).collect()
    )


def test_open_boundaries(spark):
    clean = cleaning.clean_occurrences(fixture.occurrences(spark))
    ids = {r["occurrence_id"] for r in status.open_at(clean, fixture.t("11:00:00")).collect()}
    assert 3 not in ids  # closes exactly at as_of
    assert 4 in ids  # opens exactly at as_of


def test_service_minutes_truncate(spark):
    clean = cleaning.clean_occurrences(fixture.occurrences(spark))
    occ = status.with_sla(status.with_service_time(clean, fixture.t("11:00:00")))
    rows = {r["occurrence_id"]: r for r in occ.collect()}
    assert rows[6]["service_minutes"] == 14
    assert rows[7]["sla_status"] == "WITHIN"  # exactly on the limit
    assert rows[1]["sla_status"] == "BREACHED"
    assert rows[4]["sla_status"] == "UNKNOWN"


def _delta_rows(df):
    return {
        (r["conjunto"], r["prev_open"], r["n_open"], r["delta"], r["trend"], r["ci_total"], r["n_breached"], r["max_service_minutes"])
        for r in df.collect()
    }


def test_delta_between_two_instants(spark):
    clean = cleaning.clean_occurrences(fixture.occurrences(spark))
    crit = criticality.critical_sets(fixture.matrix(spark))
    one_pass = panorama.panorama_delta_between(clean, crit, fixture.t("10:00:00"), fixture.t("11:00:00"))
    assert _delta_rows(one_pass) == fixture.DELTA_AT_11
    stored = panorama.panorama_delta(
        panorama.panorama(clean, crit, fixture.t("10:00:00")), panorama.panorama(clean, crit, fixture.t("11:00:00")), crit
    )
    assert _delta_rows(stored) == fixture.DELTA_AT_11


def test_alert_messages_and_ids(spark):
    clean = cleaning.clean_occurrences(fixture.occurrences(spark))
    crit = criticality.critical_sets(fixture.matrix(spark))
    delta = panorama.panorama_delta_between(clean, crit, fixture.t("10:00:00"), fixture.t("11:00:00"))
    breakdown = panorama.impact_breakdown(clean, crit, fixture.t("11:00:00"))
    got = {r["conjunto"]: r for r in alerts.format_alerts(delta, breakdown, as_of=fixture.t("11:00:00")).collect()}
    assert {k: v["message"] for k, v in got.items()} == fixture.MESSAGES_AT_11
    expected_id = hashlib.sha256("20240301110000|PANORAMA|ALFA".encode()).hexdigest()
    assert got["ALFA"]["alert_id"] == expected_id and got["ALFA"]["run_id"] == "20240301110000"
    changed = alerts.format_alerts(delta, breakdown, as_of=fixture.t("11:00:00"), only_changed=True)
    assert "DELTA" not in {r["conjunto"] for r in changed.collect()}


def test_contingency_alert(spark):
    row = alerts.contingency_alert(spark, fixture.t("10:30:00")).first()
    assert row["message"] == "🚨 *CONTINGENCY* source unavailable at 2024-03-01 10:30:00"
    assert row["alert_id"] == hashlib.sha256(b"20240301103000|CONTINGENCY").hexdigest()
    assert row["conjunto"] is None


def test_markdown_escaping(spark):
    from pyspark.sql import functions as F

    from gridwatch.functions import markdown_escape

    row = spark.createDataFrame([("A_B*C[D`E\\F",)], "x string").select(markdown_escape(F.col("x"))).first()[0]
    assert row == "A\\_B\\*C\\[D\\`E\\\\F"


def test_running_totals_spread_a_hot_set(spark):
    """One set holding most rows: the two-level running sum equals a plain
    window, and its windows partition by time bucket as well as by set."""
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from gridwatch.functions.scan import running

    base = dt.datetime(2024, 3, 1)
    rows = [("HOT", base + dt.timedelta(minutes=7 * i), (i % 5) - 2) for i in range(3000)]
    rows += [("COLD", base + dt.timedelta(minutes=90 * i), 1) for i in range(50)]
    df = spark.createDataFrame(rows, "conjunto string, t timestamp_ntz, d int")
    got = running(df, ["conjunto"], "t", "d", "n")
    plain = df.withColumn(
        "n", F.sum("d").over(Window.partitionBy("conjunto").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sorted(got.collect()) == sorted(plain.select(*got.columns).collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan
    peak = running(df, ["conjunto"], "t", "d", "m", how="max")
    assert peak.filter(F.col("m") < F.col("d")).count() == 0


def test_top_sets_share_ranks_and_keep_boundary_ties(spark):
    from gridwatch import schemas
    from gridwatch.operators.panorama import top_sets_by_ci

    ci = [100, 90, 90] + [50] * 6 + [40, 40, 30]
    pano = spark.createDataFrame([(f"S{i}", 1, v, 0, None) for i, v in enumerate(ci)], schemas.PANORAMA)
    got = sorted((r["rank"], r["ci_total"]) for r in top_sets_by_ci(pano).collect())
    assert got == [(1, 100), (2, 90), (2, 90)] + [(4, 50)] * 6 + [(10, 40), (10, 40)]
    few = spark.createDataFrame([("A", 1, 5, 0, None), ("B", 1, 5, 0, None)], schemas.PANORAMA)
    assert sorted((r["rank"], r["conjunto"]) for r in top_sets_by_ci(few).collect()) == [(1, "A"), (1, "B")]
