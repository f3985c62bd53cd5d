"""Service indicators and the status table, with results worked out by hand."""

import datetime as dt

import pytest

from gridwatch import schemas
from gridwatch.operators import history, indicators
from gridwatch.plans.set_status import upsert_set_status


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{text}")


JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def occurrences(spark):
    rows = [
        ("A", 10, t("01-31 23:30"), t("02-01 00:15"), 45),  # over the turn of the month, just within its limit
        ("A", 2, t("01-31 23:00"), t("02-01 00:00"), 59),  # ends with the month, a minute late
        ("A", None, t("02-01 10:00"), None, 60),
        ("B", None, t("02-01 10:00"), t("02-01 10:00"), None),  # no length and no limit
    ]
    rows = [(i, s, "NORTE", "TRAFO", ci, a, b, sla) for i, (s, ci, a, b, sla) in enumerate(rows)]
    return spark.createDataFrame(rows, schemas.OCCURRENCES)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_minutes_are_split_by_month(occurrences):
    got = rows(indicators.customer_minutes_interrupted(occurrences, t("02-01 11:00")))
    # January: 10 customers for 30 minutes and 2 for 60. February: 10 for 15, and an unknown number for 60.
    assert got == [("A", JANUARY, 420, 2), ("A", FEBRUARY, 150, 2)]


def test_compliance_counts_the_month_of_closing(occurrences):
    assert rows(indicators.sla_compliance_monthly(occurrences)) == [("A", FEBRUARY, 2, 1, 0.5)]


def test_restore_time_weighs_by_customers(occurrences):
    a, b = rows(indicators.restore_time_by_set(occurrences))
    assert a == ("A", 2, 52.5, 60, pytest.approx((10 * 45 + 2 * 60) / 12))
    assert b == ("B", 1, 0, 0, None)


def test_daily_activity_counts_openings_and_closings_on_their_days(spark, occurrences):
    got = rows(indicators.daily_set_activity(occurrences, spark.createDataFrame([("B",)], "conjunto string")))
    assert got == [
        ("A", dt.date(2024, 1, 31), 2, 0, 12, False),
        ("A", FEBRUARY, 1, 2, 0, False),
        ("B", FEBRUARY, 1, 1, 0, True),
    ]


def test_peak_is_the_first_instant_with_most_open(occurrences):
    # An occurrence that closes as it opens is never open.
    assert rows(history.concurrent_peak(occurrences)) == [("A", 2, t("01-31 23:30")), ("B", 0, None)]


def test_status_keeps_sets_that_a_run_does_not_name(spark, tmp_path):
    def delta(*changes):
        return spark.createDataFrame(changes, "conjunto string, n_open bigint, trend string")

    first = upsert_set_status(spark, None, delta(("A", 3, "UP"), ("B", 1, "SAME")), t("03-01 10:00"), str(tmp_path / "1"))
    second = upsert_set_status(spark, first, delta(("A", 3, "SAME"), ("C", 2, "UP")), t("03-01 11:00"), str(tmp_path / "2"))
    assert rows(spark.read.parquet(second)) == [
        ("A", 3, "SAME", t("03-01 10:00")),
        ("B", 1, "SAME", None),
        ("C", 2, "UP", t("03-01 11:00")),
    ]
