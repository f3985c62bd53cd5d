"""Reports on small made-up tables, with results worked out by hand."""

import datetime as dt

from gridwatch import schemas
from gridwatch.operators import cleaning, criticality, feed, history, panorama, status

NOON = "2024-03-01 12:00:00"


def at(text):
    """An instant of 1 March 2024, or of another day of 2024 where one is given."""
    return dt.datetime.fromisoformat(f"2024-{text}" if "-" in text else f"2024-03-01 {text}")


def occurrences(spark, rows):
    """(conjunto, opened, closed, ci, sla, regional, scope), the last two optional, as clean occurrences."""
    full = []
    for i, (name, opened, closed, ci, sla, *place) in enumerate(rows):
        regional, scope = place or ("NORTE", "TRAFO")
        full.append((i, name, regional, scope, ci, at(opened), closed and at(closed), sla))
    return spark.createDataFrame(full, schemas.OCCURRENCES)


def changes(spark, rows):
    """(occurrence, conjunto, sign, ci, event, ingested or None for at once) as changes."""
    full = [(i, o, s, sign, ci, at(t), at(seen or t)) for i, (o, s, sign, ci, t, seen) in enumerate(rows)]
    return spark.createDataFrame(full + full[:1], schemas.CHANGES)  # the first one is delivered twice


def sets(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "conjunto string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_changes_restate_the_hours_before_they_came(spark):
    late = [
        (1, " a", 1, 10, "10:30", "12:30"),
        (1, "A", -1, 10, "13:00", "12:59"),  # announced before it happened
        (2, "A", 1, None, "13:30", "15:00"),
        (3, "A", 1, 5, "08:00", "08:05"),
        (4, "B", 1, 7, "10:30", "12:30"),
    ]
    got = feed.restate_panoramas(changes(spark, late), sets(spark, "A"), "2024-03-01 10:00:00", "2024-03-01 14:00:00", dt.timedelta(hours=1))
    assert rows(got) == [
        (at("11:00"), "A", 1, 2, 5, 15),
        (at("12:00"), "A", 1, 2, 5, 15),
        (at("14:00"), "A", 1, 2, 5, 5),
    ]


def test_rejected_rows_are_repaired_where_the_feed_is_clear(spark):
    def raw(i, name, opened, closed):
        return (i, name, "NORTE", "TRAFO", 1, opened and at(opened), closed, 60)

    extract = [
        raw(1, None, "10:00", None),
        raw(2, "A", None, "2024-03-01 12:00:00"),
        raw(3, "A", "10:00", "not a time"),
        raw(4, "A", "10:00", "2024-03-01 09:00:00"),
        raw(5, None, "10:00", None),  # two openings
        raw(6, "A", "10:00", None),  # one id on two rows
        raw(6, None, "10:00", None),
        raw(7, "A", "10:00", None),  # nothing to repair
        raw(8, None, "10:00", None),  # two names
    ]
    known = [(i, " a", 1, 1, "11:00" if i == 2 else "10:00", None) for i in range(1, 9)]
    known += [(3, "A", -1, 1, "10:45", None), (5, "A", 1, 1, "10:05", None), (8, "B", -1, 1, "10:30", None)]
    got = cleaning.recover_rejected(spark.createDataFrame(extract, schemas.RAW_OCCURRENCES), changes(spark, known))
    assert rows(got.select("occurrence_id", "conjunto", "opened_at", "closed_at", "repaired")) == [
        (1, "A", at("10:00"), None, ["conjunto"]),
        (2, "A", at("11:00"), at("12:00"), ["opened_at"]),
        (3, "A", at("10:00"), at("10:45"), ["closed_at"]),
        (4, "A", at("10:00"), None, ["closed_at"]),
    ]


def test_breach_risk_is_the_share_of_similar_ones_that_took_too_long(spark):
    past = [("B", "08:00", end, 1, 60) for end in ("08:10", "08:30", "09:00", "09:01", "09:30")]
    now = [
        ("A", "11:30", None, 3, 60),
        ("A", "11:00", None, 4, 120, "SUL", "RAMAL"),  # none of this scope has closed
        ("A", "09:00", None, 5, 60),  # late already
        ("B", "09:00", "13:00", 6, 600),  # neither critical nor closed by noon
    ]
    got = status.breach_risk(occurrences(spark, past + now), sets(spark, "A"), NOON)
    # Of the four that took half an hour or more, two took over an hour.
    assert rows(got) == [(5, "A", "NORTE", "TRAFO", 3, 30, 30, 4, 0.5), (6, "A", "SUL", "RAMAL", 4, 60, 60, 0, None)]


def test_streaks_end_where_a_tick_is_missing_or_does_not_rise(spark):
    rises = [1, 2, 1, -1, 1, 1, None, 3]
    ticks, n = [], 0
    for k, rise in enumerate(rises):
        if rise is not None:
            n += rise
            ticks.append(("A", k, at(f"{k:02}:00"), rise, n))
    got = history.trend_streaks(spark.createDataFrame(ticks, schemas.schema_of("conjunto string, k bigint, as_of timestamp_ntz, delta bigint, n_open bigint")))
    assert rows(got) == [("A", at("00:00"), at("02:00"), 3, 4, 4)]


def test_reconciliation_names_every_disagreement(spark):
    clean = occurrences(
        spark,
        [
            ("A", "10:00", "11:00", 5, 60),
            ("A", "10:00", "11:00", 1, 60),
            ("A", "10:00", None, 1, 60),
            ("A", "10:00", "11:00", 1, 60),
        ],
    )
    known = [
        (0, " a ", 1, 5, "10:00", None),
        (0, "A", -1, 5, "11:00", None),
        (1, "A", 1, 2, "10:01", None),
        (2, "B", -1, 1, "10:30", None),
        (3, "A", 1, 1, "10:00", None),
        (3, None, -1, 1, "11:05", None),
        (9, "A", 1, 1, "10:00", None),
    ]
    assert rows(feed.reconcile_feed(clean, changes(spark, known))) == [
        (1, ["CI", "MISSING_CLOSING", "OPEN_TIME"]),
        (2, ["MISSING_OPENING", "SET", "UNEXPECTED_CLOSING"]),
        (3, ["CLOSE_TIME"]),
        (9, ["MISSING_IN_EXTRACT"]),
    ]


def test_workbook_conflicts_and_unmatched_sets(spark):
    keys = [(" a", "sim"), ("A", "não"), ("B", "s"), ("b ", "S"), ("C", "sim"), ("E", "no"), (None, "sim"), (None, "no")]
    workbook = spark.createDataFrame(keys, schemas.CRITICALITY)
    assert rows(criticality.matrix_conflicts(workbook)) == [("A", 2, 1, True, ["NÃO", "SIM"]), ("B", 2, 2, False, ["S"])]
    clean = occurrences(spark, [(n, "10:00", None, 1, 60) for n in "AABDD"])
    assert rows(criticality.unmatched_sets(clean, workbook)) == [("C", "NO_OCCURRENCES", 0), ("D", "NOT_IN_MATRIX", 2)]


def test_regional_totals_and_critical_share(spark):
    clean = occurrences(
        spark,
        [
            ("A", "10:00", None, 3, 60),
            ("B", "10:00", "12:01", None, 60, "NORTE", "RAMAL"),
            ("A", "10:00", None, 4, 60, "SUL", "TRAFO"),
            ("A", "10:00", None, 1, 60, None, "TRAFO"),
            ("A", "10:00", "12:00", 99, 60),  # closed at noon
            ("D", "10:00", None, 9, 60),
            ("D", "10:00", None, None, 60, "OESTE", "TRAFO"),
        ],
    )
    critical = sets(spark, "A", "B")
    assert rows(panorama.regional_rollup(clean, critical, NOON)) == sorted(
        [
            ("scope", "NORTE", "TRAFO", 1, 3, 1),
            ("scope", "NORTE", "RAMAL", 1, 0, 1),
            ("scope", "SUL", "TRAFO", 1, 4, 1),
            ("scope", None, "TRAFO", 1, 1, 1),
            ("regional", "NORTE", None, 2, 3, 2),
            ("regional", "SUL", None, 1, 4, 1),
            ("regional", None, None, 1, 1, 1),
            ("total", None, None, 4, 8, 2),
        ],
        key=str,
    )
    assert rows(panorama.critical_share_by_regional(clean, critical, NOON)) == [
        ("NORTE", 3, 2, 12, 3, 0.25),
        ("OESTE", 1, 0, 0, 0, None),
        ("SUL", 1, 1, 4, 4, 1.0),
        (None, 1, 1, 1, 1, 1.0),
    ]


def test_overdue_and_stale_begin_past_their_limits(spark):
    clean = occurrences(
        spark,
        [
            ("A", "11:00", None, 1, 60),  # just within its limit
            ("A", "10:59", None, 1, 60),
            ("A", "02-23 12:00", None, 1, None),  # seven days to the second
            ("B", "02-23 11:59:59", None, 1, None),
        ],
    )
    critical = sets(spark, "A")
    assert rows(status.sla_breaches(clean, critical, NOON)) == [(1, "A", "NORTE", "TRAFO", 1, at("10:59"), 61, 60, 1)]
    assert rows(status.stale_open_occurrences(clean, critical, NOON)) == [(3, "B", "NORTE", at("02-23 11:59:59"), 7, False)]
