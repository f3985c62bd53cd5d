"""Reviews of history and the workbook on small made-up tables."""

import datetime as dt
import random

import pytest

from gridwatch import schemas
from gridwatch.functions.scan import rank_descending
from gridwatch.operators import criticality, history, matching, restoration, together
from gridwatch.plans import export, incremental, workbooks


def at(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def occurrences(spark, rows):
    """(conjunto, opened, closed[, ci, regional, scope]) as clean occurrences."""
    full = []
    for i, (name, opened, closed, *more) in enumerate(rows):
        ci, regional, scope = (*more, *(1, "NORTE", "TRAFO")[len(more) :])
        full.append((i, name, regional, scope, ci, at(opened), closed and at(closed), 60))
    return spark.createDataFrame(full, schemas.OCCURRENCES)


def test_ranks_are_global_with_ties_across_partitions(spark):
    rng = random.Random(2)
    values = [rng.choice([0, 1, 2, 1000, 10**6, rng.randrange(10**12)]) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v long").repartition(9)
    got = {r.i: r.place for r in rank_descending(rows, "v", "place").collect()}
    assert got == {i: 1 + sum(w > v for w in values) for i, v in enumerate(values)}


def test_matrix_review_proposes_by_lost_minutes(spark):
    rows = [
        ("A", "03-01 00:00", "03-01 01:00", 10),  # 600 customer minutes
        ("B", "03-01 00:00", "03-01 00:10", 60),  # 600 too
        ("C", "03-01 00:00", "03-01 00:01", None),
        ("C", "03-01 00:00", None, 9999),  # still open, so it doesn't count
        ("D", "03-01 00:00", "03-01 00:00:59", 5),
    ]
    workbook = spark.createDataFrame([("a", "sim"), ("C", "S"), ("idle", "1"), ("B", "no")], schemas.CRITICALITY)
    got = {tuple(r) for r in criticality.matrix_review(occurrences(spark, rows), workbook).collect()}
    assert got == {
        ("A", True, 600, 1, None),
        ("B", False, 600, 1, "ADD"),
        ("C", True, 0, 3, None),
        ("D", False, 0, 3, "ADD"),
        ("IDLE", True, 0, 3, None),
    }


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_keys_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    parts = ["SÃO", "JOSÉ", "ALTO", "BAIXO", "NORTE", "SERRA", "RIO", "X", "VILA NOVA", "PLANALTO"]
    keys = {" ".join(rng.sample(parts, rng.randint(1, 4))) for _ in range(60)} | {"A", "ZZ", "💡 LUZ"}
    names = {"Q", "WWWWWWWWWWWWWWWWWWWWWWWWWW", "B", "💡💡", *rng.sample(sorted(keys), 5)}
    for key in rng.sample(sorted(keys), 30):
        letters = list(key)
        for _ in range(rng.randint(1, 5)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "K", "É", "OR"])
        names.add("".join(letters).strip() or "N")
    names = {" ".join(n.split()) for n in names}
    workbook = spark.createDataFrame([(k.lower(), rng.choice(["SIM", "NÃO", None])) for k in keys for _ in range(2)], schemas.CRITICALITY)
    critical = {r.conjunto for r in criticality.critical_sets(workbook).collect()}
    clean = occurrences(spark, [(n, "03-01 00:00", None) for n in names for _ in range(2)])
    want = set()
    for name in names - keys:
        least = min(_distance(name, k) for k in keys)
        want |= {(name, k, least, k in critical, 2) for k in keys if _distance(name, k) == least}
    assert {tuple(r) for r in matching.nearest_keys(clean, workbook).collect()} == want
    assert matching.nearest_keys(clean, workbook.limit(0)).count() == 0


def test_restoration_curve_counts_open_outages_as_at_risk(spark):
    rows = [
        ("A", "03-01 11:50", "03-01 11:55"),  # 5 minutes
        ("A", "03-01 11:50", "03-01 11:55"),
        ("A", "03-01 11:53", None),  # open for 7 minutes
        ("A", "03-01 11:40", "03-01 11:50"),  # 10 minutes
        ("A", "03-01 11:30", "03-01 13:00"),  # closes later: open for 30 minutes
        ("A", "03-01 12:30", None),  # opens later
    ]
    got = [tuple(r) for r in restoration.restoration_curve(occurrences(spark, rows), "2024-03-01 12:00:00").orderBy("minutes").collect()]
    assert got == [("TRAFO", 5, 5, 2, pytest.approx(0.4)), ("TRAFO", 10, 2, 1, pytest.approx(0.7))]


def test_rolling_percentiles_stay_near_the_exact_ones(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(6000):
        opened = at("01-01 00:00") + dt.timedelta(minutes=rng.randrange(60 * 24 * 50))
        closed = opened + dt.timedelta(seconds=int(60 * rng.lognormvariate(4, 1)))
        rows.append((len(rows), "A", rng.choice(["NORTE", None]), None, 1, opened, closed, 60))
    clean = spark.createDataFrame(rows, schemas.OCCURRENCES)
    got = restoration.rolling_percentiles(restoration.daily_restoration(clean), "2024-01-28", "2024-02-20").collect()
    assert len(got) == 2 * 24
    for r in got:
        first = r.period_end - dt.timedelta(days=27)
        minutes = sorted(int((x[6] - x[5]).total_seconds() // 60) for x in rows if x[2] == r.regional and first <= x[6].date() <= r.period_end)
        assert r.n_closed == len(minutes)
        for q, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, m in enumerate(minutes) if m == found]
            assert min(abs(rank - q * len(minutes)) for rank in ranks) <= 0.01 * len(minutes) + 1


@pytest.mark.parametrize("block", [together.TOGETHER, 2])
def test_sets_failing_together_by_hand(spark, block):
    rows = [
        ("A", "03-01 10:00", "03-01 11:00"),
        ("A", "03-01 10:30", "03-01 12:00"),  # one outage until 12:00
        ("B", "03-01 11:30", "03-01 11:40"),
        ("B", "03-01 11:50", "03-01 13:00"),
        ("C", "03-01 12:00", "03-01 12:00"),  # no time at all
        ("C", "02-28 00:00", "03-03 00:00", 1, "SUL"),
        ("D", "03-01 13:00", "03-02 13:00"),  # begins when B ends
        ("E", "03-01 23:00", "03-02 01:00"),
        ("E", "03-01 10:00", None),
    ]
    got = {tuple(r) for r in together.sets_failing_together(occurrences(spark, rows), block).collect()}
    assert got == {("NORTE", "A", "B", 2, 20.0, 20 / 180), ("NORTE", "D", "E", 1, 120.0, 120 / 1440)}


def test_unusual_load_finds_the_peak_only(spark):
    rows = [("STEADY", "01-01 00:00", None)] * 9
    rows += [("PEAK", "02-07 08:30", "02-07 09:30")] * 5 + [("PEAK", "02-08 08:30", "02-08 09:30")] * 3
    critical = spark.createDataFrame([("STEADY",), ("PEAK",)], "conjunto string")
    got = history.unusual_load(occurrences(spark, rows), critical, "2024-01-01 00:00:00", "2024-03-31 23:00:00").collect()
    assert [tuple(r) for r in got] == [("PEAK", at("02-07 09:00"), 5, 0.0, 0.0)]


def test_workbook_versions_hold_from_their_instant_on(spark, root):
    def workbook(*names):
        return spark.createDataFrame([(n, "sim") for n in names] + [("OTHER", "x")], schemas.CRITICALITY)

    clean = occurrences(spark, [(n, t, None) for t in ("01-31 23:59:59", "02-01 00:00", "02-29 23:59:59", "03-01 00:00") for n in ("A", "B")])
    assert workbooks.critical_at_opening(spark, root, clean).count() == 0
    workbooks.store_version(spark, root, workbook("B"), "2024-03-01 00:00:00")
    workbooks.store_version(spark, root, workbook("B"), "2024-02-01 00:00:00")
    workbooks.store_version(spark, root, workbook(" a "), "2024-02-01 00:00:00")  # stored again
    got = {tuple(r)[1:] for r in workbooks.critical_at_opening(spark, root, clean).collect()}
    assert got == {
        ("A", at("02-01 00:00"), at("02-01 00:00"), False),
        ("A", at("02-29 23:59:59"), at("02-01 00:00"), False),
        ("B", at("03-01 00:00"), at("03-01 00:00"), True),
    }
    assert [r.valid_to for r in workbooks.read_versions(spark, root).orderBy("valid_from").collect()] == [at("03-01 00:00"), None]


def test_export_without_critical_occurrences_is_empty(spark, root):
    clean = occurrences(spark, [("A", "03-01 10:00", None)])
    none = spark.createDataFrame([], "conjunto string")
    exported = export.export_critical_occurrences(spark, clean, none, "2024-03-01 12:00:00", f"{root}/export")
    assert exported.columns == export.EXPORT_COLUMNS and exported.count() == 0


def test_estimates_use_only_what_was_known(spark):
    rng, rows = random.Random(9), []
    for hour in range(24 * 90):
        storm = hour // 24 % 10 == 3
        for _ in range(rng.randint(8, 10) if storm else rng.randint(1, 3)):
            opened = at("01-01 00:00") + dt.timedelta(hours=hour, minutes=rng.randrange(60))
            minutes = rng.randint(280, 320) if storm else rng.randint(90, 110)
            rows.append((len(rows), "A", "NORTE", rng.choice(["TRAFO", None]), 1, opened, opened + dt.timedelta(minutes=minutes), 60))
    clean = spark.createDataFrame(rows, schemas.OCCURRENCES)
    got = {r.occurrence_id: r for r in restoration.estimate_restoration(clean, "2024-02-20 00:00:00").collect()}
    assert set(got) == {r[0] for r in rows if r[5] > at("02-20 00:00")}
    assert sum(abs(r.actual_minutes - r.estimated_minutes) for r in got.values()) / len(got) < 40
    # What happens after an instant changes no estimate made by then.
    moment = at("03-10 12:30")
    other = [(*r[:6], None, r[7]) if r[6] > moment else r for r in rows if r[5] <= moment]
    other += [(10**6 + i, "B", "SUL", "TRAFO", 1, moment + dt.timedelta(minutes=i), None, 60) for i in range(1, 300)]
    again = {r.occurrence_id: r.estimated_minutes for r in restoration.estimate_restoration(spark.createDataFrame(other, schemas.OCCURRENCES), "2024-02-20 00:00:00").collect()}
    assert all(again[r[0]] == got[r[0]].estimated_minutes for r in rows if at("02-20 00:00") < r[5] <= moment)
    assert restoration.estimate_restoration(clean, "2023-01-01 00:00:00").where("estimated_minutes = 0").count() == len(rows)


def test_a_broken_load_is_repeated_and_a_finished_one_is_not(spark, root):
    asked = []

    def source(*rows, fails=False):
        def read(since, until):
            asked.append((since, until))
            if fails:
                raise ConnectionError("made-up failure")
            return occurrences(spark, rows)

        return read

    march, april = at("03-01 00:00"), at("04-01 00:00")
    incremental.load_changes(spark, source(("A", "02-01 00:00", None), ("B", "02-02 00:00", None)), root, march)
    with pytest.raises(ConnectionError):
        incremental.load_changes(spark, source(fails=True), root, april)
    incremental.load_changes(spark, source(("A", "02-01 00:00", "03-05 00:00")), root, april)
    incremental.load_changes(spark, source(fails=True), root, april)
    assert asked == [(None, march), (march, april), (march, april)]
    got = {(r.conjunto, r.closed_at, r.first_load, r.last_load) for r in incremental.read_copy(spark, root).collect()}
    assert got == {("A", at("03-05 00:00"), march, april), ("B", None, march, march)}
