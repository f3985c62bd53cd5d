"""Laws that hold for any extract, checked on small generated ones.

Generated rows are made up for the tests; they mix valid rows with nulls,
repeats, junk close times and respelled set names.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.operators import cleaning, criticality, history, panorama

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
SETS = ["ALFA", "BETA", "GAMA_1", "SÃO JOSÉ", "OMEGA"]
MATRIX = [("ALFA", "SIM"), ("beta", " s "), ("GAMA_1", "1"), ("São José", "Sim"), ("OMEGA", "NÃO")]


def spelled(name):
    return st.sampled_from([name, name.lower(), f"  {name}\t", name.replace(" ", "  ")])


@st.composite
def occurrence(draw):
    opened = BASE + dt.timedelta(minutes=draw(st.integers(0, 24 * 60)))
    kind = draw(st.sampled_from(["open", "closed", "junk", "before", "blank"]))
    if kind == "closed":
        closed = (opened + dt.timedelta(minutes=draw(st.integers(0, 600)))).strftime("%Y-%m-%d %H:%M:%S")
    elif kind == "junk":
        closed = draw(st.sampled_from(["N/D", "?", "2024-02-30 10:00:00"]))
    elif kind == "before":
        closed = (opened - dt.timedelta(minutes=5)).strftime("%Y-%m-%d %H:%M:%S")
    elif kind == "blank":
        closed = " "
    else:
        closed = None
    return (
        draw(st.one_of(st.none(), st.integers(1, 40))),
        draw(st.one_of(st.none(), st.sampled_from(SETS).flatmap(spelled))),
        draw(st.sampled_from(["NORTE", "SUL", None])),
        draw(st.sampled_from(["TRAFO", "CHAVE"])),
        draw(st.one_of(st.none(), st.integers(1, 500))),
        opened,
        closed,
        draw(st.one_of(st.none(), st.sampled_from([30, 120, 600]))),
    )


extracts = st.lists(occurrence(), min_size=1, max_size=30).map(lambda rows: rows + rows[: len(rows) // 4])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, rows):
    raw = spark.createDataFrame(rows, schemas.RAW_OCCURRENCES)
    return raw, criticality.critical_sets(spark.createDataFrame(MATRIX, schemas.CRITICALITY))


@SETTINGS
@given(rows=extracts, hour=st.integers(1, 23))
def test_delta_sums_to_change_in_total(spark, rows, hour):
    raw, crit = frames(spark, rows)
    clean = cleaning.clean_occurrences(raw)
    prev, now = BASE + dt.timedelta(hours=hour - 1), BASE + dt.timedelta(hours=hour)
    delta = panorama.panorama_delta_between(clean, crit, prev, now)
    total = lambda at: panorama.panorama(clean, crit, at).agg(F.coalesce(F.sum("n_open"), F.lit(0))).first()[0]
    assert delta.agg(F.coalesce(F.sum("delta"), F.lit(0))).first()[0] == total(now) - total(prev)


@SETTINGS
@given(rows=extracts, hour=st.integers(0, 23))
def test_breakdown_sums_to_panorama(spark, rows, hour):
    raw, crit = frames(spark, rows)
    clean = cleaning.clean_occurrences(raw)
    at = BASE + dt.timedelta(hours=hour)
    summed = panorama.impact_breakdown(clean, crit, at).groupBy("conjunto").agg(
        F.sum("n_open").alias("n_open"), F.sum("ci_total").alias("ci_total")
    )
    pano = panorama.panorama(clean, crit, at).select("conjunto", "n_open", "ci_total")
    assert sorted(summed.collect()) == sorted(pano.collect())


@SETTINGS
@given(rows=extracts)
def test_clean_and_rejected_partition_distinct_rows(spark, rows):
    raw, _ = frames(spark, rows)
    distinct = cleaning.normalised_rows(raw).count()
    assert cleaning.clean_occurrences(raw).count() + cleaning.rejected_occurrences(raw).count() == distinct
    ids = [r["occurrence_id"] for r in cleaning.clean_occurrences(raw).collect()]
    assert len(ids) == len(set(ids))


@SETTINGS
@given(rows=extracts)
def test_respelling_set_names_changes_nothing(spark, rows):
    raw, _ = frames(spark, rows)
    respelled = raw.withColumn("conjunto", F.concat(F.lit("  "), F.lower("conjunto"), F.lit("\t")))
    assert sorted(cleaning.clean_occurrences(raw).collect()) == sorted(cleaning.clean_occurrences(respelled).collect())


@SETTINGS
@given(rows=extracts)
def test_history_equals_delta_tick_by_tick(spark, rows):
    raw, crit = frames(spark, rows)
    clean = cleaning.clean_occurrences(raw)
    start, step = BASE + dt.timedelta(hours=2), dt.timedelta(hours=4)
    ticks = [start + i * step for i in range(5)]
    hist = history.panorama_history(clean, crit, ticks[0], ticks[-1], step)
    got = sorted(tuple(r) for r in hist.select("as_of", "conjunto", "prev_open", "n_open", "delta", "trend").collect())
    want = []
    for i, at in enumerate(ticks):
        prev = ticks[i - 1] if i else BASE - dt.timedelta(days=3650)
        rows_at = panorama.panorama_delta_between(clean, crit, prev, at)
        if i == 0:
            rows_at = rows_at.filter(F.col("n_open") > 0).withColumn("prev_open", F.lit(0).cast("bigint"))
            rows_at = rows_at.withColumn("delta", F.col("n_open")).withColumn("trend", F.lit("NEW"))
        want += [(at, r["conjunto"], r["prev_open"], r["n_open"], r["delta"], r["trend"]) for r in rows_at.collect()]
    assert got == sorted(want)


@st.composite
def timed_rows(draw):
    n = draw(st.integers(1, 60))
    keys = draw(st.lists(st.sampled_from(["HOT", "HOT", "HOT", "A", "B"]), min_size=n, max_size=n))
    minutes = draw(st.lists(st.integers(0, 3 * 24 * 60), min_size=n, max_size=n))
    values = draw(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=n, max_size=n))
    return [(k, BASE + dt.timedelta(minutes=m), i, v) for i, (k, m, v) in enumerate(zip(keys, minutes, values))]


@SETTINGS
@given(rows=timed_rows(), how=st.sampled_from(["sum", "max"]), inclusive=st.booleans())
def test_two_level_running_total_equals_one_window(spark, rows, how, inclusive):
    from pyspark.sql import Window

    from gridwatch.functions.scan import running

    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id int, v int")
    got = running(df, ["k"], "t", "v", "r", how=how, tiebreak=["id"], inclusive=inclusive, bucket_seconds=3 * 3600)
    frame = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    agg = F.sum("v") if how == "sum" else F.max("v")
    plain = df.withColumn("r", agg.over(frame))
    if how == "sum":
        plain = plain.withColumn("r", F.coalesce(F.col("r"), F.lit(0)))
    assert sorted([tuple(r) for r in got.select("k", "t", "id", "v", "r").collect()], key=lambda x: x[2]) == sorted(
        [tuple(r) for r in plain.select("k", "t", "id", "v", "r").collect()], key=lambda x: x[2]
    )
