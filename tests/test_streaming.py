"""Streaming jobs on a small made-up change feed delivered in two parts."""

import datetime as dt
import random
import shutil
from pathlib import Path

from pyspark.sql import functions as F

import fixture
from gridwatch import schemas
from gridwatch.operators import feed
from gridwatch.plans import reports, store
from gridwatch.streaming import feeds, incidents, monitor


def ts(h, m=0):
    return dt.datetime(2024, 3, 1, h, m)


# change_id, occurrence_id, conjunto, sign, ci, event_ts, ingested_at
PART_ONE = [
    (1, 1, "ALFA", 1, 100, ts(8), ts(8, 1)),
    (2, 2, " alfa ", 1, 20, ts(9), ts(9, 1)),
    (3, 3, "BETA", 1, 50, ts(9), ts(9, 2)),
    (4, 9, "OMEGA", 1, 900, ts(9), ts(9, 2)),
    (5, 5, None, 1, 5, ts(9), ts(9, 3)),
    (6, 4, "DELTA", -1, 10, ts(2), ts(9, 30)),  # closing that arrives before its opening, late
]
PART_TWO = [
    (2, 2, " alfa ", 1, 20, ts(9), ts(9, 1)),  # redelivered copy across the restart
    (7, 3, "BETA", -1, 50, ts(10), ts(10, 1)),
    (8, 4, "DELTA", 1, 10, ts(1), ts(10, 2)),
    (9, 6, "DELTA", 1, None, ts(10, 30), ts(10, 31)),
]


def write(spark, rows, path):
    spark.createDataFrame(rows, schemas.CHANGES).write.mode("overwrite").parquet(path)


def expected_counts():
    seen = {r[0]: r for r in PART_ONE + PART_TWO}
    critical = {"ALFA", "BETA", "GAMA_1", "DELTA", "SÃO JOSÉ", "SIGMA"}
    out = {}
    for _, _, name, sign, ci, _, _ in seen.values():
        name = " ".join(name.split()).upper() if name else None
        if name in critical:
            n, c = out.get(name, (0, 0))
            out[name] = (n + sign, c + sign * (ci or 0))
    return {(k, n, c) for k, (n, c) in out.items() if n > 0}


def test_monitor_survives_a_restart(spark, tmp_path):
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    matrix = lambda: fixture.matrix(spark)
    for name, rows in (("one", PART_ONE), ("two", PART_TWO)):
        write(spark, rows, f"{landing}/{name}")
        stream = spark.readStream.schema(schemas.CHANGES).option("recursiveFileLookup", "true").parquet(landing)
        monitor.monitor_stream(spark, stream, matrix, state, ckpt).awaitTermination()
    got = {(r["conjunto"], r["n_open"], r["ci_total"]) for r in monitor.latest_panorama(spark, state).collect()}
    assert got == expected_counts()
    runs = [r["run_id"] for r in spark.read.parquet(f"{state}/runs").select("run_id").collect()]
    assert len(runs) >= 2 and len(set(runs)) == len(runs)


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for name, rows in (("one", PART_ONE), ("two", PART_TWO)):
        write(spark, rows, f"{landing}/{name}")
        stream = spark.readStream.schema(schemas.CHANGES).option("recursiveFileLookup", "true").parquet(landing)
        feeds.ingest_changes(stream, out, ckpt).awaitTermination()
    landed = spark.read.parquet(out)
    assert landed.count() == 9 and landed.select("change_id").distinct().count() == 9
    assert landed.filter(F.col("change_id") == 2).first()["conjunto"] == "ALFA"


def test_late_changes_and_incident_state(spark, tmp_path):
    landing = str(tmp_path / "in")
    write(spark, PART_ONE + PART_TWO, f"{landing}/all")
    stream = lambda: spark.readStream.schema(schemas.CHANGES).parquet(f"{landing}/all")
    feeds.late_changes(stream(), str(tmp_path / "late"), str(tmp_path / "c1")).awaitTermination()
    late = spark.read.parquet(str(tmp_path / "late")).collect()
    assert {r["change_id"] for r in late} == {6, 8}
    feeds.occurrence_state(spark, stream(), str(tmp_path / "state"), str(tmp_path / "c2")).awaitTermination()
    state = {r["occurrence_id"]: r for r in feeds.read_state(spark, str(tmp_path / "state")).collect()}
    assert state[4]["opened_at"] == ts(1) and state[4]["closed_at"] == ts(2) and not state[4]["is_open"]
    assert state[2]["is_open"] and state[2]["conjunto"] == "ALFA"


def test_incident_state_upserts_across_batches(spark, tmp_path):
    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for name, rows in (("one", PART_ONE), ("two", PART_TWO)):
        write(spark, rows, f"{landing}/{name}")
        stream = spark.readStream.schema(schemas.CHANGES).option("recursiveFileLookup", "true").parquet(landing)
        feeds.occurrence_state(spark, stream, state, ckpt).awaitTermination()
    rows = {r["occurrence_id"]: r for r in feeds.read_state(spark, state).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 9]
    assert rows[3]["opened_at"] == ts(9) and rows[3]["closed_at"] == ts(10) and not rows[3]["is_open"]
    assert rows[4]["opened_at"] == ts(1) and rows[4]["conjunto"] == "DELTA"
    assert rows[6]["ci"] is None and rows[6]["is_open"]
    assert rows[5]["conjunto"] is None


def test_incident_state_compaction_keeps_the_table(spark, tmp_path):
    import os

    landing, state, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for name, rows in (("one", PART_ONE), ("two", PART_TWO)):
        write(spark, rows, f"{landing}/{name}")
        stream = spark.readStream.schema(schemas.CHANGES).option("recursiveFileLookup", "true").parquet(landing)
        feeds.occurrence_state(spark, stream, state, ckpt, compact_every=1).awaitTermination()
    assert any(d.endswith(feeds.COMPACTED) for d in os.listdir(state))
    compacted = sorted(tuple(r) for r in feeds.read_state(spark, state).collect())
    everything = spark.read.parquet(*[f"{state}/{d}" for d in os.listdir(state) if not d.endswith(feeds.COMPACTED) and d.startswith("batch=")])
    assert len(compacted) == 7
    assert {r[0] for r in compacted} == {r["occurrence_id"] for r in everything.collect()}
    rows = {r["occurrence_id"]: r for r in feeds.read_state(spark, state).collect()}
    assert rows[3]["opened_at"] == ts(9) and rows[3]["closed_at"] == ts(10) and not rows[3]["is_open"]
    assert rows[4]["opened_at"] == ts(1) and rows[4]["closed_at"] == ts(2)
    assert rows[2]["conjunto"] == "ALFA" and rows[2]["is_open"]


def test_sessions_split_on_thirty_minute_gaps(spark):
    rows = [(i, i, "ALFA", 1, 1, ts(8) + dt.timedelta(minutes=10 * i), ts(12)) for i in range(6)]
    rows += [(10 + i, 10 + i, "ALFA", -1, 1, ts(11) + dt.timedelta(minutes=29 * i), ts(12)) for i in range(5)]
    rows += [(20, 20, "ALFA", 1, 1, ts(11), ts(12))]  # same instant as another change
    df = spark.createDataFrame(rows, schemas.CHANGES)
    got = sorted((r["session_start"], r["n_changes"], r["n_openings"]) for r in feed.set_sessions(df).collect())
    assert got == [(ts(8), 6, 6), (ts(11), 6, 1)]


def test_later_file_first_loses_nothing(spark, tmp_path):
    """Changes that arrive days after newer ones still count."""
    old = [(c, o, s, sign, ci, e - dt.timedelta(days=9), i - dt.timedelta(days=9)) for c, o, s, sign, ci, e, i in PART_ONE]
    source = str(tmp_path / "feed")
    for i, rows in enumerate((PART_TWO, old)):
        spark.createDataFrame(rows, schemas.CHANGES).coalesce(1).write.mode("append").parquet(source)
        stream = monitor.read_change_stream(spark, source)
        feeds.ingest_changes(stream, str(tmp_path / "landed"), str(tmp_path / "checkpoint")).awaitTermination()
    landed = spark.read.parquet(str(tmp_path / "landed")).select("change_id").collect()
    assert sorted(r["change_id"] for r in landed) == list(range(1, 10))


def test_batch_without_set_names_records_nothing(spark, root):
    rows = [(1, 1, None, 1, 5, ts(9), ts(9))]
    counts = monitor.net_counts(spark.createDataFrame(rows, schemas.CHANGES))
    monitor.alert_batch(spark, counts, 0, lambda: fixture.matrix(spark), root)
    assert monitor.latest_panorama(spark, root).count() == 0


def _random_feed():
    """Made-up incidents whose changes arrive late, twice and in any order."""
    rng, rows = random.Random(6), []
    for i in range(80):
        opened = ts(0) + dt.timedelta(minutes=rng.randrange(2000))
        closed = opened + dt.timedelta(minutes=rng.randrange(200))
        changes = [(1, opened)] * (i % 9 > 0) + [(-1, closed)] * (i % 7 > 0)
        for sign, event in changes:
            seen = event + dt.timedelta(minutes=rng.choice([0, 1, 30, 600]))
            rows += [(len(rows), i, rng.choice([f"S{i % 5}", f" s{i % 5} ", None]) if i % 5 else None, sign, 1, event, seen)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _in_parts(spark, folder, rows, start):
    """Deliver the feed in four files, with a restart after the second; one file makes a batch."""
    Path(folder).mkdir(parents=True)
    changes = monitor.read_change_stream(spark, folder, files_per_trigger=1)
    for part in range(4):
        write(spark, rows[part::4], f"{folder}-part")
        for file in Path(f"{folder}-part").glob("*.parquet"):
            shutil.copy(file, f"{folder}/{part}-{file.name}")
        if part % 2:
            start(changes).awaitTermination()


def test_restoration_times_follow_late_changes(spark, root):
    rows = _random_feed()
    _in_parts(spark, f"{root}-feed", rows, lambda c: incidents.restoration_times(spark, c, f"{root}/times", f"{root}/checkpoint"))
    opened, closed, names = {}, {}, {}
    for _, i, name, sign, _, event, _ in rows:
        (opened if sign == 1 else closed)[i] = event
        names[i] = names.get(i) or (name and name.strip().upper())
    groups = {}
    for i, start in opened.items():
        minutes = (closed[i] - start).total_seconds() / 60 if i in closed else None
        groups.setdefault((names[i], start.date()), []).append(minutes)
    want = set()
    for key, found in groups.items():
        over = [m for m in found if m is not None]
        want.add((*key, len(found), len(found) - len(over), round(sum(over) / len(over), 6) if over else None, max(over, default=None)))
    got = incidents.read_restoration_times(spark, f"{root}/times").collect()
    assert {(*r[:4], r[4] and round(r[4], 6), r[5]) for r in got} == {(*w[:4], w[4], w[5]) for w in want} and len(got) == len(want)


def test_alarms_are_raised_once_and_withdrawn(spark, root):
    rows = _random_feed()
    limits = {i: 30 * (i % 4) or None for i in range(75)}
    table = spark.createDataFrame([(i, f"S{i % 5}", m) for i, m in limits.items()], "occurrence_id long, conjunto string, sla_minutes long")
    _in_parts(spark, f"{root}-feed", rows, lambda c: incidents.sla_alarms(spark, c, table, f"{root}/alarms", f"{root}/checkpoint"))
    now, opened, closed = max(r[6] for r in rows), {}, {}
    for _, i, _, sign, _, event, seen in rows:
        (opened if sign == 1 else closed)[i] = (event, seen)
    want = []
    for i, (start, seen) in opened.items():
        if limits.get(i):
            deadline = start + dt.timedelta(minutes=limits[i] + 1)
            alarm_at = max(deadline, seen)
            met = closed[i][1] if i in closed and closed[i][0] < deadline else None
            if alarm_at <= now and (met is None or met > alarm_at):
                want.append((i, f"S{i % 5}", deadline, alarm_at, met))
    assert sorted(map(tuple, incidents.read_alarms(spark, f"{root}/alarms").collect())) == sorted(want)
    assert any(w[4] for w in want) and len(want) > 10


def test_a_batch_reads_only_the_run_before_it(spark, root, monkeypatch):
    counts = spark.createDataFrame([("ALFA", 2, 20, ts(8))], "conjunto string, n_open long, ci_total long, last_event timestamp_ntz")
    matrix = lambda: fixture.matrix(spark)
    monitor.alert_batch(spark, counts, 3, matrix, root)

    def refuse(*args):
        raise AssertionError("the run table was read")

    with monkeypatch.context() as patched:
        patched.setattr(store, "read_runs", refuse)
        monitor.alert_batch(spark, counts.withColumn("n_open", F.lit(5).cast("long")), 5, matrix, root)
    assert monitor.latest_panorama(spark, root).collect() == [("ALFA", 5, 20)]
    assert "(+3)" in store.read_outbox(spark, root, monitor.batch_run_id(5)).first().message


def test_reports_stream_a_feed_kept_as_one_file_or_as_a_folder_of_files(spark, tmp_path):
    rows = spark.createDataFrame(PART_ONE + PART_TWO, schemas.CHANGES)
    rows.repartition(3).write.parquet(str(tmp_path / "many" / "occurrence_changes.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "written"))
    (tmp_path / "one").mkdir()
    shutil.copy(next((tmp_path / "written").glob("part-*")), tmp_path / "one" / "occurrence_changes.parquet")
    for folder in ("many", "one"):
        late = reports.stream_late_changes(spark, str(tmp_path / folder)).collect()
        assert {(r["change_id"], r["lateness_minutes"]) for r in late} == {(6, 450), (8, 542)}
        assert reports.stream_ingest_changes(spark, str(tmp_path / folder)).count() == 9
