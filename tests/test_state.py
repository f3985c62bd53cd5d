"""Monitoring cycles, state and delivery on the hand-written fixture."""

import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import fixture
from gridwatch import schemas
from gridwatch.operators import cleaning
from gridwatch.plans import cycle, delivery, replay, retention, store
from gridwatch.session import ship_by_value

# The senders below run inside Spark tasks.
ship_by_value(sys.modules[__name__])


def loaders(spark):
    return (lambda: fixture.occurrences(spark)), (lambda: fixture.matrix(spark))


def fail():
    # Made-up failure with a made-up credential.
    raise ConnectionError("connect failed: password=s3cret user=bot")


def accept_but_beta(alert):
    if alert["conjunto"] == "BETA":
        raise ConnectionError("made-up refusal")


def messages(df):
    return {r["conjunto"]: r["message"] for r in df.collect()}


def test_first_run_is_all_new(spark, root):
    load, mat = loaders(spark)
    out = cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    assert {m.split(" ")[1] for m in messages(out).values()} == {"*NEW*"}
    assert set(messages(out)) == {"ALFA", "BETA", "DELTA", "SÃO JOSÉ"}


def test_second_run_compares_with_first(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    out = cycle.run_cycle(spark, load, mat, root, fixture.t("11:00:00"))
    assert messages(out) == fixture.MESSAGES_AT_11
    runs = store.read_runs(spark, root).orderBy("as_of").collect()
    assert [r["status"] for r in runs] == ["OK", "OK"]
    assert runs[1]["n_extracted"] == len(fixture.OCCURRENCES) and runs[1]["n_alerts"] == 5
    assert runs[1]["n_rejected"] == 8 and runs[1]["n_open"] == 5


def test_rerun_returns_stored_alerts(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    first = sorted(cycle.run_cycle(spark, load, mat, root, fixture.t("11:00:00")).collect())
    empty = lambda: fixture.occurrences(spark).limit(0)  # the input changed; the run is final
    again = sorted(cycle.run_cycle(spark, empty, mat, root, fixture.t("11:00:00")).collect())
    assert first == again
    assert store.read_runs(spark, root).count() == 2
    assert store.read_outbox(spark, root).count() == len(first) + 4


def test_contingency_keeps_state(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    failed = cycle.run_cycle(spark, fail, mat, root, fixture.t("10:30:00")).collect()
    assert len(failed) == 1 and failed[0]["kind"] == "CONTINGENCY"
    out = cycle.run_cycle(spark, load, mat, root, fixture.t("11:00:00"))
    assert messages(out) == fixture.MESSAGES_AT_11
    run = store.read_runs(spark, root).filter(F.col("status") == "SOURCE_UNAVAILABLE").first()
    assert run["n_alerts"] == 1 and run["n_extracted"] is None
    assert "s3cret" not in run["error"] and "bot" not in run["error"]
    assert store.read_panorama(spark, root, "20240301103000").count() == 0


def test_empty_extract_clears_everything(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    empty = lambda: fixture.occurrences(spark).limit(0)
    out = messages(cycle.run_cycle(spark, empty, mat, root, fixture.t("11:00:00")))
    assert set(out) == {"ALFA", "BETA", "DELTA", "SÃO JOSÉ"}
    assert all("*CLEARED*" in m and "\n" not in m for m in out.values())
    later = messages(cycle.run_cycle(spark, load, mat, root, fixture.t("12:00:00")))
    assert all("*NEW*" in m for m in later.values())


def test_missing_column_fails_early(spark, root):
    from gridwatch.sources.tables import SchemaMismatch

    load = lambda: fixture.occurrences(spark).drop("ci")
    with pytest.raises(SchemaMismatch, match="ci"):
        cycle.run_cycle(spark, load, lambda: fixture.matrix(spark), root, fixture.t("10:00:00"))


def test_mistyped_column_fails_before_staging(spark, root):
    from gridwatch.sources.tables import SchemaMismatch

    load = lambda: fixture.occurrences(spark).withColumn("ci", F.col("ci").cast("string"))
    with pytest.raises(SchemaMismatch, match="ci"):
        cycle.run_cycle(spark, load, lambda: fixture.matrix(spark), root, fixture.t("10:00:00"))
    assert not store.path_exists(spark, store.table_dir(root, store.STAGING))
    assert not store.path_exists(spark, store.table_dir(root, store.RUNS))


class Crash(RuntimeError):
    pass


def crash(run_id):
    raise Crash(run_id)


def test_crash_before_commit_is_retried(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    with pytest.raises(Crash):
        cycle.run_cycle(spark, load, mat, root, fixture.t("11:00:00"), before_commit=crash)
    assert {r["run_id"] for r in delivery.pending_alerts(spark, root).collect()} == {"20240301100000"}
    assert store.previous_good_run(spark, root, fixture.t("12:00:00")) == "20240301100000"
    out = cycle.run_cycle(spark, load, mat, root, fixture.t("11:00:00"))
    assert messages(out) == fixture.MESSAGES_AT_11
    assert store.read_outbox(spark, root, "20240301110000").count() == 5


def test_matrix_change_drops_the_set(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    no_beta = lambda: fixture.matrix(spark).filter(F.col("conjunto") != "BETA")
    out = messages(cycle.run_cycle(spark, load, no_beta, root, fixture.t("11:00:00")))
    assert "BETA" not in out and out["ALFA"] == fixture.MESSAGES_AT_11["ALFA"]


def test_bulk_replay_equals_sequential_cycles(spark, tmp_path):
    load, mat = loaders(spark)
    instants = cycle.hourly(fixture.t("07:00:00"), fixture.t("12:00:00"))
    a, b = str(tmp_path / "seq"), str(tmp_path / "bulk")
    seq = sorted(cycle.replay_cycles(spark, load, mat, a, instants).collect())
    bulk = sorted(replay.bulk_replay(spark, load, mat, b, instants).collect())
    assert seq == bulk
    for table, schema in [(store.PANORAMA, schemas.PANORAMA), (store.DELTA, schemas.DELTA)]:
        full = store.with_run_id(schema)
        assert sorted(store.read_table(spark, a, table, full).collect()) == sorted(
            store.read_table(spark, b, table, full).collect()
        )
    assert sorted(store.read_runs(spark, a).collect()) == sorted(store.read_runs(spark, b).collect())


def test_bulk_replay_continues_an_existing_root(spark, tmp_path):
    load, mat = loaders(spark)
    a, b = str(tmp_path / "seq"), str(tmp_path / "mixed")
    instants = cycle.hourly(fixture.t("07:00:00"), fixture.t("12:00:00"))
    seq = sorted(cycle.replay_cycles(spark, load, mat, a, instants).collect())
    cycle.replay_cycles(spark, load, mat, b, instants[:2])
    cycle.run_cycle(spark, fail, mat, b, fixture.t("08:30:00"))
    replay.bulk_replay(spark, load, mat, b, instants[2:])
    mixed = sorted(store.read_outbox(spark, b).filter(F.col("kind") == "PANORAMA").collect())
    assert seq == mixed


def accept(alert):
    pass


def refuse_alfa(alert):
    if alert["conjunto"] == "ALFA":
        raise RuntimeError("made-up refusal")


def test_delivery_is_retried_only_for_failures(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    first = delivery.deliver_alerts(spark, root, refuse_alfa).collect()
    assert len(first) == 4 and sum(not r["delivered"] for r in first) == 1
    report = delivery.delivery_status_report(spark, root).first()
    assert (report["n_alerts"], report["n_delivered"], report["n_failed"], report["n_pending"]) == (4, 3, 1, 0)
    second = delivery.deliver_alerts(spark, root, accept).collect()
    assert len(second) == 1 and second[0]["delivered"]
    assert delivery.deliver_alerts(spark, root, accept).count() == 0
    assert delivery.pending_alerts(spark, root).count() == 0


def test_panorama_roundtrip_keeps_nulls_and_bytes(spark, root):
    pano = spark.createDataFrame([("SÃO_JOSÉ*[x]", 1, 0, 0, None)], schemas.PANORAMA)
    store.write_panorama(pano, root, "20240301110000")
    store.write_panorama(pano, root, "20240301110000")
    back = store.read_panorama(spark, root, "20240301110000")
    assert back.schema == schemas.PANORAMA and back.collect() == pano.collect()
    store.write_panorama(pano.limit(0), root, "20240301120000")
    assert store.read_panorama(spark, root, "20240301120000").count() == 0


def test_loader_with_a_missing_column_is_no_source_failure(spark, root, tmp_path):
    from gridwatch.sources.tables import SchemaMismatch, read_occurrences

    fixture.occurrences(spark).drop("ci").write.parquet(str(tmp_path / "extract"))
    load = lambda: read_occurrences(spark, str(tmp_path / "extract"))
    with pytest.raises(SchemaMismatch, match="ci"):
        cycle.run_cycle(spark, load, lambda: fixture.matrix(spark), root, fixture.t("10:00:00"))
    assert store.read_runs(spark, root).count() == 0


# Made-up credentials in the forms that drivers and HTTP clients put into messages.
@pytest.mark.parametrize(
    "secret",
    [
        "jdbc:oracle:thin:scott/tiger@//db",
        "password='s3cret'",
        '{"password": "s3cret"}',
        "PWD={s3;cret}",
        "https://api.example.org/bot123456:ABC-def/sendMessage",
    ],
)
def test_no_part_of_a_message_is_stored_or_shown(spark, root, secret):
    import traceback

    def broken():
        raise ConnectionError(secret)

    with pytest.raises(cycle.SourceUnavailable) as raised:
        cycle.stage(spark, broken, root, "20240301100000")
    assert str(raised.value) == "ConnectionError"
    assert secret not in "".join(traceback.format_exception(raised.value))


def test_retried_replay_replaces_a_broken_attempt(spark, root):
    load, mat = loaders(spark)
    instants = cycle.hourly(fixture.t("10:00:00"), fixture.t("12:00:00"))

    def stop(run_id, as_of):
        # When a run commits, the next one has no output yet.
        assert store.read_outbox(spark, root).filter(F.col("run_id") > run_id).count() == 0
        store.write_alerts(store.read_outbox(spark, root, run_id), root, "20240301110000")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        replay.bulk_replay(spark, load, mat, root, instants, after_run=stop)
    empty = lambda: fixture.occurrences(spark).limit(0)
    replay.bulk_replay(spark, empty, mat, root, instants[1:])
    runs = {r["run_id"]: r for r in store.read_runs(spark, root).collect()}
    alerts = store.read_outbox(spark, root, "20240301110000").collect()
    assert len(runs) == 3 and runs["20240301110000"]["n_open"] == 0
    assert len(alerts) == runs["20240301110000"]["n_alerts"] and {a["kind"] for a in alerts} == {"PANORAMA"}
    assert all("*CLEARED*" in a["message"] for a in alerts)


def test_expired_state_changes_nothing_later(spark, root):
    """Two equal state folders, one of which expires, stopped once on the way."""
    load, mat = loaders(spark)
    kept = f"{root}-kept"
    for folder in (root, kept):
        cycle.run_cycle(spark, load, mat, folder, fixture.t("09:00:00"))
        delivery.deliver_alerts(spark, folder, accept_but_beta)
        cycle.run_cycle(spark, load, mat, folder, fixture.t("10:00:00"))
        cycle.run_cycle(spark, fail, mat, folder, fixture.t("10:30:00"))
    pending = sorted(delivery.pending_alerts(spark, root).collect())

    class Stopped(Exception):
        pass

    def stop(run_id):
        raise Stopped

    with pytest.raises(Stopped):
        retention.expire_state(spark, root, fixture.t("10:45:00"), after_run=stop)
    first = sorted(map(tuple, retention.expire_state(spark, root, fixture.t("10:45:00")).collect()))
    assert first == [("20240301090000", "OK", False, 1), ("20240301100000", "OK", True, 4), ("20240301103000", "SOURCE_UNAVAILABLE", False, 1)]
    assert sorted(map(tuple, retention.expire_state(spark, root, fixture.t("10:45:00")).collect())) == first
    assert sorted(delivery.pending_alerts(spark, root).collect()) == pending
    # The expired run stays committed, and the next one compares with the latest good run.
    assert cycle.run_cycle(spark, fail, mat, root, fixture.t("09:00:00")).count() == 1
    assert store.read_runs(spark, root).count() == 3
    assert sorted(cycle.run_cycle(spark, load, mat, root, fixture.t("11:00:00")).collect()) == sorted(
        cycle.run_cycle(spark, load, mat, kept, fixture.t("11:00:00")).collect()
    )


def test_interrupted_expiry_keeps_undelivered_alerts(spark, root):
    """The old outbox partition is gone and the new one not yet in its place."""
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("09:00:00"))
    delivery.deliver_alerts(spark, root, accept_but_beta)
    pending = sorted(delivery.pending_alerts(spark, root).collect())
    run_id = "20240301090000"
    store.write_alerts(delivery.pending_alerts(spark, root), f"{root}/{retention.EXPIRED}", run_id)
    Path(f"{root}/outbox/run_id={run_id}").rename(f"{root}/lost")
    retention.expire_state(spark, root, fixture.t("10:00:00"))
    assert sorted(delivery.pending_alerts(spark, root).collect()) == pending and len(pending) == 1


def test_a_cycle_shares_only_the_rows_that_decide_its_result(spark, root):
    load, mat = loaders(spark)
    cycle.run_cycle(spark, load, mat, root, fixture.t("10:00:00"))
    kept = spark.read.parquet(store.run_dir(root, store.NORMALISED, "20240301100000"))
    # Rejected rows and critical sets' open rows; a verbatim repeat counts once.
    ids = [r["occurrence_id"] for r in kept.collect()]
    assert sorted(i or 0 for i in ids) == [0, 1, 3, 5, 7, 8, 11, 12, 13, 14, 15, 15, 16]
    rejected = cleaning.rejected_occurrences(load())
    quarantine = spark.read.parquet(store.run_dir(root, store.QUARANTINE, "20240301100000"))
    assert set(quarantine.select(*rejected.columns).collect()) == set(rejected.collect())


def test_rows_that_differ_by_where_a_null_stands_differ(spark):
    rows = [(1, "ALFA", "SUL", None, 1, fixture.t("09:00:00"), None, 60), (1, "ALFA", None, "SUL", 1, fixture.t("09:00:00"), None, 60)]
    raw = spark.createDataFrame(rows, schemas.RAW_OCCURRENCES)
    assert [r[0] for r in cleaning.differing_ids(raw.union(raw)).collect()] == [1]


def test_bulk_replay_shares_only_the_rows_that_decide_its_result(spark, root):
    load, mat = loaders(spark)
    replay.bulk_replay(spark, load, mat, root, [fixture.t("10:00:00"), fixture.t("10:30:00")])
    kept = spark.read.parquet(store.run_dir(root, store.NORMALISED, "20240301100000"))
    ids = [r["occurrence_id"] for r in kept.collect()]
    assert sorted(i or 0 for i in ids) == [0, 1, 2, 3, 5, 7, 8, 11, 12, 13, 14, 15, 15, 16]
