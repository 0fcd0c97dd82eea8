"""The versioned snapshot store and the committed refresh cycle."""

import datetime as dt
import os
import tempfile

import pytest
from compare import normalise
from conftest import data_folder

from loanshelf.operators import changes
from loanshelf.operators.records import title_records
from loanshelf.plans import jobs, refresh
from loanshelf.sources.records_json import records_from_json
from loanshelf.sources.store import SnapshotStore, seed_store
from loanshelf.sources.tables import land_circulation, read_circulation, read_table, table_path

AS_OF = dt.datetime(2026, 12, 1)


def new_root():
    return tempfile.mkdtemp(prefix="loanshelf-store-")


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def landed(spark, folder):
    return land_circulation(spark, folder, new_root() + "/landed")


def seeded(spark, folder):
    store = SnapshotStore(spark, new_root())
    docs = read_table(spark, table_path(folder, "stored_records"), "stored_records")
    seed_store(store, records_from_json(docs), read_table(spark, table_path(folder, "store_meta"), "store_meta"))
    return store


def test_empty_store(spark):
    store = SnapshotStore(spark, new_root())
    assert store.current() is None and store.records().count() == 0
    assert store.stats().collect()[0].asDict() == {"last_updated": None, "num_records": 0}


def test_cycle_commits_snapshot_outputs_and_time_together(spark, folder, landed):
    store = seeded(spark, folder)
    before = store.current()
    result = refresh.refresh_cycle(store, landed, AS_OF)
    assert result.version.version == before.version + 1
    expected = title_records(read_circulation(spark, folder), AS_OF)
    assert normalise(store.records().drop("updated").collect()) == normalise(expected.collect())
    stats = store.stats().collect()[0]
    assert stats["last_updated"] == AS_OF and stats["num_records"] == expected.count()
    counts = result.counts
    assert counts["n_current"] == counts["n_new"] + counts["n_updated"] + counts["n_unchanged"]
    assert store.output("change_stats").collect()[0].asDict() == counts
    assert store.output("retractions").count() == counts["n_deleted"]
    assert store.output("notification_outbox").count() == counts["n_new"] + counts["n_updated"]
    assert not refresh.is_due(store, AS_OF)


def test_failed_cycle_leaves_the_previous_version_current(spark, folder, landed):
    store = seeded(spark, folder)
    before = store.current()
    broken = type(landed)(**{**landed.as_dict(), "copies": landed.copies.withColumn(
        "biblionumber", landed.copies["biblionumber"] / 0)})
    with pytest.raises(Exception):
        refresh.refresh_cycle(store, broken, AS_OF)
    assert store.current() == before
    assert normalise(store.records().collect()) == normalise(store.records(before).collect())


def test_write_snapshot_skips_an_older_time(spark, folder):
    store = seeded(spark, folder)
    records = store.records()
    row = refresh.write_snapshot(store, records, dt.datetime(2026, 1, 1)).collect()[0]
    assert row["num_records"] == records.count() and store.current().version == 1
    row = refresh.write_snapshot(store, records, dt.datetime(2026, 12, 2)).collect()[0]
    assert store.current().version == 2 and row["run_ts"] == dt.datetime(2026, 12, 2)


def test_replay_feeds_each_snapshot_into_the_next(spark, folder, landed):
    store = seeded(spark, folder)
    times = [dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 15), dt.datetime(2027, 1, 1)]
    out = refresh.cycle_replay(store, landed, times)
    per_cycle = {t: out.where(out.cycle == t) for t in times}
    prev = None
    for t in times:
        part = per_cycle[t]
        current = title_records(landed, t)
        assert part.where("change_type <> 'deleted'").count() == current.count()
        if prev is not None:
            kept = part.where("change_type = 'unchanged'").select("biblionumber", "updated")
            before = prev.select("biblionumber", "updated")
            assert kept.exceptAll(before).count() == 0
        prev = changes.snapshot_apply(part.drop("cycle"))


def test_outputs_are_delivered_after_the_commit(spark, folder, landed):
    store = seeded(spark, folder)
    result = refresh.refresh_cycle(store, landed, AS_OF, send_updates=True)
    notify = lambda body: 202
    graph = lambda body: 200
    delivered = refresh.publish_version(store, result.version, send_notify=notify, send_graph=graph)
    counts = result.counts
    assert delivered["notify"].where("outcome = 'sent'").count() == counts["n_new"] + counts["n_updated"]
    assert delivered["retract"].where("outcome = 'sent'").count() == counts["n_deleted"]
    assert "reload" not in delivered


def test_initial_import_replaces_notifications(spark, folder, landed):
    store = seeded(spark, folder)
    result = refresh.refresh_cycle(store, landed, AS_OF, send_updates=True, initial_import=True)
    delivered = refresh.publish_version(store, result.version, send_notify=lambda b: 202, send_graph=lambda b: 200)
    assert "notify" not in delivered
    sent = delivered["reload"].where("outcome = 'sent'").count()
    assert sent == 1 + -(-(result.counts["n_current"] + 1) // 1000)


def test_a_cycle_may_be_earlier_than_the_stored_one(spark, folder):
    early = dt.datetime(2026, 6, 1)
    got = jobs.refresh_cycle(spark, folder, early)
    assert normalise(got.collect()) == normalise(jobs.snapshot_apply(spark, folder, early).select(*got.columns).collect())
    replayed = jobs.cycle_replay(spark, folder, [dt.datetime(2026, 7, 1), early])
    assert {r[0] for r in replayed.select("cycle").distinct().collect()} == {early, dt.datetime(2026, 7, 1)}


def recording(answer):
    """Transport that keeps no state on executors: it fails or answers every request alike."""
    def send(body):
        if answer is None:
            raise ConnectionError("endpoint unreachable")
        return answer
    return send


def test_abandoned_messages_are_sent_before_newer_cycles(spark, folder, landed):
    store = seeded(spark, folder)
    first = refresh.refresh_cycle(store, landed, dt.datetime(2026, 12, 1), send_updates=True)
    assert refresh.publish_pending(store, send_notify=recording(None)) == [2]
    waiting = refresh.undelivered(store, first.version, "notify").count()
    assert waiting == first.counts["n_new"] + first.counts["n_updated"] > 0
    second = refresh.refresh_cycle(store, landed, dt.datetime(2026, 12, 15), send_updates=True)
    assert refresh.publish_pending(store, send_notify=recording(None)) == [2]  # version 3 waits
    assert refresh.undelivered(store, second.version, "notify").count() > 0
    assert refresh.publish_pending(store, send_notify=recording(202)) == [2, 3]
    assert refresh.undelivered(store, first.version, "notify").isEmpty()


def test_one_kind_sent_leaves_the_other_waiting(spark, folder, landed):
    store = seeded(spark, folder)
    result = refresh.refresh_cycle(store, landed, AS_OF, send_updates=True)
    refresh.publish_pending(store, send_notify=recording(202))
    assert refresh.undelivered(store, result.version, "retract").count() == result.counts["n_deleted"] > 0
    refresh.publish_pending(store, send_graph=recording(200))
    assert refresh.undelivered(store, result.version, "retract").isEmpty()


def test_a_snapshot_written_on_its_own_does_not_block_publishing(spark, folder, landed):
    store = seeded(spark, folder)
    refresh.write_snapshot(store, store.records(), AS_OF, AS_OF)
    refresh.refresh_cycle(store, landed, dt.datetime(2026, 12, 15), send_updates=True)
    assert refresh.publish_pending(store, send_notify=recording(202), send_graph=recording(200)) == [3]


def test_reading_outcomes_twice_sends_once(spark):
    log = tempfile.mkdtemp(prefix="loanshelf-sent-")

    def transport(kind):
        answer = {"notify": 202, "retract": 200}[kind]

        def send(body):
            import uuid
            open(f"{log}/{uuid.uuid4().hex}", "w").close()
            return answer
        return send

    outcomes = jobs.outbox_deliver(spark, data_folder("sf0.001"), send=transport)
    assert outcomes.count() == outcomes.count() == len(os.listdir(log)) > 0


def test_the_graph_is_imported_once(spark, folder, landed):
    store = seeded(spark, folder)
    assert refresh.refresh_cycle(store, landed, AS_OF, initial_import=True).version.imports
    again = refresh.refresh_cycle(store, landed, dt.datetime(2026, 12, 15), initial_import=True)
    assert not again.version.imports
    assert "reload" not in {r["action"] for r in store.output("routing").collect()}


def test_pending_versions_are_delivered_once_in_order(spark, folder, landed):
    store = seeded(spark, folder)
    for t in (dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 15)):
        refresh.refresh_cycle(store, landed, t, send_updates=True)
    assert refresh.publish_pending(store, send_notify=lambda b: 202, send_graph=lambda b: 200) == [2, 3]
    assert refresh.publish_pending(store, send_notify=lambda b: 202, send_graph=lambda b: 200) == []
