"""Streams: same results as the batch jobs, also across a stop and restart."""

import datetime as dt
import tempfile

import pytest
from compare import normalise
from conftest import data_folder
from pyspark.sql import functions as F

from loanshelf.operators import lookup, triples
from loanshelf.operators.loans import checkout_counts
from loanshelf.operators.records import title_records
from loanshelf.plans import graph, jobs, refresh
from loanshelf.sources.records_json import records_from_json
from loanshelf.sources.store import SnapshotStore, seed_store
from loanshelf.sources.tables import land_circulation, read_table, table_path
from loanshelf.streaming import checkouts, lookups
from loanshelf.streaming import refresh as refresh_stream

AS_OF = dt.datetime(2026, 12, 1)
FOLDER = data_folder("sf0.01")


def table(spark, name):
    return read_table(spark, table_path(FOLDER, name), name)


def write_parts(df, path, key, bounds):
    """Append ``df`` to ``path`` as one file per key range."""
    for lo, hi in bounds:
        df.where((F.col(key) >= lo) & (F.col(key) < hi)).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("compact_batches", [checkouts.COMPACT_BATCHES, 1])
def test_checkout_stream_survives_a_restart(spark, monkeypatch, compact_batches):
    monkeypatch.setattr(checkouts, "COMPACT_BATCHES", compact_batches)
    work = tempfile.mkdtemp(prefix="loanshelf-stream-")
    issues, old = table(spark, "issues"), table(spark, "old_issues")
    copies = table(spark, "copies")
    split = old.approxQuantile("issue_id", [0.5], 0.0)[0]
    write_parts(issues, f"{work}/issues", "issue_id", [(-2**62, 2**62)])
    write_parts(old, f"{work}/old", "issue_id", [(-2**62, split)])

    def run():
        q = checkouts.start_checkout_stream(spark, f"{work}/issues", f"{work}/old", copies, AS_OF,
                                            f"{work}/counts", f"{work}/ck", files_per_trigger=1)
        q.awaitTermination()

    run()
    # later files: the rest, plus a repeat of rows already counted and rows of the other stream
    write_parts(old, f"{work}/old", "issue_id", [(split, 2**62)])
    write_parts(old.limit(500), f"{work}/old", "issue_id", [(-2**62, 2**62)])
    write_parts(issues, f"{work}/old", "issue_id", [(-2**62, 2**62)])
    run()
    got = checkouts.current_checkouts(spark, f"{work}/counts")
    expected = checkout_counts(issues, old, copies, AS_OF).select("biblionumber", "checkouts_1m", "checkouts_6m")
    assert normalise(got.collect()) == normalise(expected.collect())


def test_lookup_stream_survives_a_restart(spark):
    work = tempfile.mkdtemp(prefix="loanshelf-stream-")
    requests, docs = table(spark, "record_requests"), table(spark, "stored_records")
    requests = requests.withColumn("_k", F.xxhash64("received_at", "path", "remote_addr") % 3)
    write_parts(requests.drop("_k").where(F.col("_k") == 0), f"{work}/log", "received_at",
                [(dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1))])

    def run():
        lookups.start_lookup_stream(spark, f"{work}/log", docs, f"{work}/answers", f"{work}/ck").awaitTermination()

    run()
    write_parts(requests.drop("_k").where(F.col("_k") != 0), f"{work}/log", "received_at",
                [(dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1))])
    run()
    got = lookups.answered_lookups(spark, f"{work}/answers")
    expected = lookup.request_log_lookup(table(spark, "record_requests"), docs)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_refresh_stream_equals_replayed_cycles_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="loanshelf-stream-")
    times = [dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 15), dt.datetime(2027, 1, 1)]
    docs, meta = table(spark, "stored_records"), table(spark, "store_meta")

    def seeded(root):
        store = SnapshotStore(spark, root)
        seed_store(store, records_from_json(docs), meta)
        return store

    store = seeded(f"{work}/store")
    refresh_stream.write_triggers(spark, f"{work}/triggers", times[:2])

    def run():
        refresh_stream.start_refresh_stream(spark, f"{work}/triggers", FOLDER, store, work,
                                            f"{work}/ck").awaitTermination()

    run()
    assert store.current().version == 3
    refresh_stream.write_triggers(spark, f"{work}/triggers", [times[0], times[2]])  # a stale trigger, then a new one
    run()
    assert store.current().version == 4

    replay_store = seeded(f"{work}/replay")
    refresh.cycle_replay(replay_store, land_circulation(spark, FOLDER, f"{work}/landed-replay"), times)
    assert normalise(store.records().collect()) == normalise(replay_store.records().collect())
    final = title_records(land_circulation(spark, FOLDER, f"{work}/landed-final"), times[-1])
    assert normalise(store.records().drop("updated").collect()) == normalise(final.collect())


def test_publishing_stream_sends_every_change_once_across_a_restart(spark):
    folder, work = data_folder("sf0.001"), tempfile.mkdtemp(prefix="loanshelf-stream-")
    times = jobs.DEFAULT_CYCLES
    jobs.publishing_stream(spark, folder, times[:2], work=work, send=lambda kind: lambda body: 1 // 0)  # no answers at all
    got = jobs.publishing_stream(spark, folder, times[2:], work=work)
    replay = jobs.cycle_replay(spark, folder, times).where("change_type <> 'unchanged'").select(
        "cycle", F.when(F.col("change_type") == "deleted", "retract").otherwise("notify").alias("kind"),
        F.col("biblionumber").cast("string").alias("recordId"))
    assert normalise(got.select("cycle", "kind", "recordId").collect()) == normalise(replay.collect())
    assert {r["numItems"] is None for r in got.where("kind = 'retract'").collect()} <= {True}
    quiet = jobs.publishing_stream(spark, folder, times[:1], send_updates=False)
    assert normalise(quiet.collect()) == normalise(got.where("kind = 'retract'").where(F.col("cycle") == times[0]).collect())


def test_graph_is_imported_after_the_first_cycle_only(spark, monkeypatch):
    folder, work = data_folder("sf0.001"), tempfile.mkdtemp(prefix="loanshelf-stream-")
    times = jobs.DEFAULT_CYCLES
    jobs.graph_import_stream(spark, folder, times[:1], work=work)
    got = jobs.graph_import_stream(spark, folder, times[1:], work=work)
    changes = jobs.cycle_replay(spark, folder, times)
    start = read_table(spark, table_path(folder, "graph_triples"), "graph_triples")

    def deleted(cycle):
        return changes.where((F.col("cycle") == cycle) & (F.col("change_type") == "deleted"))

    first = changes.where((F.col("cycle") == times[0]) & (F.col("change_type") != "deleted"))
    expected = triples.triples_reload(triples.triples_retract(start, deleted(times[0])), first)
    for cycle in times[1:]:
        expected = triples.triples_retract(expected, deleted(cycle))
    assert normalise(got.collect()) == normalise(expected.collect())

    store = jobs._seeded_store(spark, folder, f"{work}/failing")
    refresh.refresh_cycle(store, land_circulation(spark, folder, f"{work}/landed"), times[0], initial_import=True)
    with monkeypatch.context() as broken:
        broken.setattr(triples, "triples_reload", lambda *args: 1 // 0)
        with pytest.raises(ZeroDivisionError):
            graph.carry_graph(store, start)
    kept = graph.carry_graph(store, start)  # the failed import is not tried again
    assert normalise(kept.collect()) == normalise(triples.triples_retract(start, deleted(times[0])).collect())
