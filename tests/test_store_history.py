"""The store as a base with changes, its history, the trigger queue, attempts, and the graph in buckets."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from compare import normalise
from pyspark.sql import functions as F

from loanshelf.operators import publish, triples
from loanshelf.plans import graph, jobs, refresh
from loanshelf.sources.store import RECORDS_SCHEMA, SnapshotStore
from loanshelf.streaming import refresh as refresh_stream

DAYS = [dt.datetime(2026, 1, d) for d in range(1, 9)]


def snapshot(spark, copies, day):
    """Records of titles with their number of copies, all stored on `day`."""
    return spark.createDataFrame([(i, n, 0, 0, ["a"], None, None) for i, n in copies.items()], RECORDS_SCHEMA).withColumn("updated", F.lit(day).cast("timestamp"))


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="loanshelf-store-"))


def held(store, version=None):
    return {r["biblionumber"]: r["items_total"] for r in store.records(version).collect()}


def cycle(store, diff, day, **options):
    """Commits a diff as a cycle does, with messages for its changed titles."""
    pending = store.begin()
    changes = pending.write_changes(diff)
    pending.write_all({"notification_outbox": publish.notification_outbox(publish.change_notifications(changes)),
                       "retractions": publish.retraction_outbox(publish.sparql_delete_export(changes)),
                       "routing": publish.publish_routing(changes, send_updates=True)})
    return pending.commit_changes(changes, day, day, has_outputs=True, **options)


def diff(spark, rows):
    """(title, copies, change type) rows as changed titles."""
    return spark.createDataFrame([(i, n, 0, 0, None, None, None, kind) for i, n, kind in rows], f"{RECORDS_SCHEMA}, change_type string")


def test_few_changes_write_few_rows_and_every_version_stays_readable(spark, store):
    states = [dict.fromkeys(range(100), 1)]
    states.append(states[0] | {5: 2})
    states.append({i: n for i, n in states[1].items() if i != 7})
    states.append(states[2] | {7: 4, 200: 1})
    states.append(dict.fromkeys(range(100), 9))
    for day, state in zip(DAYS, states):
        before = held(store)
        rows = [(i, n, "updated" if i in before else "new") for i, n in state.items() if before.get(i) != n]
        rows += [(i, n, "deleted") for i, n in before.items() if i not in state]
        cycle(store, diff(spark, rows), day)
    versions = store.versions()
    assert [held(store, v) for v in versions] == states
    assert [store.output("changes", v).count() for v in versions] == [100, 1, 1, 2, 101]
    assert [v.starts_from for v in versions] == [1, 1, 1, 1, 5]  # many changes make a new base
    history = {(r["biblionumber"], r["version"]): (r["items_total"], r["valid_until"]) for r in store.title_versions().collect()}
    assert history[5, 1] == (1, DAYS[1]) and history[5, 2] == (2, DAYS[4]) and history[5, 3] == (9, None)
    assert history[7, 1] == (1, DAYS[2]) and history[7, 2] == (4, DAYS[4])  # back after a deletion
    assert history[200, 1] == (1, DAYS[4]) and (200, 2) not in history
    assert {i: n for (i, _), (n, until) in history.items() if until is None} == states[-1]


def test_written_snapshots_store_only_what_differs(spark, store):
    refresh.write_snapshot(store, snapshot(spark, {1: 1, 2: 1, 3: 1, 4: 1}, DAYS[0]), DAYS[0])
    refresh.write_snapshot(store, snapshot(spark, {1: 1, 2: 1, 3: 1, 5: 1}, DAYS[0]), DAYS[1])
    assert {(r["biblionumber"], r["change_type"]) for r in store.output("changes").collect()} == {(4, "deleted"), (5, "new")}
    assert held(store) == {1: 1, 2: 1, 3: 1, 5: 1} and store.current().num_records == 4


def test_a_lookup_reads_only_the_row_groups_that_can_hold_the_title(spark, store, monkeypatch):
    monkeypatch.setattr("loanshelf.sources.store.ROW_GROUP_BYTES", 1000)
    version = store.begin().commit(snapshot(spark, dict.fromkeys(range(20_000), 1), DAYS[0]), DAYS[0], None)
    ranges = []
    for path in glob.glob(f"{version.path}/records/*.parquet"):
        file = pq.ParquetFile(path).metadata
        stats = [file.row_group(i).column(0).statistics for i in range(file.num_row_groups)]
        ranges += [(s.min, s.max) for s in stats]
    assert len(ranges) > 1 and sum(low <= 777 <= high for low, high in ranges) == 1
    cycle(store, diff(spark, [(777, 3, "updated")]), DAYS[1])
    found = store.lookup([777, 778, 99_999])
    assert {r["biblionumber"]: r["items_total"] for r in found.collect()} == {777: 3, 778: 1}
    plan = found._jdf.queryExecution().toString()
    assert plan.count("PushedFilters: [In(biblionumber, [777,778,99999]") >= 2


def test_old_versions_go_once_two_newer_bases_exist(spark, store):
    for i, day in enumerate(DAYS[:4]):
        refresh.write_snapshot(store, snapshot(spark, {1: i, 2: i}, day), day)
    reader = store.records(store.versions()[2])
    assert store.remove_superseded() == [1, 2] and store.remove_superseded() == []
    assert {r["items_total"] for r in reader.collect()} == {2} and held(store) == {1: 3, 2: 3}
    with pytest.raises(LookupError):
        store.records(store.versions()[0])
    assert SnapshotStore(spark, store.root).remove_superseded() == []  # made by another object
    assert store.title_versions().count() == 4


def answering(silent):
    """Answers 200 to all but bodies that contain `silent`."""
    def send(body):
        if silent in body:
            raise ConnectionError("endpoint unreachable")
        return 200
    return send


def test_a_retraction_without_answer_holds_back_no_newer_one(spark, store):
    cycle(store, diff(spark, [(i, 1, "new") for i in (11, 22, 33, 44)]), DAYS[0])
    cycle(store, diff(spark, [(11, 1, "deleted"), (22, 1, "deleted")]), DAYS[1])
    cycle(store, diff(spark, [(33, 1, "deleted")]), DAYS[2])
    send = answering("%2211%22")
    assert refresh.publish_pending(store, send_graph=send) == [2, 3]
    _, second, third = store.versions()
    assert refresh.undelivered(store, third, "retract").isEmpty()
    assert [(r["key"], r["attempts"]) for r in refresh.undelivered(store, second, "retract").collect()] == [("11", 1)]
    for _ in range(refresh.MAX_ATTEMPTS - 1):
        assert refresh.publish_pending(store, send_graph=send) == [2]
    assert refresh.publish_pending(store, send_graph=send) == []  # given up
    assert {r["recordId"] for r in refresh.answered_messages(store).collect()} == {"22", "33"}


def test_the_plan_of_answered_messages_does_not_grow_with_the_cycles(spark, store):
    def nodes():
        return refresh.answered_messages(store)._jdf.queryExecution().optimizedPlan().toString().count("\n")

    sizes = []
    for i, day in enumerate(DAYS[:3]):
        cycle(store, diff(spark, [(i, 1, "new")]), day)
        refresh.publish_pending(store, send_notify=lambda body: 202)
        sizes.append(nodes())
    assert sizes[0] == sizes[1] == sizes[2]
    assert refresh.answered_messages(store).count() == 3


def test_waiting_triggers_run_in_order_of_their_cycle_time(spark, store, monkeypatch):
    folder, work = tempfile.mkdtemp(prefix="loanshelf-triggers-"), tempfile.mkdtemp(prefix="loanshelf-work-")
    refresh_stream.write_triggers(spark, folder, DAYS[:2])
    for path, name in zip(sorted(glob.glob(f"{folder}/*.parquet"), key=lambda p: pq.read_table(p)["as_of"][0].as_py()), ("b", "a")):
        os.rename(path, f"{folder}/{name}.parquet")  # the later cycle comes first by name
        os.utime(f"{folder}/{name}.parquet", (1_700_000_000, 1_700_000_000))
    for path in glob.glob(f"{folder}/.*.crc"):
        os.remove(path)
    ran = []
    monkeypatch.setattr(refresh_stream, "refresh_cycle", lambda store, sources, as_of, **_: ran.append(as_of))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    refresh_stream.start_refresh_stream(spark, folder, source, store, work, f"{work}/checkpoint").awaitTermination()
    assert ran == DAYS[:2]


def test_a_cycle_rewrites_only_the_graph_buckets_it_changes(spark, store):
    ns = "http://data.example.org/ontology#"
    facts = [(f"p{i}", ns + name, text, kind, None) for i in range(40)
             for name, text, kind in (("recordId", str(i), "string"), ("hasNumItems", "1", "integer"))]
    start = spark.createDataFrame(facts, graph.GRAPH_SCHEMA)
    cycle(store, diff(spark, [(i, 1, "new") for i in range(40)]), DAYS[0])
    graph.carry_graph(store, start, buckets=8)
    cycle(store, diff(spark, [(3, 1, "deleted")]), DAYS[1])
    got = graph.carry_graph(store, start)
    assert normalise(got.collect()) == normalise(triples.triples_retract(start, spark.createDataFrame([(3,)], "biblionumber long")).collect())
    second = store.versions()[1]
    assert len(glob.glob(f"{second.path}/graph-*/bucket=*")) == 1
    cycle(store, diff(spark, [(4, 2, "updated")]), DAYS[2])
    graph.carry_graph(store, start)
    assert not glob.glob(f"{store.versions()[2].path}/graph-*")


def test_statements_are_computed_once_for_all_batches(spark, tmp_path):
    log = str(tmp_path)

    @F.udf("string")
    def statement(title):
        with open(f"{log}/{title}", "a") as file:
            file.write("x")
        return f"s{title};"

    batches = publish.import_batches(spark.range(50).select(F.col("id").alias("biblionumber"), statement("id").alias("statement")), size=10)
    assert [r["n"] for r in batches.orderBy("batch").collect()] == [9, 10, 10, 10, 10, 1]
    assert {os.path.getsize(f"{log}/{i}") for i in range(50)} == {1}


def test_history_query_ends_with_the_snapshot_of_the_last_cycle(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history = jobs.snapshot_history(spark, folder, jobs.DEFAULT_CYCLES[:2]).collect()
    replay = jobs.cycle_replay(spark, folder, jobs.DEFAULT_CYCLES[:2]).where("change_type <> 'deleted'").collect()
    last = {r["biblionumber"]: r["updated"] for r in replay if r["cycle"] == jobs.DEFAULT_CYCLES[1]}
    assert {r["biblionumber"]: r["updated"] for r in history if r["valid_until"] is None} == last
    assert {(r["biblionumber"], r["updated"]) for r in replay} <= {(r["biblionumber"], r["updated"]) for r in history}
