"""Change capture between a stored snapshot and current records."""

import datetime as dt

import pytest
from compare import normalise
from conftest import data_folder
from pyspark.sql import functions as F

from loanshelf.functions.times import utc_instant
from loanshelf.operators import changes, publish
from loanshelf.operators.records import title_records
from loanshelf.sources.records_json import records_from_json
from loanshelf.sources.tables import read_circulation, read_table, table_path

AS_OF = dt.datetime(2026, 12, 1)
RECORD = "biblionumber long, items_total long, checkouts_1m long, checkouts_6m long, branches array<string>, availability array<string>"
STORED = RECORD + ", updated timestamp"
T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def stored(spark, rows):
    return spark.createDataFrame([r + (T0,) for r in rows], STORED)


def current(spark, rows):
    return spark.createDataFrame(rows, RECORD)


def test_change_types_and_update_times(spark):
    s = stored(spark, [(1, 2, 0, 0, ["a"], None), (2, 1, 0, 0, [], ["b"]), (3, 1, 0, 1, ["a"], None),
                       (4, 5, 1, 1, ["c"], ["c"])])
    c = current(spark, [(1, 2, 0, 0, ["a"], None), (2, 1, 0, 0, None, ["b"]), (3, 1, 0, 2, ["a"], None),
                        (5, 1, 0, 0, ["d"], None)])
    diff = changes.snapshot_diff(s, c, utc_instant(AS_OF))
    got = {r["biblionumber"]: (r["change_type"], r["items_total"], r["updated"]) for r in diff.collect()}
    t0, run = T0.replace(tzinfo=None), AS_OF
    assert got == {1: ("unchanged", 2, t0), 2: ("unchanged", 1, t0), 3: ("updated", 1, run),
                   4: ("deleted", 5, t0), 5: ("new", 1, run)}
    stats = changes.change_stats(diff).collect()[0].asDict()
    assert stats == dict(n_new=1, n_updated=1, n_unchanged=2, n_deleted=1, n_current=4)
    notes = {r["recordId"] for r in publish.change_notifications(diff).collect()}
    assert notes == {"3", "5"}  # a change in checkouts alone is announced; deletions are not
    only = changes.checkout_only_changes(s, c).collect()
    assert [(r[0], r[3], r[4]) for r in only] == [(3, 1, 2)]
    routed = {(r[0], r[1]) for r in publish.publish_routing(diff).collect()}
    assert routed == {(4, "retract")}
    routed = {(r[0], r[1]) for r in publish.publish_routing(diff, send_updates=True).collect()}
    assert routed == {(4, "retract"), (3, "notify"), (5, "notify")}
    routed = {(r[0], r[1]) for r in publish.publish_routing(diff, send_updates=True, initial_import=True).collect()}
    assert routed == {(4, "retract"), (1, "reload"), (2, "reload"), (3, "reload"), (5, "reload")}


def test_nothing_stored_makes_every_title_new(spark):
    c = current(spark, [(1, 2, 0, 0, ["a"], None), (7, 1, 1, 1, None, None)])
    diff = changes.snapshot_diff(stored(spark, []), c, utc_instant(AS_OF))
    assert {(r["change_type"], r["updated"]) for r in diff.collect()} == {("new", AS_OF)}


@pytest.fixture(scope="module")
def cycle(spark):
    folder = data_folder("sf0.01")
    docs = read_table(spark, table_path(folder, "stored_records"), "stored_records")
    return records_from_json(docs), title_records(read_circulation(spark, folder), AS_OF)


def test_diff_of_a_snapshot_with_itself_changes_nothing(spark, cycle):
    old, _ = cycle
    diff = changes.snapshot_diff(old, old.drop("updated"), utc_instant(AS_OF))
    assert {r[0] for r in diff.select("change_type").distinct().collect()} == {"unchanged"}
    assert normalise(changes.snapshot_apply(diff).collect()) == normalise(old.collect())


def test_applying_the_diff_yields_the_current_records(spark, cycle):
    old, cur = cycle
    diff = changes.snapshot_diff(old, cur, utc_instant(AS_OF))
    nxt = changes.snapshot_apply(diff)
    assert normalise(nxt.drop("updated").collect()) == normalise(cur.collect())
    again = changes.snapshot_diff(nxt, cur, utc_instant(AS_OF + dt.timedelta(days=1)))
    assert {r[0] for r in again.select("change_type").distinct().collect()} == {"unchanged"}
    assert normalise(changes.snapshot_apply(again).collect()) == normalise(nxt.collect())
    counts = changes.change_stats(diff).collect()[0]
    assert counts["n_current"] == cur.count() == counts["n_new"] + counts["n_updated"] + counts["n_unchanged"]


def test_result_does_not_depend_on_partitioning(spark, cycle):
    _, cur = cycle
    src = read_circulation(spark, data_folder("sf0.01"))
    shuffled = type(src)(**{k: v.repartition(7).sortWithinPartitions(F.rand(3)) for k, v in src.as_dict().items()})
    assert normalise(title_records(shuffled, AS_OF).collect()) == normalise(cur.collect())
    assert cur.where("checkouts_1m > checkouts_6m or items_total < 1").count() == 0
