"""Import batching, form encoding and delivery under each failure policy."""

import datetime as dt

import pytest

from loanshelf.functions.encoding import form_value
from loanshelf.operators import publish

STATEMENTS = "biblionumber long, statement string"


def statements(spark, n, start=0, step=1):
    return spark.createDataFrame([(start + i * step, f"s{start + i * step};") for i in range(n)], STATEMENTS)


@pytest.mark.parametrize(("n", "sizes"), [(999, [999]), (1000, [999, 1]), (2000, [999, 1000, 1]), (0, [])])
def test_batch_sizes(spark, n, sizes):
    rows = publish.import_batches(statements(spark, n)).orderBy("batch").collect()
    assert [r["n"] for r in rows] == sizes
    assert [r["batch"] for r in rows] == list(range(1, len(sizes) + 1))


def test_batches_are_in_title_order_across_id_ranges(spark):
    # ids spread over several ranks buckets, given in shuffled order
    df = statements(spark, 2500, start=5, step=70001).orderBy("statement")
    rows = publish.import_batches(df, size=1000).orderBy("batch").collect()
    ids = [5 + i * 70001 for i in range(2500)]
    assert [(r["first_id"], r["last_id"]) for r in rows] == [(ids[0], ids[998]), (ids[999], ids[1998]), (ids[1999], ids[-1])]
    assert "".join(r["body"] for r in rows) == "".join(f"s{i};" for i in ids)


def test_initial_import_sends_the_clear_first(spark):
    req = publish.initial_import_requests(publish.import_batches(statements(spark, 1500))).orderBy("seq").collect()
    assert [(r["seq"], r["kind"]) for r in req] == [(0, "clear"), (1, "batch"), (2, "batch")]
    assert req[0]["body"].count("DELETE WHERE") == 3


@pytest.mark.parametrize(("text", "encoded"), [("a b", "a+b"), ("x,y", "x%2Cy"), ("~-_.", "~-_."), ("*", "%2A"),
                                               ("ø", "%C3%B8"), ("a&b=c", "a%26b%3Dc")])
def test_form_values(spark, text, encoded):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(form_value(df["t"])).collect()[0][0] == encoded


def test_notification_body_has_sorted_keys(spark):
    notes = spark.createDataFrame([("3", "a,b", "", "5")], "recordId string, homeBranches string, availableBranches string, numItems string")
    body = publish.notification_outbox(notes).collect()[0]["body"]
    assert body == "availableBranches=&homeBranches=a%2Cb&numItems=5&recordId=3"


def failing_transport(ok):
    """Answers 500 for bodies containing 'bad' and raises for bodies containing 'down'."""
    def send(body):
        if "down" in body:
            raise ConnectionError("endpoint unreachable")
        return 500 if "bad" in body else ok
    return send


def deliver(spark, kind, bodies):
    outbox = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "key string, body string").coalesce(1)
    rows = publish.deliver(outbox, failing_transport(publish.POLICIES[kind].success), kind, "key").collect()
    return [r["outcome"] for r in sorted(rows, key=lambda r: int(r["key"]))]


def test_notify_moves_on_after_a_bad_status_and_stops_after_a_transport_error(spark):
    assert deliver(spark, "notify", ["a", "bad", "b", "down", "c"]) == ["sent", "failed", "sent", "error", "skipped"]


def test_retract_moves_on_after_any_failure(spark):
    assert deliver(spark, "retract", ["a", "bad", "down", "b"]) == ["sent", "failed", "error", "sent"]


def test_reload_aborts_on_any_failure(spark):
    assert deliver(spark, "reload", ["a", "bad", "b"]) == ["sent", "failed", "skipped"]
    assert deliver(spark, "reload", ["a", "down", "b"]) == ["sent", "error", "skipped"]


def recording_transport(ok, fail_on=None):
    """Answers ``ok``, or 500 for a body containing ``fail_on``."""
    def send(body):
        return 500 if fail_on and fail_on in body else ok
    return send


def test_initial_import_clears_first_and_stops_after_a_failure(spark, tmp_path):
    records = spark.createDataFrame(
        [(i, 1, 0, 0, ["a"], None, dt.datetime(2026, 1, 1)) for i in range(200)],
        "biblionumber long, items_total long, checkouts_1m long, checkouts_6m long, "
        "branches array<string>, availability array<string>, updated timestamp")

    def outcomes(name, fail_on=None):
        rows = publish.deliver_initial_import(records, recording_transport(200, fail_on), str(tmp_path / name), size=10, partitions=2)
        return {int(r["key"]): r["outcome"] for r in rows.collect()}

    assert outcomes("good") == dict.fromkeys(range(22), "sent")
    assert outcomes("no-clear", "DELETE+WHERE") == {0: "failed"} | dict.fromkeys(range(1, 22), "skipped")
    failed = outcomes("bad", "recordId+%2215%22")  # in the second batch, so in the first wave of eight
    assert failed[0] == failed[1] == "sent" and failed[2] == "failed"
    assert all(failed[i] == "skipped" for i in range(9, 22))
