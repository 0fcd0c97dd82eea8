"""Lookup paths: routing, id parsing, status and body."""

import datetime as dt

import pytest
from frames import frame

from loanshelf.operators import lookup

DOC_1 = '{"Biblionumber":1,"Updated":"2017-04-11T10:11:05Z","ItemsTotal":2}'  # made up for the test

CASES = [
    ("/record/1", 1, None, 200), ("/record/+1", 1, None, 200), ("/record/001", 1, None, 200),
    ("/record/1/x", 1, None, 200), ("/record/", None, 400, 400), ("/record/x", None, 400, 400),
    ("/record/1.0", None, 400, 400), ("/record/ 1", None, 400, 400), ("/record/1\n", None, 400, 400),
    ("/record/１", None, 400, 400), ("/record/99999999999999999999", None, 400, 400),
    ("/record", None, 404, 404), ("/other/1", None, 404, 404), ("/record/7", 7, None, 404),
    ("/Record/1", None, 404, 404), ("record/1", None, 404, 404), ("/record/4294967297", None, 404, 404),
    ("/record/-1", None, 404, 404), ("/record/4294967295", 4294967295, None, 404),
]


@pytest.fixture(scope="module")
def answered(spark):
    when = dt.datetime(2026, 11, 20, 10, 0, 0)
    requests = frame(spark, "record_requests",
                     [dict(received_at=when, remote_addr="10.0.0.1", method="GET", path=p) for p, *_ in CASES])
    stored = frame(spark, "stored_records", [dict(biblionumber=1, doc=DOC_1)])
    ids = {r["path"]: (r["biblionumber"], r["reject_status"]) for r in lookup.request_ids(requests).collect()}
    answers = {r["path"]: (r["status"], r["body"]) for r in lookup.request_log_lookup(requests, stored).collect()}
    bulk = {r["biblionumber"]: (r["status"], r["doc"]) for r in lookup.record_lookup(requests, stored).collect()}
    return ids, answers, bulk


@pytest.mark.parametrize(("path", "biblionumber", "reject", "status"), CASES)
def test_path_rules(answered, path, biblionumber, reject, status):
    ids, answers, _ = answered
    assert ids[path] == (biblionumber, reject)
    got_status, body = answers[path]
    assert got_status == status
    expected_body = {200: DOC_1, 400: "record ID must be an integer", 404: "not found"}[status]
    assert body == expected_body


def test_bulk_lookup_returns_documents_byte_for_byte(answered):
    _, _, bulk = answered
    assert bulk == {1: (200, DOC_1), 7: (404, None), 4294967295: (404, None)}
