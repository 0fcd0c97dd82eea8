"""A library of five titles, made up for the tests, small enough to work out every result by hand."""

from __future__ import annotations

import datetime as dt

from frames import copies_rows, frame

NS = "http://data.example.org/ontology#"


def at(text):
    return dt.datetime.fromisoformat(text)


COPIES = copies_rows("""
1,10,a,a,0,0,0,           # on the shelf, but lent according to the loans
2,10,a,b,0,0,0,           # away from home
3,10,b,b,0,1,0,           # damaged: can be borrowed, is not held
4,20,a,a,0,0,0,2026-12-20 # on loan
5,20,b,b,0,0,0,           # named by a hold
6,20,c,c,0,0,0,           # in transit
7,30,a,a,0,0,0,           # of a deleted title
8,40,a,a,1,0,0,           # lost
9,50,c,c,0,0,0,2026-12-24 # on loan by its own status only
""")
TABLES = {
    "copies": COPIES,
    "biblioitems": [dict(biblioitemnumber=i, biblionumber=b, deleted_on=d) for i, (b, d) in enumerate(
        [(10, None), (10, dt.date(2020, 1, 1)), (20, None), (30, dt.date(2020, 1, 1)), (40, None), (50, None)])],
    "reserves": [dict(reserve_id=1, borrowernumber=1, biblionumber=20, branchcode="a", itemnumber=5, priority=1, reservedate=dt.date(2026, 11, 1)),
                 dict(reserve_id=2, borrowernumber=2, biblionumber=10, branchcode="b", priority=2, reservedate=dt.date(2026, 11, 2)),
                 dict(reserve_id=3, borrowernumber=3, biblionumber=20, branchcode="b", priority=0, found="W", reservedate=dt.date(2026, 11, 3)),
                 dict(reserve_id=4, borrowernumber=4, biblionumber=10, branchcode="c", priority=1, reservedate=dt.date(2026, 11, 4))],
    "branchtransfers": [dict(branchtransfer_id=1, itemnumber=6, datesent=at("2026-11-29"), frombranch="c", tobranch="a"),
                        dict(branchtransfer_id=2, itemnumber=5, datesent=at("2026-11-01"), frombranch="b", tobranch="a", datearrived=at("2026-11-02")),
                        dict(branchtransfer_id=3, datesent=at("2026-11-25"), frombranch="c", tobranch="a")],
    "issues": [dict(issue_id=100, borrowernumber=1, itemnumber=4, branchcode="a", issuedate=at("2026-11-20")),
               dict(issue_id=101, borrowernumber=2, itemnumber=1, branchcode="b", issuedate=at("2026-11-25"))],
    "old_issues": [dict(issue_id=i, borrowernumber=r, itemnumber=c, branchcode=b, issuedate=s and at(s), returndate=e and at(e)) for i, r, c, b, s, e in [
        (90, 1, 2, "b", "2026-08-01", "2026-08-10"), (90, 1, 2, "b", "2026-08-01", "2026-08-10"), (91, 1, 99, "a", "2026-11-15", "2026-11-20"),
        (92, None, None, "a", "2026-11-16", "2026-11-20"), (93, 3, 7, "a", "2027-01-10", "2027-01-12"), (94, 3, 3, "a", None, "2026-11-20"),
        (101, 2, 1, "b", "2026-11-25", None), (95, 4, 3, "c", "2025-11-30", "2025-12-24")]],
    "stored_records": [dict(biblionumber=b, doc=f'{{"Biblionumber":{b},"Updated":"2026-11-01T00:00:00Z","ItemsTotal":{n},"Branches":{x},"Availability":null}}')
                       for b, n, x in [(10, 3, '["a"]'), (20, 3, '["a","b","c"]'), (60, 1, "null")]],
    "store_meta": [dict(meta_key="updated", unix_seconds=1_793_491_200), dict(meta_key="other", unix_seconds=1_900_000_000)],
    "graph_triples": [dict(subject=s, predicate=NS + p, object=o, datatype=t) for s, p, o, t in [
        ("p1", "recordId", "10", "string"), ("p1", "hasNumItems", "3", "integer"), ("p1", "hasHomeBranch", "x", "string"), ("p1", "isPublicationOf", "w1", "iri"),
        ("p2", "recordId", "20", "string"), ("p2", "isPublicationOf", "w1", "iri"), ("p3", "hasNumItems", "9", "integer"),
        ("p4", "recordId", "010", "string"), ("p4", "isPublicationOf", "w2", "iri")]],
    "record_requests": [dict(received_at=at(f"2026-11-{d}"), remote_addr="r", method="GET", path=p) for d, p in [
        ("01", "/record/10"), ("01", "/record/10"), ("01", "/record/x"), ("01", "/other/10"), ("02", "/record/30")]],
    "delivery_results": [dict(delivery_id=i, cycle=at(c), kind=k, biblionumber=b, sent_at=s and at(s), http_status=h) for i, c, k, b, s, h in [
        (1, "2026-11-01", "notify", 10, "2026-11-01", 500), (2, "2026-11-01", "notify", 10, "2026-11-02", 202), (3, "2026-11-01", "notify", 20, "2026-11-01", None),
        (4, "2026-11-01", "notify", 30, None, None), (5, "2026-11-01", "retract", 10, "2026-11-01", 202), (6, "2026-11-08", "notify", 20, "2026-11-08", 200),
        (7, "2026-11-08", "notify", 20, None, None), (8, "2026-11-08", "notify", 30, "2026-11-08", 202), (9, "2026-11-08", "notify", 30, "2026-11-09", 500)]],
}


def write_library(spark, folder: str, more: dict[str, list[dict]] | None = None) -> str:
    """Writes every table, with the rows `more`, as `<folder>/<name>.parquet` and returns the folder."""
    for name, rows in TABLES.items():
        frame(spark, name, rows + (more or {}).get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
