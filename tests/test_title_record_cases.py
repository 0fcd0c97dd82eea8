"""Hand-written circulation data with one copy per rule of the title record."""

import datetime as dt

import pytest
from frames import copies_rows, frame

from loanshelf.operators import holdings, loans
from loanshelf.operators.records import title_records
from loanshelf.sources.tables import Circulation

AS_OF = dt.datetime(2017, 3, 31, 12, 0, 0)  # cut-offs 2017-02-28 12:00 and 2016-09-30 12:00

COPIES = """
1,1,b,b,0,0,0,,              # on the shelf
2,1,a,a,0,0,0,,              # its transfer has arrived
3,1,a,a,0,0,0,,              # second copy at the same branch
4,1,c,c,0,0,0,2017-04-10,    # on loan
5,2,a,a,0,1,0,,              # damaged: available, but not in branches
6,3,a,a,0,0,-1,,             # in branches, but not available
7,3,b,b,0,0,1,,              # not for loan
8,3,c,c,1,0,0,,              # lost
9,3,d,d,0,0,0,,2017-01-01    # soft-deleted, still counted
10,3,,a,0,0,0,,              # no home branch
11,4,a,a,0,0,0,,             # on hold
12,4,b,b,0,0,0,,             # in transit
13,4,c,a,0,0,0,,             # away from home
14,5,a,a,0,0,0,,             # title soft-deleted
15,6,a,a,0,0,0,,             # title not in biblioitems
16,0,a,a,0,,0,,              # id 0, damaged is null
"""


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def circulation(spark):
    biblio = [dict(biblioitemnumber=i, biblionumber=b, deleted_on=d, timestamp=ts("2017-01-01 00:00:00"))
              for i, (b, d) in enumerate([(0, None), (1, None), (1, None), (2, None), (3, None), (4, None),
                                          (5, dt.date(2017, 1, 1)), (7, None)])]
    reserves = [dict(reserve_id=1, borrowernumber=1, biblionumber=4, itemnumber=11),
                dict(reserve_id=2, borrowernumber=2, biblionumber=4, itemnumber=11),
                dict(reserve_id=3, borrowernumber=3, biblionumber=4, itemnumber=None)]
    transfers = [dict(branchtransfer_id=1, itemnumber=2, frombranch="b", tobranch="a",
                      datearrived=ts("2017-03-01 00:00:00")),
                 dict(branchtransfer_id=2, itemnumber=12, frombranch="a", tobranch="b",
                      datearrived=ts("2017-02-01 00:00:00")),
                 dict(branchtransfer_id=3, itemnumber=12, frombranch="b", tobranch="c", datearrived=None)]
    issues = [dict(issue_id=100, borrowernumber=1, itemnumber=4, issuedate=ts("2017-03-20 00:00:00")),
              dict(issue_id=101, borrowernumber=1, itemnumber=1, issuedate=ts("2017-04-05 00:00:00"))]
    old = [dict(issue_id=100, itemnumber=4, issuedate=ts("2017-03-20 00:00:00")),
           dict(issue_id=102, itemnumber=1, issuedate=ts("2017-02-28 12:00:00")),
           dict(issue_id=103, itemnumber=1, issuedate=ts("2017-02-28 12:00:01")),
           dict(issue_id=104, itemnumber=2, issuedate=ts("2016-09-30 12:00:00")),
           dict(issue_id=105, itemnumber=8, issuedate=ts("2017-01-15 00:00:00")),
           dict(issue_id=106, itemnumber=None, issuedate=ts("2017-03-20 00:00:00")),
           dict(issue_id=107, itemnumber=99, issuedate=ts("2017-03-20 00:00:00"))]
    return Circulation(frame(spark, "copies", copies_rows(COPIES)), frame(spark, "biblioitems", biblio),
                       frame(spark, "reserves", reserves), frame(spark, "branchtransfers", transfers),
                       frame(spark, "issues", issues), frame(spark, "old_issues", old))


EXPECTED = {
    0: (1, 0, 0, None, ["a"]),
    1: (4, 3, 4, ["a", "b", "c"], ["a", "b"]),
    2: (1, 0, 0, None, ["a"]),
    3: (5, 0, 1, ["a"], None),
    4: (3, 0, 0, ["a", "b", "c"], None),
    5: (1, 0, 0, ["a"], None),
    6: (1, 0, 0, ["a"], None),
}


def test_title_records_follow_every_rule(spark, circulation):
    rows = title_records(circulation, AS_OF).collect()
    got = {r["biblionumber"]: (r["items_total"], r["checkouts_1m"], r["checkouts_6m"], r["branches"],
                               r["availability"]) for r in rows}
    assert got == EXPECTED


def test_separate_aggregates_agree_with_fused_plan(spark, circulation):
    c = circulation
    one = {r[0]: r[1] for r in loans.checkouts_in_window(c.issues, c.old_issues, c.copies, AS_OF, 1, "n").collect()}
    six = {r[0]: r[1] for r in loans.checkouts_in_window(c.issues, c.old_issues, c.copies, AS_OF, 6, "n").collect()}
    fused = {r[0]: (r[1], r[2]) for r in loans.checkout_counts(c.issues, c.old_issues, c.copies, AS_OF).collect()}
    assert fused == {k: (one.get(k, 0), v) for k, v in six.items()}
    counts = {r[0]: r[1] for r in holdings.item_counts(c.copies).collect()}
    assert counts == {k: v[0] for k, v in EXPECTED.items()}


def test_availability_is_not_a_subset_of_branches(spark, circulation):
    c = circulation
    extra = {r[0]: r[1] for r in holdings.availability_outside_branches(
        holdings.title_holdings(c.copies, c.biblioitems, c.reserves, c.branchtransfers)).collect()}
    assert extra == {0: ["a"], 2: ["a"]}


def test_branch_list_normalize_keeps_empty_parts_and_repeats(spark):
    df = spark.createDataFrame([(1, "b,a,B"), (2, ""), (3, "l,ha,l")], "biblionumber long, branches string")
    got = {r[0]: r[1] for r in holdings.branch_list_normalize(df, "branches").collect()}
    assert got == {1: ["B", "a", "b"], 2: [""], 3: ["ha", "l", "l"]}


def test_month_cut_off_clamps_to_month_end():
    from loanshelf.functions.times import months_before
    assert months_before(dt.datetime(2017, 3, 31, 12, 0), 1) == dt.datetime(2017, 2, 28, 12, 0)
    assert months_before(dt.datetime(2016, 3, 31, 8, 30), 1) == dt.datetime(2016, 2, 29, 8, 30)
    assert months_before(dt.datetime(2026, 12, 1), 6) == dt.datetime(2026, 6, 1)
    assert months_before(dt.datetime(2027, 1, 15), 1) == dt.datetime(2026, 12, 15)
