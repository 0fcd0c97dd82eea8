"""Every report and rule on the small library, with results worked out by hand."""

import datetime as dt

import pytest
from small_library import NS, at, write_library

from loanshelf.operators.works import smallest_linked
from loanshelf.plans import jobs


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    return write_library(spark, str(tmp_path_factory.mktemp("library")))


CLAUSES = ("DELETE { ?pub :hasHomeBranch ?homeBranch ; :hasAvailableBranch ?availBranch ; :hasNumItems ?numItems }\n"
           'WHERE { ?pub :recordId "60" .\n  OPTIONAL { ?pub :hasNumItems ?numItems }\n  OPTIONAL { ?pub :hasHomeBranch ?homeBranch }\n'
           "  OPTIONAL { ?pub :hasAvailableBranch ?availBranch }\n};\n")
AUGUST, NOVEMBER = dt.date(2026, 8, 1), dt.date(2026, 11, 1)

CASES = {
    "title_records": [(10, 3, 1, 2, ["a"], ["a", "b"]), (20, 3, 1, 1, ["a", "b", "c"], None), (30, 1, 1, 1, ["a"], None), (40, 1, 0, 0, None, None),
                      (50, 1, 0, 0, ["c"], None)],
    "record_same": [(10, False), (20, False)],
    "publication_facts": [("p1", "10", "3", "x", None), ("p2", "20", None, None, None)],
    "store_stats": [(at("2026-11-01"), 3)],
    "sparql_delete_export": [(60, f"PREFIX : <{NS}>\n{CLAUSES}")],
    "branch_copy_counts": [(10, "a", 2, 2, 1), (10, "b", 1, 0, 1), (20, "a", 1, 1, 0), (20, "b", 1, 1, 0), (20, "c", 1, 1, 0), (30, "a", 1, 1, 0),
                           (40, "a", 1, 0, 0), (50, "c", 1, 1, 0)],
    "branch_availability_counts": [("a", 3, 1), ("b", 1, 1), ("c", 2, 0)],
    "hold_queue_pressure": [(10, 2, 2, 1.0), (20, 1, 0, None)],
    "hold_assignments": [(1, 5, "b", "a"), (2, 3, "b", "b"), (4, 1, "a", "c")],
    "transfer_backlog": [("c", "a", 2, at("2026-11-25"), 4.0)],
    "branch_monthly_loans": [("a", NOVEMBER, 3), ("a", dt.date(2027, 1, 1), 1), ("b", NOVEMBER, 1), ("b", AUGUST, 1), ("c", dt.date(2025, 11, 1), 1)],
    "monthly_checkouts": [(10, dt.date(2025, 11, 1), 1), (10, AUGUST, 1), (10, NOVEMBER, 1), (20, NOVEMBER, 1), (30, dt.date(2027, 1, 1), 1)],
    "loan_quality_report": [("issues", p, n) for p, n in [("future_issuedate", 0), ("in_both", 1), ("null_issuedate", 0), ("null_item", 0), ("repeated_id", 0), ("unknown_item", 0)]]
    + [("old_issues", p, n) for p, n in [("future_issuedate", 1), ("in_both", 1), ("null_issuedate", 1), ("null_item", 1), ("repeated_id", 2), ("unknown_item", 1)]],
    "popular_titles": [(1, 10, 2, 1, 3), (2, 20, 1, 1, 3), (3, 30, 1, 1, 1), (4, 40, 0, 0, 1), (5, 50, 0, 0, 1)],
    "lookup_status_daily": [(NOVEMBER, 200, 2), (NOVEMBER, 400, 1), (NOVEMBER, 404, 1), (dt.date(2026, 11, 2), 404, 1)],
    "availability_loan_conflicts": [(10, ["a"], None), (50, None, ["c"])],
    "branch_supply_demand": [(10, "a", 0, 2, 1), (10, "b", 2, 1, 1), (20, "a", 1, 1, 0), (20, "b", 0, 1, 0), (20, "c", 0, 1, 0), (30, "a", 1, 1, 0),
                             (40, "a", 0, 1, 0), (50, "c", 0, 1, 0)],
    "delivery_log_summary": [(at("2026-11-01"), "notify", 1, 1, 1, 1, 3, 2), (at("2026-11-01"), "retract", 0, 1, 0, 0, 1, 1),
                             (at("2026-11-08"), "notify", 1, 2, 0, 1, 2, 1)],
    "delivery_backlog": [("notify", 10, at("2026-11-15"), 0, "skipped", None), ("notify", 20, at("2026-11-08"), 1, "skipped", None),
                         ("retract", 10, at("2026-11-01"), 1, "failed", 202)],
    "work_availability": [("w1", 2, 6, 2, 3, ["a", "b", "c"], ["a", "b"])],
    "duplicate_works": [("w3", "w3", 3, 2), ("w4", "w3", 3, 2), ("w5", "w3", 3, 2)],
    "title_stockouts": [(20, at("2026-11-24"), at("2026-11-26"), 3), (20, at("2026-11-28"), at("2026-12-01"), 3), (30, at("2026-10-01"), at("2026-10-20"), 1)],
    "graph_drift_audit": [("p1", 10, f"{NS}hasHomeBranch", "a", "string", "missing"), ("p1", 10, f"{NS}hasHomeBranch", "x", "string", "stale"),
                          *[("p2", 20, f"{NS}hasHomeBranch", b, "string", "missing") for b in "abc"], ("p2", 20, f"{NS}hasNumItems", "3", "integer", "missing")],
}
# Rows that only these queries need, added to the library for them.
MORE = {
    "delivery_backlog": {"delivery_results": [dict(delivery_id=10, cycle=at("2026-11-15"), kind="notify", biblionumber=10)]},
    "duplicate_works": {"stored_records": [dict(biblionumber=b, doc=f'{{"Biblionumber":{b}}}') for b in (70, 80)],
                        "graph_triples": [dict(subject=s, predicate=NS + p, object=o, datatype=t) for s, w, ids in [
                            ("q1", "w5", ["70"]), ("q2", "w4", ["70", "80"]), ("q3", "w3", ["80"]), ("q4", "w6", ["0080"])]
                            for p, o, t in [("isPublicationOf", w, "iri"), *[("recordId", i, "string") for i in ids]]]},
    # Copies 4, 5 and 6 of title 20 are all out twice; copy 7 of title 30 is lent again at the moment of its return.
    "title_stockouts": {"old_issues": [dict(issue_id=i, itemnumber=c, issuedate=at(s), returndate=at(e)) for i, c, s, e in [
        (1, 5, "2026-11-24", "2026-11-26"), (2, 5, "2026-11-28", "2026-12-24"), (3, 6, "2026-11-01", "2026-11-25"), (4, 6, "2026-11-20", "2026-12-02"),
        (5, 7, "2026-10-01", "2026-10-10"), (6, 7, "2026-10-10", "2026-10-20"), (7, 7, "2026-10-12", "2026-10-12"), (8, 7, "2026-12-01", "2026-12-05")]]},
}


@pytest.mark.parametrize("name", CASES)
def test_results_by_hand(spark, library, tmp_path, name):
    folder = library
    if name in MORE:
        folder = write_library(spark, str(tmp_path / "more"), MORE[name])
    rows = sorted((tuple(r) for r in getattr(jobs, name)(spark, folder).collect()), key=str)
    assert rows == sorted(CASES[name], key=str)


@pytest.mark.parametrize(("name", "items"), [("live_title_items", {1, 2, 3, 4, 5, 6, 8, 9}), ("unreserved_items", {1, 2, 3, 4, 6, 7, 8, 9}),
                                             ("not_in_transit_items", {1, 2, 3, 4, 5, 7, 8, 9})])
def test_copies_that_pass(spark, library, name, items):
    found = [r["itemnumber"] for r in getattr(jobs, name)(spark, library).collect()]
    assert sorted(found) == sorted(items)


def test_retractions_are_form_encoded(spark, library):
    [row] = jobs.retraction_outbox(spark, library).collect()
    assert row["biblionumber"] == 60
    assert row["body"].startswith("update=PREFIX+%3A+%3Chttp%3A%2F%2Fdata.example.org%2Fontology%23%3E%0ADELETE+%7B+%3Fpub+%3AhasHomeBranch")


def test_chains_of_any_length_are_one_group(spark):
    order = [(i * 17) % 40 for i in range(40)]  # neighbours in the chain are far apart in name
    chain = [(f"w{order[i + j]:02}", i) for i in range(39) for j in (0, 1)]
    pairs = spark.createDataFrame([*chain, ("x1", 100), ("x2", 100), ("x3", 101)], "work string, title long")
    firsts = {r["work"]: r["first"] for r in smallest_linked(pairs, "work", "title").collect()}
    assert firsts == {f"w{i:02}": "w00" for i in range(40)} | {"x1": "x1", "x2": "x1", "x3": "x3"}
