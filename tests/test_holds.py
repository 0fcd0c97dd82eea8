"""Copies given to holds, against serving every hold one by one."""

import datetime as dt
import random

import pytest
from conftest import data_folder
from frames import frame

from loanshelf.operators.holdings import live_title_items, not_in_transit_items, on_shelf_items
from loanshelf.operators.holds import hold_assignments
from loanshelf.sources.tables import read_circulation


def one_by_one(copies, biblioitems, reserves, branchtransfers):
    ready = not_in_transit_items(live_title_items(on_shelf_items(copies), biblioitems), branchtransfers)
    free = {r.itemnumber: r for r in sorted(ready.collect(), key=lambda r: r.itemnumber)}
    titles = {}
    for r in free.values():
        titles.setdefault(r.biblionumber, []).append(r)
    holds = reserves.collect()
    named, set_aside = {h.itemnumber for h in holds}, {h.itemnumber for h in holds if h.found is not None}
    last = lambda x: (x is None, x if x is not None else 0)
    result = {}
    for h in sorted((h for h in holds if h.found is None), key=lambda h: (last(h.priority), last(h.reservedate and h.reservedate.toordinal()), h.reserve_id)):
        if h.itemnumber is None:
            fitting = [r for r in titles.get(h.biblionumber, []) if r.itemnumber in free and r.itemnumber not in named]
            got = next((r for r in fitting if r.homebranch == h.branchcode), fitting[0] if fitting else None)
        else:
            got = None if h.itemnumber in set_aside else free.get(h.itemnumber)
        if got:
            del free[got.itemnumber]
        result[h.reserve_id] = (got and got.itemnumber, got and got.homebranch, h.branchcode)
    return result


def assigned(*tables):
    rows = hold_assignments(*tables).collect()
    result = {r.reserve_id: (r.itemnumber, r.from_branch, r.to_branch) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, name):
    src = read_circulation(spark, data_folder(name))
    tables = src.copies, src.biblioitems, src.reserves, src.branchtransfers
    expected = one_by_one(*tables)
    assert assigned(*tables) == expected
    assert any(item for item, _, _ in expected.values())


def test_crowded_titles(spark):
    """Few branches and many holds, so that holds often take copies that others would have liked."""
    rng = random.Random(5)
    branches = ["a", "b", "c", "A", ""]
    copies = [dict(itemnumber=i, biblionumber=i % 7 % 5, homebranch=b, holdingbranch=b, itemlost=0, notforloan=0) for i in rng.sample(range(1000), 300) for b in [rng.choice(branches)]]
    items = [c["itemnumber"] for c in copies]
    reserves = [dict(reserve_id=i, borrowernumber=i, biblionumber=rng.choice([0, 0, 1, 2, 3, 4, 9]), branchcode=rng.choice([*branches, "d", None]), priority=rng.choice([None, 0, 1, 2]),
                     reservedate=rng.choice([None, dt.date(2026, 11, 1), dt.date(2026, 11, 2)]), found=rng.choice([None] * 9 + ["W"]),
                     itemnumber=rng.choice([None] * 5 + [rng.choice(items[:40])])) for i in range(500)]
    tables = [frame(spark, "copies", copies), frame(spark, "biblioitems", [dict(biblioitemnumber=i, biblionumber=i) for i in range(4)] * 2),
              frame(spark, "reserves", reserves), frame(spark, "branchtransfers", [dict(branchtransfer_id=1, itemnumber=items[50])])]
    expected = one_by_one(*tables)
    assert assigned(*tables) == expected
    served = [h for h, (item, _, _) in expected.items() if item]
    assert 100 < len(served) < len(expected)


def test_no_rows(spark):
    assert assigned(*(frame(spark, name, []) for name in ("copies", "biblioitems", "reserves", "branchtransfers"))) == {}
