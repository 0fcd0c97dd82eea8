"""Graph maintenance on a table of triples."""

import datetime as dt

import pytest
from compare import normalise
from conftest import data_folder

from loanshelf import DEFAULT_NAMESPACE as NS
from loanshelf.functions.encoding import sparql_quote
from loanshelf.operators import publish, triples
from loanshelf.sources.records_json import records_from_json
from loanshelf.sources.tables import read_table, table_path

RECORD = ("biblionumber long, items_total long, checkouts_1m long, checkouts_6m long, "
          "branches array<string>, availability array<string>, updated timestamp")
GRAPH = "subject string, predicate string, object string, datatype string, lang string"
T = dt.datetime(2026, 1, 1)


def recs(spark, rows):
    return spark.createDataFrame([r + (T,) for r in rows], RECORD)


def graph(spark, rows):
    return spark.createDataFrame(rows, GRAPH)


def rid(subject, value, datatype="string", lang=None):
    return (subject, NS + "recordId", value, datatype, lang)


def fact(subject, name, value, datatype="string"):
    return (subject, NS + name, value, datatype, None)


def test_record_facts(spark):
    r = recs(spark, [(1, 4, 3, 4, ["a", "b", "c"], ["a", "b"]), (2, 1, 0, 0, None, None)])
    got = {(x[0], x[1].replace(NS, ""), x[2], x[3]) for x in triples.record_triples(r).collect()}
    assert got == {(1, "hasNumItems", "4", "integer"), (1, "hasHomeBranch", "a", "string"),
                   (1, "hasHomeBranch", "b", "string"), (1, "hasHomeBranch", "c", "string"),
                   (1, "hasAvailableBranch", "a", "string"), (1, "hasAvailableBranch", "b", "string"),
                   (2, "hasNumItems", "1", "integer")}


def test_replace_retract_clear_reload(spark):
    g = graph(spark, [
        rid("p1", "1"), rid("p1b", "1"), fact("p1", "hasNumItems", "9", "integer"), fact("p1", "hasHomeBranch", "old"),
        fact("p1", "mainTitle", "A title"),
        rid("p2", "01"), fact("p2", "hasNumItems", "5", "integer"),            # leading zero: no match
        rid("p3", "3", datatype="integer"), fact("p3", "hasNumItems", "5", "integer"),  # wrong datatype
        rid("p4", "1"), rid("p4", "2"), fact("p4", "hasHomeBranch", "x"),      # two ids: 2 wins
        fact("orphan", "hasAvailableBranch", "z"),                             # no record id at all
        fact("p1", "hasHomeBranch", "old"),                                    # repeated triple
    ])
    r = recs(spark, [(1, 2, 0, 0, ["a"], None), (2, 1, 0, 0, None, ["b"]), (3, 1, 0, 0, None, None)])
    replaced = normalise(triples.triples_replace(g, r).collect())
    assert all(v == 1 for v in replaced.values())
    keys = set(replaced)
    assert fact("p1", "hasNumItems", "2", "integer") in keys and fact("p1b", "hasNumItems", "2", "integer") in keys
    assert fact("p1", "hasHomeBranch", "a") in keys and fact("p1", "hasHomeBranch", "old") not in keys
    assert fact("p2", "hasNumItems", "5", "integer") in keys and fact("p3", "hasNumItems", "5", "integer") in keys
    assert fact("p4", "hasAvailableBranch", "b") in keys and fact("p4", "hasHomeBranch", "x") not in keys
    assert fact("p4", "hasNumItems", "1", "integer") in keys
    assert fact("orphan", "hasAvailableBranch", "z") in keys
    assert fact("p1", "mainTitle", "A title") in keys
    # idempotent
    again = normalise(triples.triples_replace(triples.triples_replace(g, r), r).collect())
    assert again == replaced
    # retract: deleted title 1 loses managed facts on p1, p1b and p4, keeps the rest
    retracted = set(normalise(triples.triples_retract(g, spark.createDataFrame([(1,)], "biblionumber long")).collect()))
    assert fact("p1", "hasHomeBranch", "old") not in retracted and fact("p4", "hasHomeBranch", "x") not in retracted
    assert rid("p1", "1") in retracted and fact("orphan", "hasAvailableBranch", "z") in retracted
    # clear removes every managed fact, orphans included
    cleared = set(normalise(triples.triples_clear(g).collect()))
    assert not any(t[1].replace(NS, "") in triples.MANAGED for t in cleared)
    # reload = replace applied to the cleared graph, and reloading twice changes nothing
    reloaded = normalise(triples.triples_reload(g, r).collect())
    assert reloaded == normalise(triples.triples_replace(triples.triples_clear(g), r).collect())
    assert normalise(triples.triples_reload(triples.triples_reload(g, r), r).collect()) == reloaded
    orphans = {t[0] for t in triples.orphan_managed_facts(g).collect()}
    assert orphans == {"orphan"}
    conflicts = {(x[0], tuple(x[1]), x[2]) for x in triples.publication_id_conflicts(g, r).collect()}
    assert conflicts == {("p4", ("1", "2"), 2)}
    assert {x[0] for x in triples.records_without_publication(g, r).collect()} == {3}


def test_graph_operators_keep_unmanaged_triples_at_scale(spark):
    folder = data_folder("sf0.01")
    g = read_table(spark, table_path(folder, "graph_triples"), "graph_triples")
    r = records_from_json(read_table(spark, table_path(folder, "stored_records"), "stored_records"))
    unmanaged = lambda df: normalise(df.where(~triples.is_managed()).collect())
    base = unmanaged(g.distinct())
    assert unmanaged(triples.triples_replace(g, r)) == base
    assert unmanaged(triples.triples_reload(g, r)) == base
    reloaded = triples.triples_reload(g, r)
    assert normalise(triples.triples_reload(reloaded, r).collect()) == normalise(reloaded.collect())
    drift = triples.graph_drift(reloaded, r)
    assert drift.count() == 0


@pytest.mark.parametrize(("code", "quoted"), [('a"b', '"a\\"b"'), ("c\\d", '"c\\\\d"'), ("x\ny", '"x\\ny"'),
                                              ("t\tr\r", '"t\\tr\\r"'), ("sør", '"sør"')])
def test_sparql_quoting(spark, code, quoted):
    df = spark.createDataFrame([(code,)], "code string")
    assert df.select(sparql_quote(df["code"])).collect()[0][0] == quoted


def test_update_statement_leaves_out_empty_lists(spark):
    r = recs(spark, [(7, 3, 0, 0, None, ["b", 'q"'])])
    text = publish.sparql_update_export(r).collect()[0]["statement"]
    assert text.startswith(f"PREFIX : <{NS}>\n")
    assert "INSERT { ?pub :hasNumItems 3 .\n  ?pub :hasAvailableBranch \"b\",\"q\\\"\" }" in text
    assert ":recordId \"7\"" in text and "hasHomeBranch \"" not in text
