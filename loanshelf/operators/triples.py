"""The publication graph as a table of triples (subject, predicate, object, datatype, lang).

Title records reach the graph through publications: a subject matches a
record when it has a ``recordId`` triple with datatype ``string``, no
language, and the record's id in decimal as its exact text. Three *managed*
predicates carry the record's facts: ``hasNumItems`` (one integer),
``hasHomeBranch`` and ``hasAvailableBranch`` (one string per branch). A
subject matching several records takes the highest id. The graph is a set,
so inputs are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanshelf import DEFAULT_NAMESPACE
from loanshelf.operators.holdings import none_if_empty, sorted_set

TRIPLE_COLUMNS = ["subject", "predicate", "object", "datatype", "lang"]
MANAGED = ("hasNumItems", "hasHomeBranch", "hasAvailableBranch")


def _empty() -> Column:
    return F.array().cast("array<string>")


def managed_predicates(ns: str = DEFAULT_NAMESPACE) -> list[str]:
    return [ns + name for name in MANAGED]


def is_managed(ns: str = DEFAULT_NAMESPACE):
    return F.col("predicate").isin(*managed_predicates(ns))


def record_facts(ns: str = DEFAULT_NAMESPACE) -> Column:
    """The graph facts of a record row, as an array of (predicate, object, datatype, lang).

    One count fact always, one fact per home and per available branch.
    """
    def fact(name: str, value: Column, datatype: str) -> Column:
        return F.struct(F.lit(ns + name).alias("predicate"), value.alias("object"),
                        F.lit(datatype).alias("datatype"), F.lit(None).cast("string").alias("lang"))

    def branch_facts(name: str, values: str) -> Column:
        return F.transform(F.coalesce(F.col(values), _empty()), lambda b: fact(name, b, "string"))

    return F.array_distinct(F.concat(F.array(fact("hasNumItems", F.col("items_total").cast("string"), "integer")),
                                     branch_facts("hasHomeBranch", "branches"),
                                     branch_facts("hasAvailableBranch", "availability")))


def record_triples(records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph facts of each record: (biblionumber, predicate, object, datatype), without a shuffle."""
    return records.select("biblionumber", F.inline(record_facts(ns))).drop("lang")


def record_id_triples(triples: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """(subject, id_text) of the recordId triples that can match a record."""
    return (triples.where((F.col("predicate") == ns + "recordId") & (F.col("datatype") == "string")
                          & F.col("lang").isNull())
            .select("subject", F.col("object").alias("id_text")).distinct())


def subject_matches(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Every (subject, biblionumber, id_text) where a subject's record id names a record."""
    ids = records.select("biblionumber", F.col("biblionumber").cast("string").alias("id_text"))
    return record_id_triples(triples, ns).join(ids, "id_text")


def matched_subjects(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """(subject, biblionumber): each matching subject with its winning (highest) record id."""
    return (subject_matches(triples, records, ns)
            .groupBy("subject").agg(F.max("biblionumber").alias("biblionumber")))


def matching_records(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Every subject with each record its record ids name: one row per pair, branch lists still as arrays."""
    keyed = records.select("biblionumber", "items_total", "branches", "availability",
                           F.col("biblionumber").cast("string").alias("id_text"))
    return record_id_triples(triples, ns).join(keyed, "id_text").drop("id_text")


def _with_winner(rows: DataFrame) -> DataFrame:
    """Adds ``_win``, the highest matching record of the row's subject."""
    return rows.withColumn("_win", F.max("biblionumber").over(Window.partitionBy("subject")))


def _present_and_matching(triples: DataFrame, records: DataFrame, ns: str) -> DataFrame:
    """Managed facts of the graph (in ``fact``) and matching records, with each subject's winner.

    Both meet in one window per subject; records are expanded into facts only after it.
    """
    present = triples.where(is_managed(ns)).select("subject", F.struct("predicate", "object", "datatype", "lang").alias("fact"))
    return _with_winner(present.unionByName(matching_records(triples, records, ns), allowMissingColumns=True))


def _facts_of_row(ns: str) -> Column:
    """The row's own fact, or those of its record."""
    return F.when(F.col("biblionumber").isNull(), F.array("fact")).otherwise(record_facts(ns))


def triples_clear(triples: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph without any managed fact."""
    return triples.select(TRIPLE_COLUMNS).where(~is_managed(ns)).distinct()


def _drop_managed_on(graph: DataFrame, subjects: DataFrame, ns: str) -> DataFrame:
    """Distinct triples minus the managed facts of ``subjects``; only managed rows are joined."""
    managed_left = (graph.select(TRIPLE_COLUMNS).where(is_managed(ns))
                    .join(subjects.select("subject").distinct(), "subject", "left_anti").distinct())
    return triples_clear(graph, ns).unionByName(managed_left.select(TRIPLE_COLUMNS))


def triples_replace(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Replace the managed facts of every matched subject with its record's facts.

    A subject with a matching record keeps only its winner's facts, any other
    keeps its own. The final distinct is clustered by subject, which the
    window already provides, so it adds no shuffle.
    """
    kept = _present_and_matching(triples, records, ns).where(F.col("biblionumber").eqNullSafe(F.col("_win")))
    facts = kept.select("subject", F.inline(_facts_of_row(ns))).select(TRIPLE_COLUMNS).distinct()
    return triples_clear(triples, ns).unionByName(facts)


def triples_retract(triples: DataFrame, deleted: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Remove the managed facts of subjects whose record id is a deleted title."""
    subjects = subject_matches(triples, deleted.select("biblionumber"), ns).select("subject")
    return _drop_managed_on(triples, subjects, ns)


def triples_reload(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Clear every managed fact, then write the facts of every record to its subjects."""
    winners = _with_winner(matching_records(triples, records, ns)).where(F.col("biblionumber") == F.col("_win"))
    return triples_clear(triples, ns).unionByName(winners.select("subject", F.inline(record_facts(ns))).select(TRIPLE_COLUMNS))


def publication_facts(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Each matched (subject, record id) with its optional managed facts, one row per combination.

    The facts are gathered per subject as three small sets (bounded by the
    branch codes), then expanded; a missing predicate contributes one null.
    """
    num, home, avail = managed_predicates(ns)
    per_subject = (triples.where(is_managed(ns)).groupBy("subject").agg(
        F.collect_set(F.when(F.col("predicate") == num, F.col("object"))).alias("num_items"),
        F.collect_set(F.when(F.col("predicate") == home, F.col("object"))).alias("home_branch"),
        F.collect_set(F.when(F.col("predicate") == avail, F.col("object"))).alias("available_branch")))
    matches = subject_matches(triples, records, ns).select("subject", F.col("id_text").alias("record_id")).distinct()
    out = matches.join(per_subject, "subject", "left")
    for name in ("num_items", "home_branch", "available_branch"):
        out = out.withColumn(name, F.explode_outer(name))
    return out.select("subject", "record_id", "num_items", "home_branch", "available_branch")


def graph_drift(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Managed facts of matched subjects that differ from their record: ``stale`` or ``missing``.

    The comparison per fact runs on the partitioning by subject that finding
    the winning records needs anyway.
    """
    implied = F.col("biblionumber").isNotNull()
    relevant = _present_and_matching(triples, records, ns).where(
        F.col("_win").isNotNull() & (~implied | (F.col("biblionumber") == F.col("_win"))))
    facts = relevant.select("subject", F.col("_win"), implied.cast("int").alias("_implied"), F.inline(_facts_of_row(ns)))
    per_fact = facts.groupBy("subject", "predicate", "object", "datatype").agg(
        F.max("_win").alias("biblionumber"), F.max("_implied").alias("_i"), F.min("_implied").alias("_p"))
    # A fact drifts when only one side has it: present only (stale) or implied only (missing).
    return (per_fact.where(F.col("_i") == F.col("_p"))
            .select("subject", "biblionumber", "predicate", "object", "datatype",
                    F.when(F.col("_i") == 0, F.lit("stale")).otherwise(F.lit("missing")).alias("drift")))


def orphan_managed_facts(triples: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Distinct managed facts on subjects without any recordId triple."""
    with_id = triples.where(F.col("predicate") == ns + "recordId").select("subject").distinct()
    return (triples.select(TRIPLE_COLUMNS).where(is_managed(ns)).distinct()
            .join(with_id, "subject", "left_anti").select(TRIPLE_COLUMNS))


def publication_id_conflicts(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Subjects with two or more distinct recordId values, and the id whose facts win."""
    ids = (triples.where(F.col("predicate") == ns + "recordId").groupBy("subject")
           .agg(F.array_sort(F.collect_set("object")).alias("record_ids"))
           .where(F.size("record_ids") >= 2))
    winners = matched_subjects(triples, records, ns).withColumnRenamed("biblionumber", "winner")
    return ids.join(winners, "subject", "left").select("subject", "record_ids", "winner")


def records_without_publication(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Records that no subject matches, so graph updates for them write nothing."""
    matched = subject_matches(triples, records, ns).select("biblionumber").distinct()
    return records.select("biblionumber").join(matched, "biblionumber", "left_anti")


def work_availability(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Per work: its titles, their copies and checkouts, and every branch that owns or can lend one.

    A work is what publications name with ``isPublicationOf``; its titles are
    all records that any of them matches, each counted once. Branch lists are
    expanded only to be collected as sets, combined map-side, so a work with
    many titles stays as small as the branch codes.
    """
    works = (triples.where((F.col("predicate") == ns + "isPublicationOf") & (F.col("datatype") == "iri"))
             .select("subject", F.col("object").alias("work")))
    titles = subject_matches(triples, records, ns).join(works, "subject").select("work", "biblionumber").distinct()
    lists = F.arrays_zip(*[F.coalesce(F.col(c), _empty()).alias(c) for c in ("branches", "availability")])
    counts = ["items_total", "checkouts_1m", "checkouts_6m"]
    rows = (titles.join(records, "biblionumber")
            .select("work", *counts, F.posexplode_outer(lists).alias("pos", "codes")))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_work = rows.groupBy("work").agg(
        F.count_if(first).alias("titles"), *[F.sum(F.when(first, F.col(c))).alias(c) for c in counts],
        sorted_set(F.col("codes.branches")).alias("branches"),
        sorted_set(F.col("codes.availability")).alias("availability"))
    return per_work.select("work", "titles", *counts, *[none_if_empty(F.col(c)).alias(c) for c in ("branches", "availability")])
