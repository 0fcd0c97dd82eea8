"""One job per named query: read the tables of a folder and run the operators.

Each function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame (jobs that persist state run
their writes first and return a read of what they wrote). Parameters default
to the standard cycle: ``as_of`` 2026-12-01 00:00:00 wall-clock, ``run_ts``
the same time read as UTC, the default ontology namespace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanshelf import DEFAULT_NAMESPACE
from loanshelf.functions.times import DEFAULT_AS_OF, utc_instant
from loanshelf.operators import changes, holdings, holds, loans, lookup, publish, records, stockouts, triples, works
from loanshelf.plans import graph, refresh
from loanshelf.session import new_work_dir, written
from loanshelf.sources import records_json
from loanshelf.sources.store import SnapshotStore, seed_store
from loanshelf.sources.tables import land_circulation, landed_circulation, read_circulation, read_table, row_counts, table_path
from loanshelf.streaming import checkouts as checkout_stream
from loanshelf.streaming import lookups as lookup_streams
from loanshelf.streaming import refresh as refresh_streams

# Times of the default replay and stream: three cycles a fortnight apart.
DEFAULT_CYCLES = (dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 15), dt.datetime(2027, 1, 1))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), name)


# ---------------------------------------------------------------- holdings

def held_items(spark: SparkSession, folder: str) -> DataFrame:
    """Copies that count towards a title's home branches."""
    return holdings.held_items(_table(spark, folder, "copies"))


def on_shelf_items(spark: SparkSession, folder: str) -> DataFrame:
    """Copies on the shelf at their own branch, loanable, not lost or deleted."""
    return holdings.on_shelf_items(_table(spark, folder, "copies"))


def live_title_items(spark: SparkSession, folder: str) -> DataFrame:
    """Copies whose title has a biblioitems row that is not soft-deleted."""
    return holdings.live_title_items(_table(spark, folder, "copies"), _table(spark, folder, "biblioitems"))


def unreserved_items(spark: SparkSession, folder: str) -> DataFrame:
    """Copies that no hold names directly."""
    return holdings.unreserved_items(_table(spark, folder, "copies"), _table(spark, folder, "reserves"))


def not_in_transit_items(spark: SparkSession, folder: str) -> DataFrame:
    """Copies with no open transfer."""
    return holdings.not_in_transit_items(_table(spark, folder, "copies"),
                                         _table(spark, folder, "branchtransfers"))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per title, whatever their status."""
    return holdings.item_counts(_table(spark, folder, "copies"))


def home_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, the sorted distinct home branches of its held copies."""
    return holdings.home_branches(_table(spark, folder, "copies"))


def available_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, the sorted distinct home branches where a copy can be borrowed now."""
    src = read_circulation(spark, folder)
    return holdings.available_branches(src.copies, src.biblioitems, src.reserves, src.branchtransfers)


def branch_list_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Home branches as comma-joined text, normalised back into sorted arrays."""
    joined = holdings.joined_home_branches(_table(spark, folder, "copies"))
    return holdings.branch_list_normalize(joined, "branches")


def _holdings(spark: SparkSession, folder: str) -> DataFrame:
    src = read_circulation(spark, folder)
    return holdings.title_holdings(src.copies, src.biblioitems, src.reserves, src.branchtransfers)


def branch_copy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and home branch: copies, held copies and copies available now."""
    src = read_circulation(spark, folder)
    return holdings.branch_copy_counts(src.copies, src.biblioitems, src.reserves, src.branchtransfers)


def branch_availability_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch code: titles owning copies there and titles on the shelf there."""
    return holdings.branch_availability_counts(_holdings(spark, folder))


def hold_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The copy on the shelf that serves each waiting hold, and the branches it goes from and to."""
    src = read_circulation(spark, folder)
    return holds.hold_assignments(src.copies, src.biblioitems, src.reserves, src.branchtransfers)


def availability_outside_branches(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Titles available at a branch missing from their home branches.

    The branch lists do not depend on ``as_of``, so the loans are not read.
    """
    return holdings.availability_outside_branches(_holdings(spark, folder))


def hold_queue_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Per title with pending holds: the holds against copies that can be borrowed now."""
    src = read_circulation(spark, folder)
    return holdings.hold_queue_pressure(src.copies, src.biblioitems, src.reserves, src.branchtransfers)


def transfer_backlog(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open transfers per branch pair with their age at ``as_of``."""
    return holdings.transfer_backlog(_table(spark, folder, "branchtransfers"), as_of)


def availability_loan_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose published availability disagrees with the current loans."""
    src = read_circulation(spark, folder)
    return holdings.availability_loan_conflicts(src.copies, src.biblioitems, src.reserves, src.branchtransfers, src.issues)


# ------------------------------------------------------------------- loans

def recent_loans(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 months: int = 1) -> DataFrame:
    """Loan rows of both tables issued after ``as_of`` minus ``months`` months."""
    return loans.recent_loans(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                              as_of, months)


def loans_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan of both tables with the title of its copy."""
    rows = loans.loan_rows(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"))
    return (loans.loans_by_title(rows, _table(spark, folder, "copies"))
            .select("source", "issue_id", "biblionumber", "issuedate"))


def loan_union(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Distinct (issue_id, biblionumber) pairs of the loans in the window."""
    return loans.loan_union(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                            _table(spark, folder, "copies"), as_of, months)


def checkouts_1m(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct loans per title in the last calendar month."""
    return loans.checkouts_in_window(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                                     _table(spark, folder, "copies"), as_of, 1, "checkouts_1m")


def checkouts_6m(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct loans per title in the last six calendar months."""
    return loans.checkouts_in_window(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                                     _table(spark, folder, "copies"), as_of, 6, "checkouts_6m")


def approx_checkouts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated six-month checkouts per title."""
    return loans.approx_checkouts(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                                  _table(spark, folder, "copies"), as_of, 6)


def monthly_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans per title and calendar month over the whole history."""
    return loans.monthly_checkouts(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                                   _table(spark, folder, "copies"))


def branch_monthly_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans per issuing branch and calendar month."""
    return loans.branch_monthly_loans(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"))


def branch_supply_demand(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per title and branch: recent loans against the copies owned and available there."""
    return loans.branch_supply_demand(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                                      _table(spark, folder, "copies"), branch_copy_counts(spark, folder), as_of)


def loan_quality_report(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Counts of loan rows with each data problem, per loan table."""
    return loans.loan_quality_report(_table(spark, folder, "issues"), _table(spark, folder, "old_issues"),
                                     _table(spark, folder, "copies"), as_of)


def title_stockouts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Periods up to ``as_of`` in which every copy of a title was out on loan."""
    return stockouts.title_stockouts(_table(spark, folder, "copies"), _table(spark, folder, "issues"), _table(spark, folder, "old_issues"), as_of)


# ----------------------------------------------------------------- records

def title_records(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One record per title: copies, branch lists and checkouts at ``as_of``."""
    return records.title_records(read_circulation(spark, folder), as_of)


def popular_titles(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The ``k`` most borrowed titles of the last six months."""
    return records.popular_titles(records.title_records(read_circulation(spark, folder), as_of), k)


# ----------------------------------------------------------- stored snapshot

def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return records_json.records_from_json(_table(spark, folder, "stored_records"))


def records_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot documents as typed title records; a malformed one fails the job."""
    return _stored(spark, folder).select("biblionumber", "items_total", "checkouts_1m", "checkouts_6m",
                                         "branches", "availability", "updated")


def records_to_json(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Canonical JSON document per stored record, also written as gzip JSON lines.

    The export goes to ``out_path``, or to a new folder below the checkpoint root.
    """
    documents = records_json.records_to_json(_stored(spark, folder))
    records_json.write_json_lines(documents, out_path or new_work_dir(spark, "records-json"))
    return documents


def snapshot_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that break the record format or its invariants."""
    return records_json.snapshot_problems(_table(spark, folder, "stored_records"))


def store_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the stored snapshot and the time of the last stored cycle (whole seconds).

    Both counts come from one aggregation over the two tables, without a join.
    """
    docs = _table(spark, folder, "stored_records").select(F.lit(1).alias("_doc"),
                                                          F.lit(None).cast("long").alias("_seconds"))
    meta = (_table(spark, folder, "store_meta").where(F.col("meta_key") == "updated")
            .select(F.lit(0).alias("_doc"), F.col("unix_seconds").alias("_seconds")))
    return docs.unionByName(meta).agg(
        F.timestamp_seconds(F.max("_seconds")).alias("last_updated"),
        F.sum("_doc").cast("long").alias("num_records")).select(
        "last_updated", F.coalesce("num_records", F.lit(0).cast("long")).alias("num_records"))


# ------------------------------------------------------------------ changes

def _current(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    return records.title_records(read_circulation(spark, folder), as_of)


def _diff(spark: SparkSession, folder: str, as_of: dt.datetime, run_ts: dt.datetime | None) -> DataFrame:
    return changes.snapshot_diff(_stored(spark, folder), _current(spark, folder, as_of),
                                 utc_instant(run_ts or as_of))


def record_same(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whether the stored and the current record of a title agree, for titles in both."""
    return changes.record_same(_stored(spark, folder), _current(spark, folder, as_of))


def snapshot_diff(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Each title labelled new, updated, unchanged or deleted against the stored snapshot."""
    return _diff(spark, folder, as_of, run_ts)


def snapshot_apply(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """The next snapshot built from the diff."""
    return changes.snapshot_apply(_diff(spark, folder, as_of, run_ts))


def change_stats(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Counts of new, updated, unchanged and deleted titles, and the current titles."""
    return changes.change_stats(_diff(spark, folder, as_of, run_ts))


def checkout_only_changes(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          run_ts: dt.datetime | None = None) -> DataFrame:
    """Updated titles whose only change is in their checkout counts."""
    return changes.checkout_only_changes(_stored(spark, folder), _current(spark, folder, as_of))


def changed_records_json(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """JSON change feed: the documents of new and updated titles."""
    changed = changes.changed_records(_diff(spark, folder, as_of, run_ts))
    return changed.select("biblionumber", "change_type", records_json.record_json(changed).alias("json"))


# ------------------------------------------------------------------ publish

def change_notifications(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """One message per new or updated title."""
    return publish.change_notifications(_diff(spark, folder, as_of, run_ts))


def notification_outbox(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """The notifications as form-encoded request bodies, as a committed cycle stored them."""
    return _cycle_store(spark, folder, as_of, run_ts).output("notification_outbox")


def sparql_update_export(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One graph update statement per stored record."""
    return publish.sparql_update_export(_stored(spark, folder), ns)


def sparql_delete_export(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         run_ts: dt.datetime | None = None, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One graph delete statement per title deleted in this cycle."""
    return publish.sparql_delete_export(_diff(spark, folder, as_of, run_ts), ns)


def retraction_outbox(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      run_ts: dt.datetime | None = None, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The delete statements of this cycle as form-encoded request bodies, as the committed cycle stored them."""
    return _cycle_store(spark, folder, as_of, run_ts, ns=ns).output("retractions")


def import_batches(spark: SparkSession, folder: str, size: int = 1000, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Update statements of all stored records in numbered request bodies."""
    return publish.import_batches(publish.sparql_update_export(_stored(spark, folder), ns), size)


def initial_graph_import(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE, size: int = 1000) -> DataFrame:
    """The requests of the one-time full graph import, in sending order."""
    batches = publish.import_batches(publish.sparql_update_export(_stored(spark, folder), ns), size)
    return publish.initial_import_requests(batches, ns)


def publish_routing(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    run_ts: dt.datetime | None = None, send_updates: bool = False,
                    initial_import: bool = False) -> DataFrame:
    """Which titles this cycle notifies, retracts or reloads."""
    return publish.publish_routing(_diff(spark, folder, as_of, run_ts), send_updates, initial_import)


def outbox_deliver(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   run_ts: dt.datetime | None = None, send=None, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Deliver this cycle's notifications and retractions; one row per request with its outcome.

    ``send`` maps a kind ('notify' or 'retract') to a function ``body -> status``;
    without it a dry-run transport answers every request with success.
    """
    diff = _diff(spark, folder, as_of, run_ts)
    send = send or publish.dry_run_send
    notified = publish.deliver(publish.notification_outbox(publish.change_notifications(diff)),
                               send("notify"), "notify", "recordId")
    retracted = publish.deliver(publish.retraction_outbox(publish.sparql_delete_export(diff, ns)),
                                send("retract"), "retract", "biblionumber")
    # Written once, so that reading the outcomes never sends a message again.
    return written(notified.select(F.lit("notify").alias("kind"), "*")
                   .unionByName(retracted.select(F.lit("retract").alias("kind"), "*")), "deliveries")


def delivery_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery outcomes per cycle and kind, with the messages that never arrived."""
    return publish.delivery_summary(_table(spark, folder, "delivery_results"))


def delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that still have to be delivered, with their attempts; replaced ones are left out."""
    return publish.delivery_backlog(_table(spark, folder, "delivery_results"))


# -------------------------------------------------------------------- graph

def _graph(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "graph_triples")


def record_triples(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph facts of every stored record."""
    return triples.record_triples(_stored(spark, folder), ns)


def triples_replace(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph with the managed facts of matched publications replaced."""
    return triples.triples_replace(_graph(spark, folder), _stored(spark, folder), ns)


def triples_retract(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    run_ts: dt.datetime | None = None, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph without the managed facts of the titles deleted in this cycle."""
    deleted = changes.deleted_titles(_diff(spark, folder, as_of, run_ts))
    return triples.triples_retract(_graph(spark, folder), deleted, ns)


def triples_clear(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph without any managed fact."""
    return triples.triples_clear(_graph(spark, folder), ns)


def triples_reload(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The graph after a full import of the stored snapshot."""
    return triples.triples_reload(_graph(spark, folder), _stored(spark, folder), ns)


def publication_facts(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publications of the stored records with their optional managed facts."""
    return triples.publication_facts(_graph(spark, folder), _stored(spark, folder), ns)


def graph_drift_audit(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Managed graph facts that disagree with the stored snapshot."""
    return triples.graph_drift(_graph(spark, folder), _stored(spark, folder), ns)


def orphan_managed_facts(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Managed facts on subjects without a record id."""
    return triples.orphan_managed_facts(_graph(spark, folder), ns)


def publication_id_conflicts(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publications with several record ids, and the id whose facts win."""
    return triples.publication_id_conflicts(_graph(spark, folder), _stored(spark, folder), ns)


def records_without_publication(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Stored records that no publication refers to."""
    return triples.records_without_publication(_graph(spark, folder), _stored(spark, folder), ns)


def work_availability(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Copies, checkouts and branches per work, across all its publications."""
    return triples.work_availability(_graph(spark, folder), _current(spark, folder, as_of), ns)


def duplicate_works(spark: SparkSession, folder: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Groups of works that share titles, as candidates for merging."""
    return works.duplicate_works(_graph(spark, folder), _stored(spark, folder), ns)


# ------------------------------------------------------------------ lookups

def request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The title id of each logged lookup path, or the error status."""
    return (lookup.request_ids(_table(spark, folder, "record_requests"))
            .select("received_at", "path", "biblionumber", "reject_status"))


def record_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk lookup of the requested ids in the stored snapshot."""
    return lookup.record_lookup(_table(spark, folder, "record_requests"), _table(spark, folder, "stored_records"))


def request_log_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lookup answered from the stored snapshot."""
    return lookup.request_log_lookup(_table(spark, folder, "record_requests"),
                                     _table(spark, folder, "stored_records"))


def lookup_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup answers per day and status."""
    return lookup.lookup_status_daily(_table(spark, folder, "record_requests"), _table(spark, folder, "stored_records"))


# -------------------------------------------------------- store and cycles

def source_scan(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Land the six source tables, typed, in a new cycle folder; rows read per table."""
    landed = land_circulation(spark, folder, landing or new_work_dir(spark, "landed"))
    return row_counts(landed.as_dict())


def _seeded_store(spark: SparkSession, folder: str, root: str | None) -> SnapshotStore:
    store = SnapshotStore(spark, root or new_work_dir(spark, "store"))
    if store.current() is None:
        seed_store(store, _stored(spark, folder), _table(spark, folder, "store_meta"))
    return store


def _cycle_store(spark: SparkSession, folder: str, as_of: dt.datetime, run_ts: dt.datetime | None,
                 root: str | None = None, **options) -> SnapshotStore:
    """The store after one committed cycle from landed sources."""
    store = _seeded_store(spark, folder, root)
    with landed_circulation(spark, folder) as sources:
        refresh.refresh_cycle(store, sources, as_of, run_ts, **options)
    return store


def snapshot_write(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   run_ts: dt.datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Commit the next snapshot and its store time as a new version: (run_ts, num_records)."""
    store = _seeded_store(spark, folder, store_root)
    diff = changes.snapshot_diff(store.records(), _current(spark, folder, as_of), utc_instant(run_ts or as_of))
    return refresh.write_snapshot(store, changes.snapshot_apply(diff), run_ts or as_of, as_of)


def refresh_cycle(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  run_ts: dt.datetime | None = None, store_root: str | None = None,
                  send_updates: bool = False, initial_import: bool = False) -> DataFrame:
    """One whole cycle from landed sources; returns the new snapshot."""
    return _cycle_store(spark, folder, as_of, run_ts, store_root, send_updates=send_updates, initial_import=initial_import).records()


def cycle_replay(spark: SparkSession, folder: str, times=DEFAULT_CYCLES, store_root: str | None = None) -> DataFrame:
    """Cycles at ``times`` in order over one landed source set; every cycle's changes."""
    store = _seeded_store(spark, folder, store_root)
    with landed_circulation(spark, folder) as sources:
        return refresh.cycle_replay(store, sources, list(times))


def snapshot_history(spark: SparkSession, folder: str, times=DEFAULT_CYCLES, store_root: str | None = None) -> DataFrame:
    """Every version of each title's stored record over the cycles at ``times``, with the time it was replaced."""
    store = _seeded_store(spark, folder, store_root)
    with landed_circulation(spark, folder) as sources:
        for as_of in sorted(times):
            refresh.refresh_cycle(store, sources, as_of)
    return store.title_versions()


# ---------------------------------------------------------------- streaming

def checkouts_stream(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     work: str | None = None) -> DataFrame:
    """Checkout counts kept by a stream over the loan tables; the counts once all input is in."""
    work = work or new_work_dir(spark, "checkouts-stream")
    query = checkout_stream.start_checkout_stream(
        spark, table_path(folder, "issues"), table_path(folder, "old_issues"), _table(spark, folder, "copies"),
        as_of, f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return checkout_stream.current_checkouts(spark, f"{work}/counts")


def lookup_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Lookups answered by a stream over the access log; all answers once the log is read."""
    work = work or new_work_dir(spark, "lookup-stream")
    query = lookup_streams.start_lookup_stream(
        spark, table_path(folder, "record_requests"), _table(spark, folder, "stored_records"),
        f"{work}/answers", f"{work}/checkpoint")
    query.awaitTermination()
    return lookup_streams.answered_lookups(spark, f"{work}/answers")


def refresh_stream(spark: SparkSession, folder: str, times=DEFAULT_CYCLES, work: str | None = None) -> DataFrame:
    """The refresh cycle run by a stream of trigger times; the snapshot after the last one."""
    work = work or new_work_dir(spark, "refresh-stream")
    store = _seeded_store(spark, folder, f"{work}/store")
    refresh_streams.write_triggers(spark, f"{work}/triggers", list(times))
    query = refresh_streams.start_refresh_stream(spark, f"{work}/triggers", folder, store, work,
                                                 f"{work}/checkpoint")
    query.awaitTermination()
    return store.records()


def publishing_stream(spark: SparkSession, folder: str, times=DEFAULT_CYCLES, send_updates: bool = True,
                      work: str | None = None, send=None) -> DataFrame:
    """The recurring service: each cycle is stored, then its messages are sent; every answered message.

    ``send`` maps a kind to a transport as in :func:`outbox_deliver`.
    """
    work = work or new_work_dir(spark, "publishing-stream")
    store = _seeded_store(spark, folder, f"{work}/store")
    send = send or publish.dry_run_send
    refresh_streams.write_triggers(spark, f"{work}/triggers", list(times))
    query = refresh_streams.start_refresh_stream(
        spark, f"{work}/triggers", folder, store, work, f"{work}/checkpoint", send_updates=send_updates,
        after_cycle=lambda: refresh.publish_pending(store, send("notify"), send("retract")))
    query.awaitTermination()
    return refresh.answered_messages(store)


def graph_import_stream(spark: SparkSession, folder: str, times=DEFAULT_CYCLES, work: str | None = None,
                        ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The service started with a graph import: imported after the first cycle, then only retracted from."""
    work = work or new_work_dir(spark, "graph-import-stream")
    store = _seeded_store(spark, folder, f"{work}/store")
    refresh_streams.write_triggers(spark, f"{work}/triggers", list(times))
    query = refresh_streams.start_refresh_stream(
        spark, f"{work}/triggers", folder, store, work, f"{work}/checkpoint", initial_import=True,
        after_cycle=lambda: graph.carry_graph(store, _graph(spark, folder), ns))
    query.awaitTermination()
    return graph.carry_graph(store, _graph(spark, folder), ns)
