"""The refresh cycle: current records, diff, new snapshot and outputs, committed together.

A cycle reads a landed, consistent set of source tables and the current
snapshot version, computes the title records at ``as_of``, and writes into a
new store version: the changes (once; every other output reads them back),
the notification outbox, the retraction statements and their form bodies,
the routing of the cycle, the change counts, and finally the new snapshot and
its commit row. Nothing is visible, and nothing may be published, before the
commit; when any step fails the previous version stays current.

After the commit, ``publish_version`` (one version) or ``publish_pending``
(every committed version not yet delivered, oldest first) sends the outputs
through the caller's transports and stores the outcomes with the version.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanshelf import DEFAULT_NAMESPACE
from loanshelf.functions.times import local_time, utc_instant, utc_micros
from loanshelf.operators import changes as ch
from loanshelf.operators import publish
from loanshelf.operators.records import title_records
from loanshelf.sources.store import CHANGES_SCHEMA, SnapshotStore, Version, change_counts
from loanshelf.sources.tables import Circulation

log = logging.getLogger("loanshelf.refresh")

@dataclass
class CycleResult:
    """What one cycle did: the version it committed and the change counts."""

    version: Version
    counts: dict = field(default_factory=dict)


def _not_newer(previous: Version | None, as_of: dt.datetime | None, run_ts: dt.datetime) -> bool:
    """True when a cycle at (as_of, run_ts) is not later than the committed ``previous``."""
    if previous is None:
        return False
    if as_of is not None and previous.as_of is not None and as_of <= previous.as_of:
        return True
    return previous.run_micros is not None and utc_micros(run_ts) <= previous.run_micros


def is_due(store: SnapshotStore, as_of: dt.datetime, run_ts: dt.datetime | None = None) -> bool:
    """Whether a cycle at ``as_of`` is newer than the store's last commit."""
    return not _not_newer(store.current(), as_of, run_ts or as_of)


def refresh_cycle(store: SnapshotStore, sources: Circulation, as_of: dt.datetime,
                  run_ts: dt.datetime | None = None, send_updates: bool = False,
                  initial_import: bool = False, ns: str = DEFAULT_NAMESPACE) -> CycleResult:
    """Run one cycle at any time, earlier than the last commit or later, and commit its snapshot.

    A recurring service asks :func:`is_due` first. ``run_ts`` defaults to
    ``as_of`` read as UTC. ``initial_import`` reloads the whole graph after
    this cycle, unless an earlier cycle of the store did.
    """
    run_ts = run_ts or as_of
    previous = store.current()
    initial_import = initial_import and not any(v.imports for v in store.versions())
    pending = store.begin(previous)
    stored = store.records(previous)
    changes = pending.write_changes(ch.snapshot_diff(stored, title_records(sources, as_of), utc_instant(run_ts)))
    deletes = publish.sparql_delete_export(changes, ns)
    routed = with_unchanged(changes, stored) if initial_import else changes
    outputs = pending.write_all({
        "notification_outbox": publish.notification_outbox(publish.change_notifications(changes)),
        "retractions": publish.retraction_outbox(deletes),
        "routing": publish.publish_routing(routed, send_updates, initial_import),
        "change_stats": change_counts(changes, previous),
    })
    counts = outputs["change_stats"].first().asDict()
    version = pending.commit_changes(changes, run_ts, as_of, counts, has_outputs=True, imports=initial_import)
    log.info("cycle %s committed version %d: updated=%d new=%d deleted=%d unchanged=%d",
             as_of, version.version, counts["n_updated"], counts["n_new"], counts["n_deleted"],
             counts["n_unchanged"])
    return CycleResult(version, counts)


def with_unchanged(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """The whole diff: the changed titles, and those of the snapshot before that stayed the same."""
    same = stored.join(changes.select("biblionumber"), "biblionumber", "left_anti").withColumn("change_type", F.lit("unchanged"))
    return changes.unionByName(same)


def write_snapshot(store: SnapshotStore, records: DataFrame, run_ts: dt.datetime,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Commit ``records`` as a new version with store time ``run_ts``; only titles that differ are written.

    Returns one row (run_ts, num_records) of the version that is current
    afterwards; a ``run_ts`` not later than the last commit writes nothing.
    """
    previous = store.current()
    if not _not_newer(previous, as_of, run_ts):
        pending = store.begin(previous)
        pending.commit_changes(pending.write_changes(ch.stored_changes(store.records(previous), records)), run_ts, as_of)
    current = store.current()
    return (store.commits().where(F.col("version") == current.version)
            .select("run_ts", "num_records"))


def cycle_replay(store: SnapshotStore, sources: Circulation, times: list[dt.datetime],
                 ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Run one cycle per time, in order, and return every cycle's changes with its ``cycle``.

    Each cycle reads the snapshot the previous one committed, so lineage is
    cut at every version.
    """
    out = store.spark.createDataFrame([], REPLAY_SCHEMA)
    for as_of in sorted(times):
        stored = store.records()
        version = refresh_cycle(store, sources, as_of, ns=ns).version
        out = out.unionByName(with_unchanged(store.output("changes", version), stored).select(local_time(as_of).alias("cycle"), *REPLAY_COLUMNS))
    return out


REPLAY_COLUMNS = ["change_type", "biblionumber", "items_total", "checkouts_1m", "checkouts_6m",
                  "branches", "availability", "updated"]
REPLAY_SCHEMA = ("cycle timestamp_ntz, change_type string, biblionumber long, items_total long, "
                 "checkouts_1m long, checkouts_6m long, branches array<string>, "
                 "availability array<string>, updated timestamp")


# Times a message is tried before it is given up; one that never gets an answer can't hold up the others for good.
MAX_ATTEMPTS = 5


def _deliveries(store: SnapshotStore, version: Version, kind: str) -> DataFrame:
    """Stored outcomes of one kind of message of a version, from all attempts."""
    return store.added(f"deliveries/{kind}-*", publish.DELIVERY_SCHEMA).where(F.col("version") == version.version).drop("version")


def undelivered(store: SnapshotStore, version: Version, kind: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """(key, body, attempts) of the messages that no endpoint has answered yet, those tried least first.

    They were never tried, skipped, or ended by a transport error, the latter
    fewer than ``max_attempts`` times.
    """
    name, key = {"notify": ("notification_outbox", "recordId"), "retract": ("retractions", "biblionumber")}[kind]
    outbox = store.output(name, version).select(F.col(key).cast("string").alias("key"), "body")
    tried = _deliveries(store, version, kind).groupBy("key").agg(
        F.count_if(F.col("outcome") != "skipped").alias("attempts"), F.count("status").alias("answers"))
    attempts = F.coalesce("attempts", F.lit(0))
    waiting = outbox.join(tried, "key", "left").where((F.coalesce("answers", F.lit(0)) == 0) & (attempts < max_attempts))
    return waiting.select("key", "body", attempts.alias("attempts")).sortWithinPartitions("attempts")


def publish_version(store: SnapshotStore, version: Version, send_notify=None, send_graph=None,
                    ns: str = DEFAULT_NAMESPACE, import_size: int = 1000) -> dict[str, DataFrame]:
    """Deliver what a committed version still has to send, as its routing says; outcomes are stored.

    Runs only after the commit, so nothing is published for a failed cycle.
    Notifications go to ``send_notify`` (202 is success, a transport error
    abandons the rest); retractions and the full import go to ``send_graph``
    (200 is success; a failed retraction moves on, a failed import request
    aborts the rest, and the import is not repeated). Each kind is tracked by
    message in ``deliveries`` of the version folder, so a later call sends
    only what got no answer. A crash before the outcomes are stored sends
    those whole-value messages again. Returns all stored outcomes by kind.
    """
    actions = {r["action"] for r in store.output("routing", version).select("action").distinct().collect()}
    transports = {"notify": send_notify if "notify" in actions else None, "retract": send_graph}
    results = {}
    for kind, send in transports.items():
        if send is None:
            continue
        waiting = undelivered(store, version, kind)
        if not waiting.isEmpty():
            outcomes = publish.deliver(waiting, send, kind, "key").withColumn("kind", F.lit(kind))
            outcomes.write.mode("errorifexists").parquet(f"{version.path}/deliveries/{kind}-{uuid.uuid4().hex[:8]}")
        results[kind] = _deliveries(store, version, kind)
    if "reload" in actions and send_graph is not None:
        if _deliveries(store, version, "reload").isEmpty():
            publish.deliver_initial_import(store.records(version), send_graph, f"{version.path}/deliveries/reload", ns, import_size)
        results["reload"] = _deliveries(store, version, "reload")
    return results


def publish_pending(store: SnapshotStore, send_notify=None, send_graph=None, ns: str = DEFAULT_NAMESPACE,
                    import_size: int = 1000) -> list[int]:
    """Deliver what committed versions still have to send, oldest first.

    Run after each cycle (or after a restart). Notifications without an
    answer hold back all newer ones until the next call, so cycles stay in
    order; a retraction without one is tried again then, while newer ones
    move on. A version with nothing left to send is marked and not looked at
    again. Returns the version numbers for which something was sent.
    """
    senders = {"notify": send_notify, "retract": send_graph}
    done, settled = [], store.marks("settled")
    for version in store.versions():
        if not version.has_outputs or version.version in settled:
            continue  # a snapshot written on its own has no messages
        kinds = {r["action"] for r in store.output("routing", version).select("action").distinct().collect()}
        waiting = {k for k in senders if k in kinds and not undelivered(store, version, k).isEmpty()}
        reload = "reload" in kinds and _deliveries(store, version, "reload").isEmpty()
        due = {k for k in waiting if senders[k]}
        if due or reload and senders["retract"]:
            publish_version(store, version, senders["notify"], senders["retract"], ns, import_size)
            done.append(version.version)
            reload = reload and not senders["retract"]
            waiting = {k for k in waiting if not undelivered(store, version, k).isEmpty()}
            senders.update({k: None for k in due & waiting if publish.POLICIES[k].on_error == "abort"})
        if not waiting and not reload:
            store.mark(version, "settled")
    return done


def answered_messages(store: SnapshotStore) -> DataFrame:
    """Every message of every cycle that an endpoint has answered, once, with the fields it carried.

    Retractions carry only the record id. Changes and results are read once
    over all versions, so the plan is the same for any number of cycles.
    """
    removed = store.marks("removed")
    versions = [v for v in store.versions() if v.has_outputs and v.version not in removed]
    if not versions:
        return store.spark.createDataFrame([], MESSAGE_SCHEMA)
    deleted = F.col("change_type") == "deleted"
    record_id, *fields = publish.notification_fields()
    names = ("homeBranches", "availableBranches", "numItems")
    messages = store.history("changes", versions, CHANGES_SCHEMA).select(
        "version", F.when(deleted, "retract").otherwise("notify").alias("kind"), record_id,
        *[F.when(~deleted, field).alias(name) for name, field in zip(names, fields)])
    answered = store.added("deliveries/*", publish.DELIVERY_SCHEMA + ", kind string").where("status is not null")
    answered = answered.select("version", F.col("kind"), F.col("key").alias("recordId"))
    cycles = store.commits().select("version", F.col("as_of").alias("cycle"))
    return messages.join(answered, ["version", "kind", "recordId"], "left_semi").join(cycles, "version").select("cycle", "kind", "recordId", *names)


MESSAGE_SCHEMA = ("cycle timestamp_ntz, kind string, recordId string, homeBranches string, "
                  "availableBranches string, numItems string")
