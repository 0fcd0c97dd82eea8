"""What a cycle publishes: change notifications, graph statements and their delivery.

* Notifications: one form-encoded message per new or updated title with its
  id, home branches, available branches and number of copies.
* Graph statements: a SPARQL update per record that replaces the managed
  facts of its publications, a delete per deleted title, and the full
  import (clear everything, then all updates in numbered batches).
* Delivery: rows are sent partition by partition through a caller-supplied
  ``send`` under the failure policy of their kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanshelf import DEFAULT_NAMESPACE
from loanshelf.functions.encoding import form_value, sparql_quote
from loanshelf.operators.changes import changed_records, deleted_titles
from loanshelf.session import default_parallelism, written

# ------------------------------------------------------------ notifications

# Form fields of a notification, in the (sorted) order they are encoded.
NOTIFICATION_FIELDS = ("availableBranches", "homeBranches", "numItems", "recordId")


def notification_fields() -> list[Column]:
    """The fields of a notification, from the columns of a title record."""
    return [F.col("biblionumber").cast("string").alias("recordId"),
            F.concat_ws(",", F.col("branches")).alias("homeBranches"),
            F.concat_ws(",", F.col("availability")).alias("availableBranches"),
            F.col("items_total").cast("string").alias("numItems")]


def change_notifications(changes: DataFrame) -> DataFrame:
    """(recordId, homeBranches, availableBranches, numItems) per new or updated title."""
    return changed_records(changes).select(notification_fields())


def form_body(fields: dict[str, Column]) -> Column:
    """key=value pairs, keys sorted, values form-encoded, joined by '&'."""
    return F.concat_ws("&", *[F.concat(F.lit(k + "="), form_value(fields[k])) for k in sorted(fields)])


def notification_outbox(notifications: DataFrame) -> DataFrame:
    """(recordId, body): each notification as a form-encoded request body."""
    return notifications.select("recordId", form_body({k: F.col(k) for k in NOTIFICATION_FIELDS}).alias("body"))


# --------------------------------------------------------- graph statements

def _prefix(ns: str) -> str:
    return f"PREFIX : <{ns}>\n"


# Shape of the graph statements: delete the three managed facts of every
# publication whose recordId is the title id, optionally inserting new ones.
_DELETE_CLAUSE = "DELETE { ?pub :hasHomeBranch ?homeBranch ; :hasAvailableBranch ?availBranch ; :hasNumItems ?numItems }\n"
_WHERE_OPEN = 'WHERE { ?pub :recordId "'
_WHERE_CLOSE = ('" .\n'
                "  OPTIONAL { ?pub :hasNumItems ?numItems }\n"
                "  OPTIONAL { ?pub :hasHomeBranch ?homeBranch }\n"
                "  OPTIONAL { ?pub :hasAvailableBranch ?availBranch }\n"
                "};\n")


def _branch_clause(predicate: str, values: Column) -> Column:
    quoted = F.array_join(F.transform(values, sparql_quote), ",")
    return F.when(F.size(values) > 0, F.concat(F.lit(f"?pub :{predicate} "), quoted))


def update_statement(ns: str = DEFAULT_NAMESPACE) -> Column:
    """The SPARQL update that replaces the managed facts of a record's publications."""
    inserts = F.concat_ws(" .\n  ",
                          F.concat(F.lit("?pub :hasNumItems "), F.col("items_total").cast("string")),
                          _branch_clause("hasHomeBranch", F.col("branches")),
                          _branch_clause("hasAvailableBranch", F.col("availability")))
    return F.concat(F.lit(_prefix(ns) + _DELETE_CLAUSE + "INSERT { "), inserts, F.lit(" }\n"),
                    F.lit(_WHERE_OPEN), F.col("biblionumber").cast("string"), F.lit(_WHERE_CLOSE))


def delete_statement(ns: str = DEFAULT_NAMESPACE) -> Column:
    """The SPARQL update that removes the managed facts of a title's publications."""
    return F.concat(F.lit(_prefix(ns) + _DELETE_CLAUSE), F.lit(_WHERE_OPEN),
                    F.col("biblionumber").cast("string"), F.lit(_WHERE_CLOSE))


def clear_statement(ns: str = DEFAULT_NAMESPACE) -> str:
    """Three DELETE WHERE statements removing every managed fact."""
    return "".join(f"DELETE WHERE {{ ?p <{ns}{p}> ?{v} }};\n"
                   for p, v in (("hasNumItems", "n"), ("hasHomeBranch", "b"), ("hasAvailableBranch", "b")))


def sparql_update_export(records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    return records.select("biblionumber", update_statement(ns).alias("statement"))


def sparql_delete_export(changes: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    return deleted_titles(changes).select("biblionumber", delete_statement(ns).alias("statement"))


def retraction_outbox(deletes: DataFrame) -> DataFrame:
    """(biblionumber, body): each delete statement as the form body ``update=...``."""
    return deletes.select("biblionumber", form_body({"update": F.col("statement")}).alias("body"))


# ------------------------------------------------------------- full import

# Width of the id ranges used to number statements; a range holds at most
# this many statements because ids are unique.
RANK_BUCKET_WIDTH = 1 << 16


def ranked(df: DataFrame, key: str, width: int = RANK_BUCKET_WIDTH) -> DataFrame:
    """Adds ``rank``, the 1-based position of each row in ascending ``key`` order.

    ``key`` must be unique and non-negative. The input is computed once: rows
    are numbered within id ranges of ``width`` and written. The sizes of the
    ranges (at most 2^32 / width of them) then give each range its offset.
    No step holds more than ``width`` rows or one partition of the data.
    """
    bucket = F.floor(F.col(key) / F.lit(width)).cast("long")
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    numbered = written(df.withColumn("_bucket", bucket).withColumn("_within", within), "ranked")
    sizes = numbered.groupBy("_bucket").agg(F.max("_within").alias("_size"))
    offsets = sizes.select("_bucket", F.coalesce(
        F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn("rank", F.col("_offset") + F.col("_within")).drop("_bucket", "_offset", "_within"))


def import_batches(statements: DataFrame, size: int = 1000) -> DataFrame:
    """Statements in ascending title order, concatenated into numbered request bodies.

    The statement of rank r goes to batch ``r div size + 1``: the first batch
    holds ``size - 1`` statements, later ones ``size``. Each batch collects
    at most ``size`` statements.
    """
    numbered = ranked(statements, "biblionumber").withColumn(
        "batch", (F.floor(F.col("rank") / F.lit(size)) + 1).cast("int"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "statement"))),
                                    lambda x: x["statement"]), "")
    return (numbered.groupBy("batch")
            .agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("biblionumber").alias("first_id"),
                 F.max("biblionumber").alias("last_id"), body.alias("body"))
            .select("batch", "n", "first_id", "last_id", "body"))


def initial_import_requests(batches: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The requests of the full import in sending order: the clear, then every batch."""
    clear = batches.sparkSession.range(1).select(
        F.lit(0).alias("seq"), F.lit("clear").alias("kind"), F.lit(clear_statement(ns)).alias("body"))
    return clear.unionByName(batches.select(F.col("batch").alias("seq"), F.lit("batch").alias("kind"), "body"))


# ----------------------------------------------------------------- routing

def publish_routing(changes: DataFrame, send_updates: bool = False, initial_import: bool = False) -> DataFrame:
    """(biblionumber, action) for the outputs of a cycle.

    ``retract`` for every deleted title, always; ``notify`` for new and
    updated titles when updates are sent and no import is pending; ``reload``
    for every current title when the full import runs (and then no notify).
    """
    kind = F.col("change_type")
    out = changes.where(kind == "deleted").select("biblionumber", F.lit("retract").alias("action"))
    if send_updates and not initial_import:
        out = out.unionByName(changes.where(kind.isin("new", "updated"))
                              .select("biblionumber", F.lit("notify").alias("action")))
    if initial_import:
        out = out.unionByName(changes.where(kind != "deleted")
                              .select("biblionumber", F.lit("reload").alias("action")))
    return out


# ---------------------------------------------------------------- delivery

@dataclass(frozen=True)
class Policy:
    """How a kind of request is sent: which status is success and what a failure stops."""

    success: int
    on_status: str  # 'continue' or 'abort' after an unexpected status
    on_error: str   # 'continue' or 'abort' after a transport error


POLICIES = {
    "notify": Policy(success=202, on_status="continue", on_error="abort"),
    "retract": Policy(success=200, on_status="continue", on_error="continue"),
    "reload": Policy(success=200, on_status="abort", on_error="abort"),
}

# Requests of a graph import that one partition sends before the others are asked how theirs went.
WAVE_REQUESTS = 4

DELIVERY_SCHEMA = "key string, status int, outcome string, error string"


def deliver(outbox: DataFrame, send: Callable[[str], int], kind: str,
            key_column: str, body_column: str = "body") -> DataFrame:
    """Send each outbox row with ``send(body) -> status``; returns (key, status, outcome, error).

    Runs on the executors, one partition at a time; ``outcome`` is ``sent``,
    ``failed`` (unexpected status), ``error`` (``send`` raised) or
    ``skipped`` (an earlier failure in the same partition stopped it). A
    retried task sends its rows again, so delivery is at least once; the
    messages carry whole values, so a repeat is harmless.
    """
    # Plain values only: the function below runs on the executors, which need
    # nothing from this package to unpickle it.
    policy = POLICIES[kind]
    success, abort_on_status, abort_on_error = policy.success, policy.on_status == "abort", policy.on_error == "abort"
    frame_class, int_array = pd.DataFrame, pd.array

    def send_one(body: str) -> tuple[int | None, str, str | None]:
        try:
            status = int(send(body))
        except Exception as exc:
            return None, "error", repr(exc)
        return status, ("sent" if status == success else "failed"), None

    def stops(outcome: str) -> bool:
        return (outcome == "error" and abort_on_error) or (outcome == "failed" and abort_on_status)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stopped = False
        for frame in frames:
            results = []
            for body in frame["body"]:
                if stopped:
                    results.append((None, "skipped", None))
                    continue
                result = send_one(body)
                results.append(result)
                stopped = stops(result[1])
            statuses, outcomes, errors = zip(*results) if results else ((), (), ())
            yield frame_class({"key": frame["key"], "status": int_array(list(statuses), dtype="Int32"),
                               "outcome": list(outcomes), "error": list(errors)})

    rows = outbox.select(F.col(key_column).cast("string").alias("key"), F.col(body_column).alias("body"))
    return rows.mapInPandas(run, DELIVERY_SCHEMA)


OUTCOMES = ("sent", "failed", "error", "skipped")


def attempt_outcome() -> Column:
    """What became of a row of stored delivery results; success depends on the kind of message."""
    success = F.when(F.col("kind") == "notify", POLICIES["notify"].success).otherwise(POLICIES["retract"].success)
    status = F.col("http_status")
    return (F.when(status == success, "sent").when(status.isNotNull(), "failed")
            .when(F.col("sent_at").isNotNull(), "error").otherwise("skipped"))


def delivery_summary(results: DataFrame) -> DataFrame:
    """Per cycle and kind: delivery attempts by outcome, messages, and messages that never arrived.

    ``results`` has one row per attempt. Attempts are first combined per
    message, which spreads a large cycle over all tasks.
    """
    messages = results.groupBy("cycle", "kind", "biblionumber").agg(*[F.count_if(attempt_outcome() == o).alias(o) for o in OUTCOMES])
    return messages.groupBy("cycle", "kind").agg(
        *[F.sum(o).alias(o) for o in OUTCOMES], F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("sent") == 0).alias("undelivered"))


def delivery_backlog(results: DataFrame) -> DataFrame:
    """Messages still to be delivered: the latest of each kind and title, unless it was ever sent.

    Messages carry whole values, so a later cycle's message replaces all
    earlier ones. ``attempts`` leaves out skipped rows; ``last_outcome`` and
    ``last_status`` are those of the last row. Both steps combine map-side.
    """
    outcome = attempt_outcome()
    messages = results.groupBy("kind", "biblionumber", "cycle").agg(
        F.count_if(outcome != "skipped").alias("attempts"), F.count_if(outcome == "sent").alias("arrived"),
        F.max_by(F.struct(outcome.alias("last_outcome"), F.col("http_status").alias("last_status")), "delivery_id").alias("last"))
    latest = messages.groupBy("kind", "biblionumber").agg(F.max_by(F.struct("cycle", "attempts", "arrived", "last.*"), "cycle").alias("message"))
    return latest.select("kind", "biblionumber", "message.*").where("arrived = 0").drop("arrived")


def dry_run_send(kind: str) -> Callable[[str], int]:
    """A transport that sends nothing and answers with the success status of ``kind``."""
    status = POLICIES[kind].success
    return lambda body: status


def deliver_initial_import(records: DataFrame, send: Callable[[str], int], outcomes: str, ns: str = DEFAULT_NAMESPACE,
                           size: int = 1000, partitions: int | None = None) -> DataFrame:
    """Run the full graph import now: the clear, then every batch; one stored outcome per request.

    Each request body is the form ``update=<statements>``. The clear goes
    first and alone. Batches follow in waves of a few per partition, in
    order; a wave starts only if everything before it succeeded, and the rest
    is stored as skipped. Requests are written once before the first is sent;
    outcomes go to ``<outcomes>-<wave>``.
    """
    spark = records.sparkSession
    clear = spark.range(1).select(F.lit(0).alias("seq"), form_body({"update": F.lit(clear_statement(ns))}).alias("body"))
    batches = (import_batches(sparql_update_export(records, ns), size)
               .select(F.col("batch").alias("seq"), form_body({"update": F.col("body")}).alias("body")))
    requests = written(clear.unionByName(batches), "graph-import")
    parts = partitions or default_parallelism(spark)
    last, first, wave = requests.agg(F.max("seq")).first()[0], 0, 0
    while first <= last:
        stop = 1 if first == 0 else first + WAVE_REQUESTS * parts
        now = requests.where((F.col("seq") >= first) & (F.col("seq") < stop))
        ordered = now.repartitionByRange(parts, "seq").sortWithinPartitions("seq")
        path = f"{outcomes}-{wave:06d}"
        deliver(ordered, send, "reload", "seq").write.mode("errorifexists").parquet(path)
        first, wave = stop, wave + 1
        if not spark.read.schema(DELIVERY_SCHEMA).parquet(path).where("outcome <> 'sent'").isEmpty():
            break
    skipped = requests.where(F.col("seq") >= first).select(
        F.col("seq").cast("string").alias("key"), F.lit(None).cast("int").alias("status"),
        F.lit("skipped").alias("outcome"), F.lit(None).cast("string").alias("error"))
    skipped.write.mode("errorifexists").parquet(f"{outcomes}-{wave:06d}")
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{outcomes}-*")
