"""The publication graph carried from cycle to cycle, next to the snapshots it follows.

The graph is stored in buckets by subject. All facts of a subject lie in one bucket and the graph rules look at
one subject at a time, so a cycle reads and rewrites only the buckets that hold publications of its deleted
titles. A cycle's mark names the folder of every bucket; folders are never overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanshelf import DEFAULT_NAMESPACE
from loanshelf.operators import triples
from loanshelf.operators.changes import deleted_titles
from loanshelf.sources.store import SnapshotStore

GRAPH_SCHEMA = "subject string, predicate string, object string, datatype string, lang string"
BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("subject"), F.lit(buckets)).cast("int")


def write_buckets(graph: DataFrame, path: str, buckets: int = BUCKETS) -> dict[str, str]:
    """Write triples by bucket of their subject; returns the folder of each bucket that has any.

    Rebalancing splits a large bucket over several files and tasks.
    """
    placed = graph.select(triples.TRIPLE_COLUMNS).withColumn("bucket", _bucket(buckets)).hint("rebalance", F.col("bucket"))
    placed.write.partitionBy("bucket").parquet(path)
    written = graph.sparkSession.read.schema(f"{GRAPH_SCHEMA}, bucket int").parquet(path)
    return {str(r["bucket"]): f"{path}/bucket={r['bucket']}" for r in written.select("bucket").distinct().collect()}


def read_buckets(store: SnapshotStore, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return store.spark.createDataFrame([], GRAPH_SCHEMA)
    return store.spark.read.schema(GRAPH_SCHEMA).parquet(*folders.values())


def carry_graph(store: SnapshotStore, graph: DataFrame, ns: str = DEFAULT_NAMESPACE, buckets: int = BUCKETS) -> DataFrame:
    """Apply every committed cycle that the stored graph lacks, oldest first, and return the graph after the last.

    ``graph`` is the state before the first cycle. A cycle removes the managed
    facts of its deleted titles; the importing one then writes those of every
    record. That an import starts is noted before it runs, so one that fails is
    not tried again. A store keeps the number of ``buckets`` it began with.
    """
    carried, imports, folders = store.marks("graph"), store.marks("graph-import"), None
    for version in store.versions():
        if not version.has_outputs:
            continue
        if version.version in carried:
            folders, buckets = json.loads(carried[version.version])
            continue
        path = f"{version.path}/graph-{uuid.uuid4().hex[:8]}"
        deleted = deleted_titles(store.output("changes", version))
        importing = version.imports and version.version not in imports
        if importing or folders is None:
            after = triples.triples_retract(graph if folders is None else read_buckets(store, folders), deleted, ns)
            if importing:
                store.mark(version, "graph-import", str(version.as_of))
                after = triples.triples_reload(after, store.records(version), ns)
            folders = write_buckets(after, path, buckets)
        else:
            matches = triples.subject_matches(read_buckets(store, folders), deleted, ns)
            touched = {str(r[0]) for r in matches.select(_bucket(buckets)).distinct().collect()}
            if touched:
                part = read_buckets(store, {b: f for b, f in folders.items() if b in touched})
                kept = {b: f for b, f in folders.items() if b not in touched}
                folders = kept | write_buckets(triples.triples_retract(part, deleted, ns), path, buckets)
        store.mark(version, "graph", json.dumps([folders, buckets]))
    return graph if folders is None else read_buckets(store, folders)
