"""A versioned snapshot store on plain Parquet: a base and the changes since.

Layout below the store root::

    version=<n>-<attempt>/changes/      titles that this version stored anew, changed or deleted
    version=<n>-<attempt>/records/      the whole snapshot, only in some versions (a base)
    version=<n>-<attempt>/<output>/     what the cycle produced: outbox, retractions, ...
    version=<n>-<attempt>/commit/       one row, written last
    version=<n>-<attempt>/mark-<name>/  one row, added when something was done with the version

A cycle writes only the titles it changed. The snapshot of a version is its base with the changes of all
versions up to it; when those outgrow COMPACT_SHARE of the snapshot, the version writes a new base. Bases are
sorted by title id in small row groups, so a lookup of single titles reads only the groups that can hold them.

A version becomes visible only when its ``commit`` row exists; readers take
the committed version with the highest number. The changes, the outputs and
the store time (``run_ts`` in the commit row) are therefore committed
together or not at all, and a failed attempt leaves only an invisible
folder. Versions are never overwritten, so a reader keeps reading the version
it started with. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanshelf.functions.times import local_time, utc_instant
from loanshelf.session import is_missing_path, remove_work_dir, run_concurrently

COMMIT_SCHEMA = ("version long, run_ts timestamp, run_micros long, as_of timestamp_ntz, "
                 "num_records long, path string, has_outputs boolean, imports boolean, base long, logged long")
MARK_SCHEMA = "marked long, value string"
RECORDS_SCHEMA = ("biblionumber long, items_total long, checkouts_1m long, checkouts_6m long, "
                  "branches array<string>, availability array<string>, updated timestamp")
CHANGES_SCHEMA = f"{RECORDS_SCHEMA}, change_type string"

COMPACT_SHARE = 0.5
ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Version:
    """A committed snapshot version."""

    version: int
    run_micros: int | None  # store time as epoch microseconds (zone-free)
    as_of: dt.datetime | None
    num_records: int
    path: str
    has_outputs: bool = False  # a whole cycle, with messages to publish
    imports: bool = False  # the cycle that reloads the graph
    base: int | None = None  # the version whose whole records this one starts from (its own, if none is named)
    logged: int = 0  # changed rows from there on

    @property
    def starts_from(self) -> int:
        return self.version if self.base is None else self.base


def _version(row) -> Version:
    return Version(row["version"], row["run_micros"], row["as_of"], row["num_records"], row["path"], bool(row["has_outputs"]),
                   bool(row["imports"]), row["base"], row["logged"] or 0)


class SnapshotStore:
    """Versioned snapshot of title records plus the outputs of each cycle."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[str] = set()  # version folders made by this object, the only ones it may remove

    # ------------------------------------------------------------ reading
    def commits(self) -> DataFrame:
        """All commit rows (one per committed version)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/version=*/commit")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def versions(self) -> list[Version]:
        """All committed versions, oldest first; one row per cycle."""
        return [_version(r) for r in self.commits().orderBy("version").collect()]

    def current(self) -> Version | None:
        """The newest committed version, or None for an empty store."""
        rows = self.commits().orderBy(F.col("version").desc()).limit(1).collect()
        return _version(rows[0]) if rows else None

    def records(self, version: Version | None = None) -> DataFrame:
        """The records of ``version`` (default: the current one); empty for an empty store."""
        version = version or self.current()
        if version is None:
            return self.spark.createDataFrame([], RECORDS_SCHEMA)
        chain = [version] if version.starts_from == version.version else [
            v for v in self.versions() if version.starts_from <= v.version <= version.version]
        records = self._read(f"{chain[0].path}/records", RECORDS_SCHEMA)
        if len(chain) == 1:
            return records
        log = self.history("changes", chain[1:], CHANGES_SCHEMA)
        last = log.groupBy("biblionumber").agg(F.max_by(F.struct(*RECORDS_COLUMNS[1:], "change_type"), "version").alias("last"))
        return apply_changes(records, last.select("biblionumber", "last.*"))

    def lookup(self, ids: list[int], version: Version | None = None) -> DataFrame:
        """The stored records of a few titles; the ids reach the scans, which skip all other row groups."""
        return self.records(version).where(F.col("biblionumber").isin(ids))

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if is_missing_path(error):
                raise LookupError(f"the version of {path} was removed") from error
            raise

    def history(self, name: str, versions: list[Version], schema: str | None = None) -> DataFrame:
        """Output ``name`` of several versions in one read, with the ``version`` of each row."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        number = F.regexp_extract(F.col("_metadata.file_path"), r".*/version=(\d+)-[^/]*/", 1).cast("long")
        return reader.parquet(*[f"{v.path}/{name}" for v in versions]).select("*", number.alias("version"))

    def added(self, pattern: str, schema: str) -> DataFrame:
        """What was stored with committed versions afterwards, below ``pattern`` of their folders, in one read; may be empty."""
        number = F.regexp_extract(F.col("_metadata.file_path"), r".*/version=(\d+)-[^/]*/", 1).cast("long")
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/version=*/{pattern}").select("*", number.alias("version"))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], f"{schema}, version long")

    def title_versions(self) -> DataFrame:
        """Every record that the store has held of each title, with the time at which it was replaced.

        Starts with the oldest base that is still there. ``version`` numbers a title's records from 1, also
        across a deletion; ``valid_until`` is the store time of the version that changed or deleted the title.
        """
        kept = self._kept()
        if not kept:
            return self.spark.createDataFrame([], TITLE_VERSIONS_SCHEMA)
        rows = self._read(f"{kept[0].path}/records", RECORDS_SCHEMA).select(
            "*", F.lit("new").alias("change_type"), F.lit(kept[0].version).cast("long").alias("version"))
        if kept[1:]:
            rows = rows.unionByName(self.history("changes", kept[1:], CHANGES_SCHEMA))
        times = self.commits().select("version", F.col("run_ts").alias("stored_at"))
        title = Window.partitionBy("biblionumber").orderBy("version")
        stored = F.count_if(F.col("change_type") != "deleted").over(title.rowsBetween(Window.unboundedPreceding, 0))
        dated = rows.join(times, "version").select(*RECORDS_COLUMNS, "change_type", F.lead("stored_at").over(title).alias("valid_until"),
                                                   stored.cast("int").alias("version"))
        return dated.where("change_type <> 'deleted'").select("biblionumber", "version", *RECORDS_COLUMNS[1:], "valid_until")

    def _kept(self) -> list[Version]:
        """Committed versions from the oldest readable base on."""
        removed = self.marks("removed")
        kept = [v for v in self.versions() if v.version not in removed]
        first = next((i for i, v in enumerate(kept) if v.starts_from == v.version), len(kept))
        return kept[first:]

    def output(self, name: str, version: Version | None = None) -> DataFrame:
        version = version or self.current()
        if version is None:
            raise LookupError("the store has no committed version")
        return self.spark.read.parquet(f"{version.path}/{name}")

    def marks(self, name: str) -> dict[int, str]:
        """Version number to value, for the committed versions that carry the mark ``name``; one row per cycle."""
        try:
            rows = self.spark.read.schema(MARK_SCHEMA).parquet(f"{self.root}/version=*/mark-{name}").collect()
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return {}
        return {r["marked"]: r["value"] for r in rows}

    def mark(self, version: Version, name: str, value: str = "") -> None:
        """Note once that something was done with a version, with a short text about it."""
        row = self.spark.range(1).select(F.lit(version.version).cast("long").alias("marked"), F.lit(value).alias("value"))
        row.coalesce(1).write.mode("errorifexists").parquet(f"{version.path}/mark-{name}")

    def stats(self) -> DataFrame:
        """One row: ``last_updated`` (store time in whole seconds) and ``num_records``.

        Before the first cycle the time is null and there are no records.
        """
        version = self.current()
        if version is None:
            return self.spark.createDataFrame([(None, 0)], "last_updated timestamp, num_records long")
        return (self.commits().where(F.col("version") == version.version)
                .select(F.date_trunc("second", "run_ts").alias("last_updated"), "num_records"))

    def remove_superseded(self) -> list[int]:
        """Remove the tables of old versions that this object wrote; returns their numbers.

        The last two bases and all versions since stay, so a reader that began before the newest base can
        finish. A version with messages still to send stays too, with all later ones. Commit rows, marks and
        delivery results are kept for good. A graph that follows the store must be carried first.
        """
        kept, settled = self._kept(), self.marks("settled")
        bases = [v.version for v in kept if v.starts_from == v.version]
        removed = []
        for version in kept:
            waiting = version.has_outputs and version.version not in settled
            if len(bases) < 3 or version.version >= bases[-2] or waiting or version.path not in self.written:
                break
            self.mark(version, "removed")
            for name in ("changes", "records", "notification_outbox", "retractions", "routing"):
                remove_work_dir(self.spark, f"{version.path}/{name}")
            removed.append(version.version)
        return removed

    # ------------------------------------------------------------ writing
    def begin(self, current: Version | None = None) -> "PendingVersion":
        """Start the version after ``current`` (default: the newest committed one)."""
        current = current or self.current()
        number = 1 if current is None else current.version + 1
        path = f"{self.root}/version={number:010d}-{uuid.uuid4().hex[:8]}"
        return PendingVersion(self, number, path, current)


class PendingVersion:
    """A version being written; invisible to readers until :meth:`commit`."""

    def __init__(self, store: SnapshotStore, number: int, path: str, previous: Version | None):
        self.store, self.number, self.path, self.previous = store, number, path, previous
        store.written.add(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output of this version once and return a read of it."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return self.store.spark.read.parquet(f"{self.path}/{name}")

    def write_all(self, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent outputs as concurrent jobs; returns reads of them."""
        run_concurrently([(lambda n=n, df=df: df.write.mode("errorifexists").parquet(f"{self.path}/{n}"))
                          for n, df in outputs.items()])
        return {n: self.store.spark.read.parquet(f"{self.path}/{n}") for n in outputs}

    def write_changes(self, changes: DataFrame) -> DataFrame:
        """Write the titles that this version stores anew, changes or deletes, and return a read of them."""
        changed = changes.where("change_type <> 'unchanged'").select(*RECORDS_COLUMNS, "change_type")
        return self.write("changes", changed.sortWithinPartitions("biblionumber"))

    def commit_changes(self, changes: DataFrame, run_ts: Column | dt.datetime, as_of: dt.datetime | None, counts: dict | None = None,
                       has_outputs: bool = False, imports: bool = False) -> Version:
        """Commit the written ``changes`` to the previous version, as a new base if there are many since the last.

        ``counts`` are those of :func:`change_counts`, if the caller has them.
        """
        counts = counts or change_counts(changes, self.previous).first().asDict()
        logged = counts["n_new"] + counts["n_updated"] + counts["n_deleted"] + (self.previous.logged if self.previous else 0)
        if self.previous is None or logged > COMPACT_SHARE * counts["n_current"]:
            return self.commit(apply_changes(self.store.records(self.previous), changes), run_ts, as_of, counts["n_current"], has_outputs, imports)
        return self._commit_row(run_ts, as_of, counts["n_current"], has_outputs, imports, self.previous.starts_from, logged)

    def commit(self, records: DataFrame, run_ts: Column | dt.datetime, as_of: dt.datetime | None,
               num_records: int | None = None, has_outputs: bool = False, imports: bool = False) -> Version:
        """Write whole records as a new base, then the commit row; returns the committed version.

        ``num_records`` may be given when the caller already knows it; otherwise the written records are counted.
        """
        clustered = records.select(RECORDS_COLUMNS).repartitionByRange("biblionumber").sortWithinPartitions("biblionumber")
        clustered.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{self.path}/records")
        if num_records is None:
            num_records = self.store.spark.read.parquet(f"{self.path}/records").count()
        return self._commit_row(run_ts, as_of, num_records, has_outputs, imports, self.number, 0)

    def _commit_row(self, run_ts: Column | dt.datetime, as_of: dt.datetime | None, num_records: int, has_outputs: bool,
                    imports: bool, base: int, logged: int) -> Version:
        spark = self.store.spark
        ts = utc_instant(run_ts) if isinstance(run_ts, dt.datetime) else run_ts
        as_of_col = local_time(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
        commit = spark.range(1).select(
            F.lit(self.number).cast("long").alias("version"), ts.alias("run_ts"),
            F.unix_micros(ts).alias("run_micros"), as_of_col.alias("as_of"), F.lit(num_records).cast("long").alias("num_records"),
            F.lit(self.path).alias("path"), F.lit(has_outputs).alias("has_outputs"), F.lit(imports).alias("imports"),
            F.lit(base).cast("long").alias("base"), F.lit(logged).cast("long").alias("logged"))
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/commit")
        version = self.store.current()
        if version is None or version.version != self.number:
            raise RuntimeError(f"commit of version {self.number} is not visible")
        return version


RECORDS_COLUMNS = ["biblionumber", "items_total", "checkouts_1m", "checkouts_6m",
                   "branches", "availability", "updated"]
TITLE_VERSIONS_SCHEMA = RECORDS_SCHEMA.replace("biblionumber long,", "biblionumber long, version int,") + ", valid_until timestamp"


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """``records`` after ``changes``, which has one row for each title that is new, updated or deleted."""
    kept = records.join(changes.select("biblionumber"), "biblionumber", "left_anti")
    return kept.select(RECORDS_COLUMNS).unionByName(changes.where("change_type <> 'deleted'").select(RECORDS_COLUMNS))


def change_counts(changes: DataFrame, previous: Version | None) -> DataFrame:
    """One row: titles per change type and current titles, from the changed titles and the size of the snapshot before."""
    before, kind = F.lit(previous.num_records if previous else 0).cast("long"), F.col("change_type")
    counted = changes.agg(*[F.count_if(kind == x).alias(f"n_{x}") for x in ("new", "updated", "deleted")])
    return counted.select("n_new", "n_updated", (before - F.col("n_updated") - F.col("n_deleted")).alias("n_unchanged"), "n_deleted",
                          (before + F.col("n_new") - F.col("n_deleted")).alias("n_current"))


def seed_store(store: SnapshotStore, records: DataFrame, store_meta: DataFrame) -> Version:
    """Start a store from an existing snapshot and its store time.

    ``store_meta`` holds ``(meta_key, unix_seconds)``; the row keyed
    ``updated`` is the time of the last stored cycle.
    """
    seconds = (store_meta.where(F.col("meta_key") == "updated")
               .agg(F.max("unix_seconds").alias("s")).collect()[0]["s"])
    run_ts = F.timestamp_seconds(F.lit(seconds)) if seconds is not None else F.lit(None).cast("timestamp")
    return store.begin().commit(records, run_ts, None)
