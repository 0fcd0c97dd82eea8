"""Checkout counts kept up to date while loan rows arrive as streams.

Two streams follow each other. The first is stateless: it reads current and
returned loans as appended files, joins each micro-batch to the copy table as
an ordinary batch job, where adaptive execution splits the copy that holds a
large share of all loans, and appends one key per loan and window it falls
in, (issue_id, biblionumber, 1) and/or (issue_id, biblionumber, 6). The second
reads those keys: streaming deduplication keeps each once, across both loan
tables and late or repeated rows, and a streaming aggregation counts keys per
(title, window). Both live in the checkpointed state store.

Every micro-batch appends the counts it changed to an output table. Counts
only grow, so the current count of a (title, window) is the largest one
written; a micro-batch replayed after a failure writes the same keys or counts
again, which changes nothing. Every COMPACT_BATCHES micro-batches all counts are
written together, and readers start from there. The deduplication state holds
the keys of the loans issued within six months of ``as_of`` (and any dated
later); for large histories use the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanshelf.functions.times import local_time, months_before
from loanshelf.session import is_missing_path
from loanshelf.streaming.sources import read_stream

KEYS_SCHEMA = "issue_id long, biblionumber long, window int"
UPDATES_SCHEMA = "biblionumber long, window int, checkouts long, batch_id long"
COMPACT_BATCHES = 50


def windowed_checkout_keys(loans: DataFrame, copies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(issue_id, biblionumber, window) for every loan row in the six- or one-month window."""
    cut6, cut1 = months_before(as_of, 6), months_before(as_of, 1)
    recent = loans.where(F.col("issuedate") > local_time(cut6))
    titled = recent.join(copies.select("itemnumber", "biblionumber"), "itemnumber")
    windows = F.when(F.col("issuedate") > local_time(cut1), F.array(F.lit(1), F.lit(6))).otherwise(F.array(F.lit(6)))
    return titled.select("issue_id", "biblionumber", F.explode(windows).alias("window"))


def start_title_stream(spark: SparkSession, issues_path: str, old_issues_path: str, copies: DataFrame, as_of: dt.datetime,
                       keys: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stateless stream that appends the checkout keys of new loans to ``keys``."""
    spark.createDataFrame([], KEYS_SCHEMA).write.mode("ignore").parquet(keys)  # a stream can only read what exists
    loans = [read_stream(spark, path, name, files_per_trigger).select("issue_id", "itemnumber", "issuedate")
             for path, name in ((issues_path, "issues"), (old_issues_path, "old_issues"))]

    def write_keys(batch: DataFrame, batch_id: int) -> None:
        windowed_checkout_keys(batch, copies, as_of).distinct().write.mode("append").parquet(keys)

    writer = loans[0].unionByName(loans[1]).writeStream.foreachBatch(write_keys).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_checkout_stream(spark: SparkSession, issues_path: str, old_issues_path: str, copies: DataFrame,
                          as_of: dt.datetime, output: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start both streams and return the counting one; counts go to ``output``, progress and state to ``checkpoint``.

    With ``available_now`` the first stream has ended when this returns.
    Otherwise both go on until they are stopped (``spark.streams.active``).
    """
    titles = start_title_stream(spark, issues_path, old_issues_path, copies, as_of, f"{output}/keys", f"{checkpoint}/titles",
                                files_per_trigger, available_now)
    if available_now:
        titles.awaitTermination()
    keys = spark.readStream.schema(KEYS_SCHEMA).parquet(f"{output}/keys")
    counts = (keys.dropDuplicates(["issue_id", "biblionumber", "window"])
              .groupBy("biblionumber", "window").agg(F.count(F.lit(1)).alias("checkouts")))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        (batch.select("biblionumber", "window", "checkouts", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(f"{output}/updates"))
        if (batch_id + 1) % COMPACT_BATCHES == 0:
            compact_counts(spark, output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write_changed).option("checkpointLocation", f"{checkpoint}/counts")
    return _trigger(writer, available_now).start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _counts(spark: SparkSession, output: str) -> DataFrame:
    """The largest count of every (title, window): the last full set and the updates since."""
    last = _read(spark, f"{output}/full-sets", "batch_id long").agg(F.max("batch_id")).first()[0]
    rows = _read(spark, f"{output}/updates", UPDATES_SCHEMA)
    if last is not None:
        rows = rows.where(F.col("batch_id") > last).unionByName(spark.read.schema(UPDATES_SCHEMA).parquet(f"{output}/full-{last}"))
    return rows.groupBy("biblionumber", "window").agg(F.max("checkouts").alias("checkouts"))


def compact_counts(spark: SparkSession, output: str, batch_id: int) -> None:
    """Write all counts up to a micro-batch together, then note that the set is complete.

    A repeated or unfinished write adds rows that :func:`_counts` sees through.
    """
    full = _counts(spark, output).withColumn("batch_id", F.lit(batch_id).cast("long"))
    full.write.mode("append").parquet(f"{output}/full-{batch_id}")
    spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(f"{output}/full-sets")


def current_checkouts(spark: SparkSession, output: str) -> DataFrame:
    """Per title with a six-month loan: ``checkouts_1m`` and ``checkouts_6m`` as counted so far."""
    latest = _counts(spark, output).groupBy("biblionumber").agg(
        F.max(F.when(F.col("window") == 1, F.col("checkouts"))).alias("checkouts_1m"),
        F.max(F.when(F.col("window") == 6, F.col("checkouts"))).alias("checkouts_6m"))
    return (latest.where(F.col("checkouts_6m").isNotNull())
            .select("biblionumber", F.coalesce("checkouts_1m", F.lit(0).cast("long")).alias("checkouts_1m"),
                    "checkouts_6m"))
