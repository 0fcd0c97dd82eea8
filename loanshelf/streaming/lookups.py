"""Record lookups answered as access-log lines arrive.

The log is a stream of appended files; the stored documents are a static
table. Each line is parsed, joined (left outer, stream-static) to the
documents and written to a Parquet sink. The file sink and the checkpoint
together give exactly-once output: after a restart no line is lost or
written twice, and readers of the sink see only committed micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanshelf.operators.lookup import request_log_lookup
from loanshelf.streaming.sources import read_stream

ANSWER_SCHEMA = "received_at timestamp_ntz, path string, status int, body string"


def answer_lookups(requests: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Status and body for each request line of a stream (stream-static left join)."""
    return request_log_lookup(requests, stored_records)


def start_lookup_stream(spark: SparkSession, requests_path: str, stored_records: DataFrame, output: str,
                        checkpoint: str, files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start answering the log at ``requests_path`` into the Parquet sink ``output``."""
    answers = answer_lookups(read_stream(spark, requests_path, "record_requests", files_per_trigger),
                             stored_records)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answered_lookups(spark: SparkSession, output: str) -> DataFrame:
    """The answers written so far (committed micro-batches only)."""
    return spark.read.schema(ANSWER_SCHEMA).parquet(output)
