"""Record lookups by title id, answered in bulk from the stored snapshot.

A lookup path is ``/record/<id>``. With fewer than three '/'-separated parts,
or a second part other than ``record``, the answer is 404. The third part
must be, in full, an optional sign and ASCII digits (so spaces, a final
newline, full-width digits or decimals give 400, as does a value beyond the
signed 64-bit range); a value outside the unsigned 32-bit id range gives 404.
Later parts and the request method are ignored. The body of a found record
is its stored document, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The whole id segment: an optional sign and ASCII digits (\z: no final newline).
ID_SEGMENT = r"^[+-]?[0-9]+\z"
MAX_TITLE_ID = 4294967295
NOT_FOUND_BODY = "not found"
BAD_ID_BODY = "record ID must be an integer"


def request_ids(requests: DataFrame) -> DataFrame:
    """Adds ``biblionumber`` (the requested id) and ``reject_status`` (404, 400 or null)."""
    parts = F.split(F.col("path"), "/", -1)
    routed = (F.size(parts) >= 3) & (F.try_element_at(parts, F.lit(2)) == "record")
    segment = F.try_element_at(parts, F.lit(3))
    value = F.when(segment.rlike(ID_SEGMENT), segment.try_cast("long"))
    reject = (F.when(~routed, F.lit(404))
              .when(value.isNull(), F.lit(400))
              .when(~value.between(0, MAX_TITLE_ID), F.lit(404)))
    return (requests.withColumn("reject_status", reject.cast("int"))
            .withColumn("biblionumber", F.when(F.col("reject_status").isNull(), value)))


def stored_documents(stored_records: DataFrame) -> DataFrame:
    return stored_records.select("biblionumber", F.col("doc").alias("_doc"))


def answer_columns(joined: DataFrame) -> DataFrame:
    """Status and body from parsed requests joined (left) to the stored documents."""
    status = F.coalesce(F.col("reject_status"),
                        F.when(F.col("_doc").isNotNull(), F.lit(200)).otherwise(F.lit(404))).cast("int")
    body = (F.when(status == 200, F.col("_doc"))
            .when(status == 400, F.lit(BAD_ID_BODY))
            .otherwise(F.lit(NOT_FOUND_BODY)))
    return joined.select("received_at", "path", status.alias("status"), body.alias("body"))


def parsed_requests(requests: DataFrame) -> DataFrame:
    return request_ids(requests).select("received_at", "path", "biblionumber", "reject_status")


def _accepted_and_rejected(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests for an id, and the others, which need no document."""
    parsed = parsed_requests(requests)
    accepted = parsed.where(F.col("reject_status").isNull())
    return accepted, parsed.where(F.col("reject_status").isNotNull()).withColumn("_doc", F.lit(None).cast("string"))


def request_log_lookup(requests: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Every logged lookup with the status and body the service answers.

    Only requests for an id are joined to the documents. A popular title can take a large share of them;
    adaptive execution splits such a partition.
    """
    accepted, rejected = _accepted_and_rejected(requests)
    joined = accepted.join(stored_documents(stored_records), "biblionumber", "left")
    return answer_columns(joined.unionByName(rejected))


def record_lookup(requests: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Per distinct accepted id: 200 with the stored document, or 404 and null."""
    ids = (request_ids(requests).where(F.col("reject_status").isNull())
           .select("biblionumber").distinct())
    joined = ids.join(stored_documents(stored_records), "biblionumber", "left")
    return joined.select("biblionumber",
                         F.when(F.col("_doc").isNotNull(), F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
                         F.col("_doc").alias("doc"))


def lookup_status_daily(requests: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Lookups per calendar day of ``received_at`` and status; the documents themselves are not read."""
    accepted, rejected = _accepted_and_rejected(requests)
    known = stored_records.select("biblionumber", F.lit("").alias("_doc"))
    answers = answer_columns(accepted.join(known, "biblionumber", "left").unionByName(rejected))
    return (answers.groupBy(F.to_date("received_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))
