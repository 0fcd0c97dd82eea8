"""Plan shape of the main jobs, skew handling and the estimate's accuracy."""

import datetime as dt
import math
import re

import pytest
from compare import normalise
from conftest import data_folder
from frames import frame
from pyspark.sql import functions as F

from loanshelf.operators import loans, stockouts
from loanshelf.plans import jobs
from loanshelf.sources.tables import read_circulation

AS_OF = dt.datetime(2026, 12, 1)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["title_records", "snapshot_diff", "triples_reload", "request_log_lookup",
                                  "monthly_checkouts", "import_batches"])
def test_no_python_or_cartesian_work(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_loan_cut_off_reaches_the_scan(spark):
    text = plan_text(jobs.title_records(spark, data_folder("sf0.001")))
    assert "GreaterThan(issuedate,2026-06-01T00:00)" in text
    assert "IsNull(datearrived)" in text


def test_adaptive_execution_splits_a_hot_copy(spark):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(40_000, numPartitions=6).select(
            F.col("id").alias("issue_id"), F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 500).cast("long").alias("itemnumber"))
        copies = spark.range(500).select(F.col("id").alias("itemnumber"), F.col("id").alias("biblionumber"))
        titled = loans.loans_by_title(rows, copies)
        assert len(titled.collect()) == 40_000
        assert "skew=true" in plan_text(titled)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_loans_of_a_hot_copy_are_merged_on_several_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        start = dt.datetime(2026, 1, 1)
        hours = [i for i in range(4800) if i % 24 != 5]  # back for one hour a day
        old = frame(spark, "old_issues", [dict(issue_id=i, itemnumber=1, issuedate=start + dt.timedelta(hours=i), returndate=start + dt.timedelta(hours=i + 1)) for i in hours])
        copies = frame(spark, "copies", [dict(itemnumber=1, biblionumber=9, notforloan=0, itemlost=0)])
        found = stockouts.title_stockouts(copies, frame(spark, "issues", []), old, AS_OF)
        assert re.search(r"hashpartitioning\(itemnumber#\w+, _day#", plan_text(found))
        backs = [start + dt.timedelta(hours=i) for i in range(5, 4800, 24)]
        rows = zip([start, *(b + dt.timedelta(hours=1) for b in backs)], [*backs, start + dt.timedelta(hours=4800)])
        assert sorted(map(tuple, found.collect())) == [(9, a, b, 1) for a, b in rows]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_estimated_checkouts_are_close(spark):
    src = read_circulation(spark, data_folder("sf0.1"))
    exact = {r[0]: r[1] for r in loans.checkouts_in_window(src.issues, src.old_issues, src.copies, AS_OF, 6, "n").collect()}
    approx = {r[0]: r[1] for r in loans.approx_checkouts(src.issues, src.old_issues, src.copies, AS_OF).collect()}
    assert approx.keys() == exact.keys()
    within = [abs(approx[k] - e) <= math.ceil(0.05 * e) for k, e in exact.items()]
    assert sum(within) >= 0.99 * len(within)
    assert all(abs(approx[k] - e) <= math.ceil(0.2 * e) and approx[k] >= 1 for k, e in exact.items())
