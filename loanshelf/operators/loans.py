"""Checkouts per title from current and returned loans.

A checkout is a distinct (issue_id, title) pair: a loan found in both loan
tables, or repeated among returned loans, counts once, and one issue_id that
reaches two titles counts for each. A window of N months keeps loans issued
strictly after the cycle time minus N calendar months, with no upper bound,
so loans dated after the cycle time count.

One placeholder copy can hold a large share of all loans. Adaptive execution
splits its partition in the join from loans to titles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanshelf.functions.times import local_time, months_before


def loan_rows(issues: DataFrame, old_issues: DataFrame) -> DataFrame:
    """Both loan tables as (source, issue_id, itemnumber, issuedate); repeats kept."""
    def pick(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "issue_id", "itemnumber", "issuedate")
    return pick(issues, "issues").unionByName(pick(old_issues, "old_issues"))


def issued_after(loans: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Loans issued strictly after ``cutoff``; the filter reaches the Parquet scans."""
    return loans.where(F.col("issuedate") > local_time(cutoff))


def recent_loans(issues: DataFrame, old_issues: DataFrame, as_of: dt.datetime, months: int) -> DataFrame:
    return issued_after(loan_rows(issues, old_issues), months_before(as_of, months))


def copy_titles(copies: DataFrame) -> DataFrame:
    return copies.select("itemnumber", "biblionumber")


def loans_by_title(loans: DataFrame, copies: DataFrame) -> DataFrame:
    """Each loan with the title of its copy; loans of null or unknown copies drop out."""
    joined = loans.where(F.col("itemnumber").isNotNull()).join(copy_titles(copies), "itemnumber")
    return joined.select(*[c for c in loans.columns if c != "itemnumber"], "biblionumber")


def loan_union(issues: DataFrame, old_issues: DataFrame, copies: DataFrame, as_of: dt.datetime,
               months: int = 6) -> DataFrame:
    """Distinct (issue_id, biblionumber) pairs of the loans in the window."""
    recent = recent_loans(issues, old_issues, as_of, months)
    return loans_by_title(recent, copies).select("issue_id", "biblionumber").distinct()


def checkouts_in_window(issues: DataFrame, old_issues: DataFrame, copies: DataFrame,
                        as_of: dt.datetime, months: int, column: str) -> DataFrame:
    """Per title with a loan in the window, its number of distinct loans."""
    pairs = loan_union(issues, old_issues, copies, as_of, months)
    return pairs.groupBy("biblionumber").agg(F.count(F.lit(1)).alias(column))


def checkout_counts(issues: DataFrame, old_issues: DataFrame, copies: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """Both windows in one pass: per title with a six-month loan, ``checkouts_1m`` and ``checkouts_6m``.

    Loans are cut at six months, joined to titles, and reduced to one row per
    (issue_id, title) with its latest issue date; the one-month count is the
    pairs whose latest date passes the shorter cut-off. The pair shuffle
    spreads a hot title over all tasks, and the per-title count is combined
    map-side before its shuffle.
    """
    cut6, cut1 = months_before(as_of, 6), months_before(as_of, 1)
    recent = issued_after(loan_rows(issues, old_issues), cut6)
    pairs = (loans_by_title(recent, copies)
             .groupBy("issue_id", "biblionumber").agg(F.max("issuedate").alias("last_issued")))
    return pairs.groupBy("biblionumber").agg(
        F.count_if(F.col("last_issued") > local_time(cut1)).alias("checkouts_1m"),
        F.count(F.lit(1)).alias("checkouts_6m"))


def approx_checkouts(issues: DataFrame, old_issues: DataFrame, copies: DataFrame,
                     as_of: dt.datetime, months: int = 6, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct loans per title in the window (HyperLogLog++).

    Skips the exact pair deduplication: each task keeps one sketch per title,
    so the shuffle carries sketches instead of pairs.
    """
    recent = recent_loans(issues, old_issues, as_of, months)
    return (loans_by_title(recent, copies).groupBy("biblionumber")
            .agg(F.approx_count_distinct("issue_id", rsd).cast("long").alias(f"checkouts_{months}m_approx")))


def monthly_checkouts(issues: DataFrame, old_issues: DataFrame, copies: DataFrame) -> DataFrame:
    """Distinct loans per title and calendar month of issue, over the whole history."""
    loans = loan_rows(issues, old_issues).where(F.col("issuedate").isNotNull())
    return (loans_by_title(loans, copies)
            .select("biblionumber", F.trunc(F.to_date("issuedate"), "month").alias("month"), "issue_id")
            .distinct()
            .groupBy("biblionumber", "month").agg(F.count(F.lit(1)).alias("checkouts")))


def branch_monthly_loans(issues: DataFrame, old_issues: DataFrame) -> DataFrame:
    """Distinct loans per issuing branch and calendar month, from both loan tables.

    A loan present in both tables, or repeated, counts once for its branch.
    The (branch, month, loan) shuffle spreads a busy branch over all tasks;
    the count per (branch, month) is combined map-side.
    """
    def pick(df: DataFrame) -> DataFrame:
        return df.where(F.col("issuedate").isNotNull()).select(
            F.col("branchcode").alias("branch"), F.trunc(F.to_date("issuedate"), "month").alias("month"), "issue_id")
    return (pick(issues).unionByName(pick(old_issues)).distinct()
            .groupBy("branch", "month").agg(F.count(F.lit(1)).alias("loans")))


def branch_supply_demand(issues: DataFrame, old_issues: DataFrame, copies: DataFrame, copy_counts: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Per title and branch: distinct six-month loans made there against the copies owned and available there.

    ``copy_counts`` is the table of copies per title and home branch. A loan
    counts once per branch and title; rows without a branch code are left
    out. Either side alone gives a row, with zeros for the other.
    """
    def pick(df: DataFrame) -> DataFrame:
        return df.where(F.col("branchcode").isNotNull()).select("issue_id", "itemnumber", "issuedate", F.col("branchcode").alias("branch"))

    recent = issued_after(pick(issues).unionByName(pick(old_issues)), months_before(as_of, 6))
    demand = (loans_by_title(recent, copies).select("issue_id", "biblionumber", "branch").distinct()
              .groupBy("biblionumber", "branch").agg(F.count(F.lit(1)).alias("checkouts_6m")))
    supply = copy_counts.select("biblionumber", F.col("homebranch").alias("branch"), "copies", "available")
    return (demand.join(supply, ["biblionumber", "branch"], "full")
            .select("biblionumber", "branch", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                for c in ("checkouts_6m", "copies", "available")]))


def loan_quality_report(issues: DataFrame, old_issues: DataFrame, copies: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Counts of loan rows with each data problem, per loan table: always 12 rows.

    Problems: null_item, unknown_item, null_issuedate, future_issuedate,
    in_both (the id also occurs in the other table) and repeated_id (the id
    occurs on several rows of the same table; each such row counts).
    Id-level facts come from one aggregation per table by issue_id and one
    join of those aggregates; copy lookups are pre-aggregated per itemnumber,
    so a hot copy is one row per task before any shuffle.
    """
    rows = loan_rows(issues, old_issues)
    row_level = rows.groupBy("source").agg(
        F.count_if(F.col("itemnumber").isNull()).alias("null_item"),
        F.count_if(F.col("issuedate").isNull()).alias("null_issuedate"),
        F.count_if(F.col("issuedate") > local_time(as_of)).alias("future_issuedate"))

    per_item = (rows.where(F.col("itemnumber").isNotNull())
                .groupBy("source", "itemnumber").agg(F.count(F.lit(1)).alias("n")))
    unknown = (per_item.join(copy_titles(copies).select("itemnumber"), "itemnumber", "left_anti")
               .groupBy("source").agg(F.sum("n").alias("unknown_item")))

    per_id = rows.groupBy("issue_id").agg(
        F.count_if(F.col("source") == "issues").alias("n_cur"),
        F.count_if(F.col("source") == "old_issues").alias("n_old"))
    id_level = per_id.agg(
        F.sum(F.when(F.col("n_old") > 0, F.col("n_cur")).otherwise(0)).alias("cur_in_both"),
        F.sum(F.when(F.col("n_cur") > 0, F.col("n_old")).otherwise(0)).alias("old_in_both"),
        F.sum(F.when(F.col("n_cur") > 1, F.col("n_cur")).otherwise(0)).alias("cur_repeated"),
        F.sum(F.when(F.col("n_old") > 1, F.col("n_old")).otherwise(0)).alias("old_repeated"))
    ids = id_level.select(F.inline(F.array(
        F.struct(F.lit("issues").alias("source"), F.col("cur_in_both").alias("in_both"),
                 F.col("cur_repeated").alias("repeated_id")),
        F.struct(F.lit("old_issues").alias("source"), F.col("old_in_both").alias("in_both"),
                 F.col("old_repeated").alias("repeated_id")))))

    wide = ids.join(row_level, "source", "left").join(unknown, "source", "left")  # ids always has both tables
    problems = ["null_item", "unknown_item", "null_issuedate", "future_issuedate", "in_both", "repeated_id"]
    return wide.select("source", F.inline(F.array(*[
        F.struct(F.lit(p).alias("problem"), F.coalesce(F.col(p), F.lit(0)).cast("long").alias("row_count"))
        for p in problems])))
