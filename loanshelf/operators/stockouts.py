"""Periods in which every copy of a title was out on loan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanshelf.functions.times import local_time


def _merged(spells: DataFrame, *keys: str) -> DataFrame:
    """Spells (out_from, out_until) of each copy, with those that overlap or touch made one, within ``keys``.

    A spell ends at the latest end seen before the next one begins, so one sort is enough.
    """
    in_order = Window.partitionBy("itemnumber", *keys).orderBy("out_from", "out_until")
    before = F.max("out_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    last = F.max("out_until").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    begun = spells.select("itemnumber", *keys, "out_from", "out_until", before.alias("_before"), last.alias("_last")).where("_before is null or _before < out_from")
    return begun.select("itemnumber", *keys, "out_from", F.coalesce(F.lead("_before").over(in_order), "_last").alias("out_until"))


def loan_spells(issues: DataFrame, old_issues: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(itemnumber, out_from, out_until) of loans up to ``as_of``; the end is the moment of return.

    Loans without a start or an end, or that end no later than they begin, are left out.
    """
    end = local_time(as_of)
    current = issues.select("itemnumber", F.col("issuedate").alias("out_from"), end.alias("out_until"))
    returned = old_issues.select("itemnumber", F.col("issuedate").alias("out_from"), F.col("returndate").alias("out_until"))
    loans = current.unionByName(returned.where("returndate > issuedate")).where(F.col("itemnumber").isNotNull() & (F.col("out_from") < end))
    return loans.select("itemnumber", "out_from", F.least("out_until", end).alias("out_until"))


def title_stockouts(copies: DataFrame, issues: DataFrame, old_issues: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(biblionumber, out_from, out_until, copies) for each longest period in which all lendable copies were out.

    Loans of a copy are merged within days first, on tasks that share the days
    of a copy among them, so a copy with very many loans reaches the task that
    merges its days as a few rows. Titles with a copy that was never lent can't
    run out; they go before the periods are swept, which removes the titles
    with the most copies.
    """
    lendable = copies.where("notforloan = 0 and itemlost = 0 and deleted_on is null").select("itemnumber", "biblionumber")
    loans = loan_spells(issues, old_issues, as_of)
    lent = loans.select("itemnumber").distinct().withColumn("lent", F.lit(1))
    titles = lendable.join(lent, "itemnumber", "left").groupBy("biblionumber").agg(F.count(F.lit(1)).alias("copies"), F.count("lent").alias("lent"))
    held = lendable.join(titles.where("copies = lent").drop("lent"), "biblionumber")
    # A join before the daily merge would bring all loans of a copy to one task.
    daily = _merged(loans.withColumn("_day", F.to_date("out_from")), "_day")
    periods = _merged(daily).join(held, "itemnumber")
    moves = periods.select("biblionumber", "copies", F.inline(F.array(
        F.struct(F.col("out_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("out_until").alias("at"), F.lit(-1).alias("change")))))
    steps = moves.groupBy("biblionumber", "copies", "at").agg(F.sum("change").alias("change")).where("change <> 0")
    in_order = Window.partitionBy("biblionumber").orderBy("at")
    swept = steps.select("biblionumber", F.col("at").alias("out_from"), F.lead("at").over(in_order).alias("out_until"), "copies",
                         F.sum("change").over(in_order).alias("out"))
    return swept.where("out = copies").drop("out")
