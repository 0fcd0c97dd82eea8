"""Which copies a title has, where they belong and where one can be borrowed.

Two branch lists follow different rules. A title's home branches come from
copies that count as held: not lost, not damaged, loanable or restricted, not
deleted, with a home branch. Its available branches come from copies on the
shelf at their own branch (damage is not looked at, but the copy must be
loanable), whose title is live and which no hold or open transfer blocks. So
the available list need not be a subset of the home list.

Branch codes are compared as exact text and lists are sorted by code point
(Spark's binary string order). All flags treat a null status as failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanshelf.functions.times import local_time

COPY_COLUMNS = ["itemnumber", "biblionumber", "barcode", "homebranch", "holdingbranch", "itype",
                "itemcallnumber", "itemlost", "damaged", "notforloan", "onloan", "deleted_on",
                "timestamp"]


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_held() -> Column:
    """The copy counts towards its title's home branches."""
    return _true((F.col("itemlost") == 0) & (F.col("damaged") == 0) & (F.col("notforloan") != 1)
                 & F.col("deleted_on").isNull() & F.col("homebranch").isNotNull())


def is_on_shelf() -> Column:
    """The copy stands on the shelf at its own branch and may be lent."""
    return F.col("onloan").isNull() & is_lendable_at_home()


def is_lendable_at_home() -> Column:
    """The copy belongs where it is and may be lent, whether or not it is on loan."""
    return _true((F.col("homebranch") == F.col("holdingbranch")) & (F.col("notforloan") == 0)
                 & (F.col("itemlost") == 0) & F.col("deleted_on").isNull())


def held_items(copies: DataFrame) -> DataFrame:
    return copies.where(is_held())


def on_shelf_items(copies: DataFrame) -> DataFrame:
    return copies.where(is_on_shelf())


def live_titles(biblioitems: DataFrame) -> DataFrame:
    """Titles with at least one biblioitems row that is not soft-deleted."""
    return biblioitems.where(F.col("deleted_on").isNull()).select("biblionumber")


def live_title_items(copies: DataFrame, biblioitems: DataFrame) -> DataFrame:
    """Copies of live titles; a semi join, so duplicate title rows add nothing."""
    return copies.join(live_titles(biblioitems), "biblionumber", "left_semi").select(COPY_COLUMNS)


def reserved_item_ids(reserves: DataFrame) -> DataFrame:
    return reserves.where(F.col("itemnumber").isNotNull()).select("itemnumber")


def in_transit_item_ids(branchtransfers: DataFrame) -> DataFrame:
    return (branchtransfers.where(F.col("itemnumber").isNotNull() & F.col("datearrived").isNull())
            .select("itemnumber"))


def unreserved_items(copies: DataFrame, reserves: DataFrame) -> DataFrame:
    return copies.join(reserved_item_ids(reserves).distinct(), "itemnumber", "left_anti").select(COPY_COLUMNS)


def not_in_transit_items(copies: DataFrame, branchtransfers: DataFrame) -> DataFrame:
    return (copies.join(in_transit_item_ids(branchtransfers).distinct(), "itemnumber", "left_anti")
            .select(COPY_COLUMNS))


def blocked_item_ids(reserves: DataFrame, branchtransfers: DataFrame) -> DataFrame:
    """Copies named by a hold or by a transfer that has not arrived, once each.

    The distinct runs with map-side partial aggregation, so a copy with many
    holds costs one row per task before the shuffle.
    """
    return reserved_item_ids(reserves).unionByName(in_transit_item_ids(branchtransfers)).distinct()


def sorted_set(column: Column) -> Column:
    """Distinct non-null values, sorted by code point."""
    return F.array_sort(F.collect_set(column))


def none_if_empty(values: Column) -> Column:
    return F.when(F.size(values) > 0, values)


def item_counts(copies: DataFrame) -> DataFrame:
    return copies.groupBy("biblionumber").agg(F.count(F.lit(1)).alias("items_total"))


def home_branches(copies: DataFrame) -> DataFrame:
    return held_items(copies).groupBy("biblionumber").agg(sorted_set(F.col("homebranch")).alias("branches"))


def copy_rollup(copies: DataFrame) -> DataFrame:
    """Copies per title and the home-branch list, in one aggregation over copies.

    ``branches`` is null for a title without a held copy.
    """
    return (copies.groupBy("biblionumber")
            .agg(F.count(F.lit(1)).alias("items_total"),
                 sorted_set(F.when(is_held(), F.col("homebranch"))).alias("branches"))
            .withColumn("branches", none_if_empty(F.col("branches"))))


def available_branches(copies: DataFrame, biblioitems: DataFrame, reserves: DataFrame,
                       branchtransfers: DataFrame) -> DataFrame:
    """Per title with an available copy, the sorted distinct home branches of those copies.

    Aggregates before the title check: liveness is a property of the title,
    so the semi join runs on one row per title instead of one per copy.
    """
    per_title = (copies.where(is_on_shelf()).select("itemnumber", "biblionumber", "homebranch")
                 .join(blocked_item_ids(reserves, branchtransfers), "itemnumber", "left_anti")
                 .groupBy("biblionumber").agg(sorted_set(F.col("homebranch")).alias("availability")))
    return (per_title.join(live_titles(biblioitems), "biblionumber", "left_semi")
            .where(F.size("availability") > 0))


def availability_loan_conflicts(copies: DataFrame, biblioitems: DataFrame, reserves: DataFrame,
                                branchtransfers: DataFrame, issues: DataFrame) -> DataFrame:
    """Titles whose available branches change when the current loans, not the copies, say what is on loan.

    ``wrongly_listed`` holds the branches that are only in the published list,
    ``wrongly_missing`` those only in the true one. Both lists come from one
    pass over the copies that could be lent.
    """
    lent = issues.where(F.col("itemnumber").isNotNull()).select("itemnumber").distinct().withColumn("lent", F.lit(True))
    lists = (copies.where(is_lendable_at_home()).select("itemnumber", "biblionumber", "homebranch", "onloan")
             .join(blocked_item_ids(reserves, branchtransfers), "itemnumber", "left_anti")
             .join(lent, "itemnumber", "left")
             .groupBy("biblionumber").agg(
                 F.collect_set(F.when(F.col("onloan").isNull(), F.col("homebranch"))).alias("published"),
                 F.collect_set(F.when(F.col("lent").isNull(), F.col("homebranch"))).alias("true")))
    differences = lists.select("biblionumber",
                               none_if_empty(F.array_sort(F.array_except("published", "true"))).alias("wrongly_listed"),
                               none_if_empty(F.array_sort(F.array_except("true", "published"))).alias("wrongly_missing"))
    return (differences.where("wrongly_listed is not null or wrongly_missing is not null")
            .join(live_titles(biblioitems), "biblionumber", "left_semi"))


def title_holdings(copies: DataFrame, biblioitems: DataFrame, reserves: DataFrame,
                   branchtransfers: DataFrame) -> DataFrame:
    """Per title in copies: ``items_total``, ``branches`` and ``availability``.

    The lists are null when empty. None of it depends on the cycle time.
    """
    return (copy_rollup(copies)
            .join(available_branches(copies, biblioitems, reserves, branchtransfers),
                  "biblionumber", "left"))


def branch_list_normalize(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Split comma-joined branch text into a sorted array, keeping empty parts and repeats."""
    return df.withColumn(out or column, F.array_sort(F.split(F.col(column), ",", -1)))


def joined_home_branches(copies: DataFrame) -> DataFrame:
    """Per title with a held copy, its distinct home branches joined with commas.

    This is the text form in which branch lists arrive from systems that
    aggregate with string concatenation.
    """
    return (held_items(copies).groupBy("biblionumber")
            .agg(F.array_join(F.collect_set("homebranch"), ",").alias("branches")))


def branch_copy_counts(copies: DataFrame, biblioitems: DataFrame, reserves: DataFrame,
                       branchtransfers: DataFrame) -> DataFrame:
    """Per (title, home branch): copies, copies held and copies available now.

    One pass over copies: a left anti-join flag for blocked copies, then an
    aggregation by (title, branch); title liveness is applied per group.
    """
    blocked = blocked_item_ids(reserves, branchtransfers).withColumn("_blocked", F.lit(True))
    flagged = (copies.where(F.col("homebranch").isNotNull())
               .select("itemnumber", "biblionumber", "homebranch", is_held().alias("_held"),
                       is_on_shelf().alias("_shelf"))
               .join(blocked, "itemnumber", "left"))
    counts = flagged.groupBy("biblionumber", "homebranch").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("_held")).alias("held"),
        F.count_if(F.col("_shelf") & F.col("_blocked").isNull()).alias("shelf_free"))
    live = live_titles(biblioitems).distinct().withColumn("_live", F.lit(True))
    return (counts.join(live, "biblionumber", "left")
            .select("biblionumber", "homebranch", "copies", "held",
                    F.when(F.col("_live"), F.col("shelf_free")).otherwise(F.lit(0)).cast("long")
                    .alias("available")))


def branch_availability_counts(holdings: DataFrame) -> DataFrame:
    """Per branch code: titles owning a copy there and titles with one on the shelf there."""
    owning = holdings.select(F.explode("branches").alias("branch"),
                             F.lit(1).alias("own"), F.lit(0).alias("avail"))
    shelf = holdings.select(F.explode("availability").alias("branch"),
                            F.lit(0).alias("own"), F.lit(1).alias("avail"))
    return (owning.unionByName(shelf).groupBy("branch")
            .agg(F.sum("own").cast("long").alias("titles_owning"),
                 F.sum("avail").cast("long").alias("titles_available")))


def availability_outside_branches(holdings: DataFrame) -> DataFrame:
    """Titles available at a branch missing from their home branches, with those codes."""
    extra = F.array_sort(F.array_distinct(F.array_except(
        F.col("availability"), F.coalesce(F.col("branches"), F.array().cast("array<string>")))))
    return (holdings.where(F.col("availability").isNotNull())
            .select("biblionumber", extra.alias("extra"))
            .where(F.size("extra") > 0))


def hold_queue_pressure(copies: DataFrame, biblioitems: DataFrame, reserves: DataFrame,
                        branchtransfers: DataFrame) -> DataFrame:
    """Per title with pending holds: holds waiting to be filled against copies available now.

    A hold is pending while it has no ``found`` status. ``available_copies``
    counts the copies that can be borrowed now (the rule of the available
    branches); ``holds_per_copy`` is null when none is. Both sides are
    aggregated per title before they meet, so a hot title is one row per task.
    """
    pending = (reserves.where(F.col("found").isNull()).groupBy("biblionumber")
               .agg(F.count(F.lit(1)).alias("pending_holds")))
    available = (copies.where(is_on_shelf()).select("itemnumber", "biblionumber")
                 .join(blocked_item_ids(reserves, branchtransfers), "itemnumber", "left_anti")
                 .groupBy("biblionumber").agg(F.count(F.lit(1)).alias("_shelf"))
                 .join(live_titles(biblioitems), "biblionumber", "left_semi"))
    out = pending.join(available, "biblionumber", "left").withColumn(
        "available_copies", F.coalesce(F.col("_shelf"), F.lit(0)).cast("long"))
    return out.select("biblionumber", "pending_holds", "available_copies",
                      F.when(F.col("available_copies") > 0,
                             F.col("pending_holds") / F.col("available_copies")).alias("holds_per_copy"))


def transfer_backlog(branchtransfers: DataFrame, as_of) -> DataFrame:
    """Open transfers per (frombranch, tobranch): how many, the oldest, and their mean age in days at ``as_of``.

    Branch pairs are few, so the map-side partial aggregation leaves little to shuffle.
    """
    age_days = F.timestamp_diff("SECOND", F.col("datesent"), local_time(as_of)) / F.lit(86400.0)
    return (branchtransfers.where(F.col("datearrived").isNull())
            .groupBy("frombranch", "tobranch")
            .agg(F.count(F.lit(1)).alias("open_transfers"), F.min("datesent").alias("oldest_sent"),
                 F.round(F.avg(age_days), 6).alias("mean_age_days")))
