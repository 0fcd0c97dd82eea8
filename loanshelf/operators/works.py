"""Works of the publication graph that share titles, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanshelf import DEFAULT_NAMESPACE
from loanshelf.operators.triples import subject_matches
from loanshelf.session import written


def work_titles(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Distinct (work, biblionumber): each work with the records that any of its publications names."""
    works = triples.where((F.col("predicate") == ns + "isPublicationOf") & (F.col("datatype") == "iri")).select("subject", F.col("object").alias("work"))
    return works.join(subject_matches(triples, records, ns), "subject").select("work", "biblionumber").distinct()


def smallest_linked(pairs: DataFrame, member: str, link: str) -> DataFrame:
    """(member, first): the smallest member that each one reaches through shared links.

    Every round takes the smallest ``first`` around each link and then jumps
    to the first of that first, so a chain of any length settles in a number
    of rounds that grows slowly. Rounds are grouped minima and joins; each is
    written, which cuts the lineage.
    """
    pairs = written(pairs.select(member, link), "linked-pairs")
    firsts = pairs.select(member, F.col(member).alias("first"), F.lit(True).alias("moved")).distinct()
    while True:
        around = pairs.join(firsts, member).groupBy(link).agg(F.min("first").alias("near"))
        nearest = pairs.join(around, link).groupBy(member).agg(F.min("near").alias("near"))
        jumps = nearest.select(F.col(member).alias("near"), F.col("near").alias("far"))
        settled = nearest.join(jumps, "near").join(firsts.drop("moved"), member)
        firsts = written(settled.select(member, F.least("near", "far").alias("first"), (F.least("near", "far") < F.col("first")).alias("moved")), "linked-firsts")
        if firsts.where("moved").isEmpty():
            return firsts.drop("moved")


def duplicate_works(triples: DataFrame, records: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """(work, group_work, works, titles) of works in groups of two or more that share titles.

    ``group_work`` is the group's first work by code point, ``titles`` the
    number of distinct titles of its works. A title lies in one group only, so
    each is counted once, at its first work.
    """
    pairs = written(work_titles(triples, records, ns), "work-titles")
    groups = smallest_linked(pairs, "work", "biblionumber").withColumnRenamed("first", "group_work")
    titles = pairs.groupBy("biblionumber").agg(F.min("work").alias("work")).join(groups, "work").groupBy("group_work").agg(F.count(F.lit(1)).alias("titles"))
    sizes = groups.groupBy("group_work").agg(F.count(F.lit(1)).alias("works")).where("works > 1")
    return groups.join(sizes.join(titles, "group_work"), "group_work").select("work", "group_work", "works", "titles")
