"""The title record: one row per title that has at least one copy.

``items_total`` counts every copy whatever its status; ``branches`` and
``availability`` are the two branch lists (null, never empty, when a title
has none); ``checkouts_1m`` and ``checkouts_6m`` are 0 when a title has no
loan in the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanshelf.operators.holdings import title_holdings
from loanshelf.operators.loans import checkout_counts
from loanshelf.sources.tables import Circulation

RECORD_COLUMNS = ["biblionumber", "items_total", "checkouts_1m", "checkouts_6m", "branches", "availability"]


def title_records(src: Circulation, as_of: dt.datetime) -> DataFrame:
    """Current title records at ``as_of``.

    Plan: one aggregation of copies gives the count and home branches; the
    on-shelf copies minus blocked ones give availability; one pass over the
    six-month loans gives both checkout counts. Every part is keyed by title
    and drawn from copies, so left joins onto the copy rollup suffice.
    """
    holdings = title_holdings(src.copies, src.biblioitems, src.reserves, src.branchtransfers)
    checkouts = checkout_counts(src.issues, src.old_issues, src.copies, as_of)
    return (holdings.join(checkouts, "biblionumber", "left")
            .select("biblionumber", "items_total",
                    F.coalesce("checkouts_1m", F.lit(0)).cast("long").alias("checkouts_1m"),
                    F.coalesce("checkouts_6m", F.lit(0)).cast("long").alias("checkouts_6m"),
                    "branches", "availability"))


def popular_titles(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the most six-month checkouts, ranked from 1.

    ``orderBy(...).limit(k)`` runs as a top-k per task and a merge of at most
    ``k`` rows per task, so no task sees more than k rows per input partition;
    the rank is numbered on those k rows only.
    """
    order = [F.col("checkouts_6m").desc(), F.col("checkouts_1m").desc(), F.col("biblionumber").asc()]
    top = records.select("biblionumber", "checkouts_6m", "checkouts_1m", "items_total").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "biblionumber", "checkouts_6m", "checkouts_1m", "items_total")
