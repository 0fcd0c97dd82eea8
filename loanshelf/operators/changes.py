"""Change capture between the stored snapshot and the current title records.

Two records of a title are the same when their three counts are equal and
both branch lists are equal element by element, a null list counting as
empty; the update time is ignored. Each title is then ``new`` (current
only), ``deleted`` (stored only), ``unchanged`` or ``updated``. The update
time of a record is the start of the cycle that last changed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanshelf.operators.records import RECORD_COLUMNS

VALUE_COLUMNS = ["items_total", "checkouts_1m", "checkouts_6m", "branches", "availability"]
SNAPSHOT_COLUMNS = RECORD_COLUMNS + ["updated"]


def _empty() -> Column:
    return F.array().cast("array<string>")


def _as_list(values: Column) -> Column:
    return F.coalesce(values, _empty())


def lists_equal(left: Column, right: Column) -> Column:
    """Element-by-element equality where a null list equals an empty one."""
    return _as_list(left).eqNullSafe(_as_list(right))


def same_values(stored: str = "s_", current: str = "c_") -> Column:
    """Records agree on everything but the update time (columns carry the two prefixes)."""
    counts = [F.col(stored + c).eqNullSafe(F.col(current + c))
              for c in ("items_total", "checkouts_1m", "checkouts_6m")]
    lists = [lists_equal(F.col(stored + c), F.col(current + c)) for c in ("branches", "availability")]
    out = counts[0]
    for cond in counts[1:] + lists:
        out = out & cond
    return out


def compare_snapshots(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join of the two snapshots by title, with presence flags.

    Columns: ``biblionumber``, ``_in_stored``, ``_in_current``, the stored
    values prefixed ``s_`` (with ``s_updated``) and the current ones ``c_``.
    Both sides have one row per title; the current side arrives hash
    partitioned by title from its aggregations.
    """
    s = stored.select("biblionumber", F.lit(True).alias("_in_stored"),
                      *[F.col(c).alias("s_" + c) for c in VALUE_COLUMNS + ["updated"]])
    c = current.select("biblionumber", F.lit(True).alias("_in_current"),
                       *[F.col(x).alias("c_" + x) for x in VALUE_COLUMNS])
    return s.join(c, "biblionumber", "full_outer")


def change_type() -> Column:
    return (F.when(F.col("_in_stored").isNull(), F.lit("new"))
            .when(F.col("_in_current").isNull(), F.lit("deleted"))
            .when(same_values(), F.lit("unchanged"))
            .otherwise(F.lit("updated")))


def snapshot_diff(stored: DataFrame, current: DataFrame, run_ts: Column) -> DataFrame:
    """One row per title in either snapshot, labelled with its change type.

    Values are the current ones, or the stored ones for deleted titles;
    ``updated`` is ``run_ts`` for new and updated titles and the stored time
    otherwise.
    """
    joined = compare_snapshots(stored, current).withColumn("change_type", change_type())
    deleted = F.col("change_type") == "deleted"
    changed = F.col("change_type").isin("new", "updated")
    return joined.select(
        "biblionumber",
        *[F.when(deleted, F.col("s_" + c)).otherwise(F.col("c_" + c)).alias(c) for c in VALUE_COLUMNS],
        F.when(changed, run_ts).otherwise(F.col("s_updated")).alias("updated"),
        "change_type",
    )


def stored_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """What turns the ``stored`` snapshot into ``records``, update times included; unchanged titles are left out."""
    old = stored.select("biblionumber", F.struct(*VALUE_COLUMNS, "updated").alias("old"))
    new = records.select("biblionumber", F.struct(*VALUE_COLUMNS, "updated").alias("new"))
    kind = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "deleted").otherwise("updated")
    differing = old.join(new, "biblionumber", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select("biblionumber", F.coalesce("new", "old").alias("row"), kind.alias("change_type")).select("biblionumber", "row.*", "change_type")


def record_same(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per title present in both snapshots, whether the two records agree."""
    s = stored.select("biblionumber", *[F.col(c).alias("s_" + c) for c in VALUE_COLUMNS])
    c = current.select("biblionumber", *[F.col(x).alias("c_" + x) for x in VALUE_COLUMNS])
    return s.join(c, "biblionumber", "inner").select("biblionumber", F.coalesce(same_values(), F.lit(False)).alias("same"))


def snapshot_apply(changes: DataFrame) -> DataFrame:
    """The next snapshot: every title of the diff that is not deleted."""
    return changes.where(F.col("change_type") != "deleted").select(SNAPSHOT_COLUMNS)


def change_stats(changes: DataFrame) -> DataFrame:
    """One row: titles per change type, and the current titles (all but deleted)."""
    kind = F.col("change_type")
    return changes.agg(
        F.count_if(kind == "new").alias("n_new"),
        F.count_if(kind == "updated").alias("n_updated"),
        F.count_if(kind == "unchanged").alias("n_unchanged"),
        F.count_if(kind == "deleted").alias("n_deleted"),
        F.count_if(kind != "deleted").alias("n_current"),
    )


def checkout_only_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Updated titles whose copies and branch lists are as stored: only checkouts moved."""
    joined = compare_snapshots(stored, current).withColumn("change_type", change_type())
    same_fields = (F.col("s_items_total").eqNullSafe(F.col("c_items_total"))
                   & lists_equal(F.col("s_branches"), F.col("c_branches"))
                   & lists_equal(F.col("s_availability"), F.col("c_availability")))
    return (joined.where((F.col("change_type") == "updated") & same_fields)
            .select("biblionumber",
                    F.col("s_checkouts_1m").alias("old_checkouts_1m"), F.col("c_checkouts_1m").alias("new_checkouts_1m"),
                    F.col("s_checkouts_6m").alias("old_checkouts_6m"), F.col("c_checkouts_6m").alias("new_checkouts_6m")))


def changed_records(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("change_type").isin("new", "updated"))


def deleted_titles(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("change_type") == "deleted").select("biblionumber")
