"""Which copy on the shelf serves each waiting hold."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanshelf.operators.holdings import in_transit_item_ids, live_titles, on_shelf_items, reserved_item_ids


def turn() -> Column:
    """Sort key of holds: priority, then date, then id, each with missing values last."""
    return F.struct(F.col("priority").isNull(), "priority", F.col("reservedate").isNull(), "reservedate", "reserve_id")


def ready_items(copies: DataFrame, biblioitems: DataFrame, branchtransfers: DataFrame) -> DataFrame:
    """(itemnumber, biblionumber, homebranch) of copies of live titles that stand on their shelf and are not being moved."""
    return (on_shelf_items(copies).select("itemnumber", "biblionumber", "homebranch")
            .join(in_transit_item_ids(branchtransfers).distinct(), "itemnumber", "left_anti")
            .join(live_titles(biblioitems), "biblionumber", "left_semi"))


def serve_named(ready: DataFrame, reserves: DataFrame) -> DataFrame:
    """Copies that holds ask for by number: the first waiting hold gets the copy, unless it is set aside for another."""
    claims = reserves.where("itemnumber is not null").groupBy("itemnumber").agg(
        F.min(F.when(F.col("found").isNull(), turn())).alias("first"), F.count("found").alias("set_aside"))
    return ready.join(claims.where("set_aside = 0"), "itemnumber").select("first.reserve_id", "itemnumber", F.col("homebranch").alias("from_branch"))


def serve_titles(ready: DataFrame, reserves: DataFrame) -> DataFrame:
    """Copies for waiting holds that take any copy of a title, from the hold's own branch where it has one left.

    Each choice depends on those before it, so one task serves a title's holds in turn as they stream
    by, and keeps only the copies. It gets no more holds than the title has free copies, and from each
    branch no more copies than the title has holds; the rest can't change the outcome.
    """
    waiting = reserves.where("found is null and itemnumber is null").select("biblionumber", "reserve_id", "branchcode", turn().alias("turn"))
    asked = waiting.groupBy("biblionumber").agg(F.count(F.lit(1)).alias("holds"))
    free = ready.join(reserved_item_ids(reserves).distinct(), "itemnumber", "left_anti").join(asked, "biblionumber")
    supply = free.groupBy("biblionumber").agg(F.count(F.lit(1)).alias("items"))
    at_branch = F.row_number().over(Window.partitionBy("biblionumber", "homebranch").orderBy("itemnumber"))
    in_turn = F.row_number().over(Window.partitionBy("biblionumber").orderBy("turn"))
    items = free.withColumn("place", at_branch).where("place <= holds").select(
        "biblionumber", F.lit(None).cast("long").alias("reserve_id"), F.col("itemnumber").alias("place"), F.col("homebranch").alias("branch"))
    holds = waiting.join(supply, "biblionumber").withColumn("place", in_turn).where("place <= items").select(
        "biblionumber", "reserve_id", F.col("place").cast("long"), F.col("branchcode").alias("branch"))

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        title = None
        for batch in batches:
            served = []
            for at, hold, place, branch in zip(*(column.to_pylist() for column in batch.columns)):
                if at != title:
                    title, home, shelves, anywhere, taken = at, {}, {}, None, set()
                if hold is None:
                    home[place] = branch
                    shelves.setdefault(branch, []).append(place)
                    continue
                if anywhere is None:  # copies leave every shelf in ascending order, so each list is read once
                    anywhere, shelves = iter(home), {name: iter(numbers) for name, numbers in shelves.items()}
                item = next(i for i in chain(shelves.get(branch, ()), anywhere) if i not in taken)
                taken.add(item)
                served.append({"reserve_id": hold, "itemnumber": item, "from_branch": home[item]})
            yield pa.RecordBatch.from_pylist(served, pa.schema([("reserve_id", pa.int64()), ("itemnumber", pa.int64()), ("from_branch", pa.string())]))

    in_order = items.unionByName(holds).repartition("biblionumber").sortWithinPartitions("biblionumber", F.col("reserve_id").isNotNull(), "place")
    return in_order.mapInArrow(serve, "reserve_id long, itemnumber long, from_branch string")


def hold_assignments(copies: DataFrame, biblioitems: DataFrame, reserves: DataFrame, branchtransfers: DataFrame) -> DataFrame:
    """(reserve_id, itemnumber, from_branch, to_branch) for every waiting hold; the copy and its branch are null when none is left.

    Copies that a hold names serve only such holds, so the two kinds of holds never compete.
    """
    ready = ready_items(copies, biblioitems, branchtransfers)
    served = serve_named(ready, reserves).unionByName(serve_titles(ready, reserves))
    waiting = reserves.where("found is null").select("reserve_id", F.col("branchcode").alias("to_branch"))
    return waiting.join(served, "reserve_id", "left").select("reserve_id", "itemnumber", "from_branch", "to_branch")
