"""Splitting documents into shards of nearly equal bytes with sampled splitters.

Documents are ordered by the hash of their text. A sample of keys, drawn with a chance in proportion
to document size, gives quantile splitters that cut this order into many small ranges of about equal
bytes. Exact sizes of the ranges then place every document at a byte position of the whole order, and
the position decides its shard. Equal texts lie side by side and stay in one shard, unless they fill
more than a range: then the splitters fall inside the group and divide it by document.
Ranges of many short texts hold few bytes but very many rows. Those with more than twice the average are
subdivided by further splitters, drawn by rows; these spread the work and leave the positions as they are.
Only keys and sizes are shuffled, never texts, and no Python runs on executors.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window, functions as F

from loanshelf.session import checkpoint_root

RANGES = 1024
SAMPLES_PER_RANGE = 16


def sized_keys(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus one), checksum of the text, and the two parts of its sort key."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.xxhash64(F.col("doc_id"), F.lit("document")).alias("doc_key"))


_GROUP_START = -(1 << 63)


def draw_splitters(keys: DataFrame, total: int, ranges: int = RANGES, samples_per_range: int = SAMPLES_PER_RANGE, weight: str = "size") -> list[tuple[int, int]]:
    """At most `ranges` - 1 splitters (text_key, doc_key), ascending.

    A document is drawn `weight * samples / total` times on average, so the sample's expected length is
    fixed whatever the number of documents. A splitter inside a group that no other
    splitter hits moves to the start of the group, which keeps the group whole.
    """
    share = F.expr(weight) * F.lit(ranges * samples_per_range / max(total, 1))
    chance = F.pmod(F.xxhash64("doc_key", "text_key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = keys.withColumn("times", F.floor(share + chance).cast("int")).where("times > 0")
    sample = sorted((r.text_key, r.doc_key, r.times) for r in drawn.select("text_key", "doc_key", "times").collect())
    drawn_weight, quantiles, passed = sum(s[2] for s in sample), [], 0
    for text_key, doc_key, times in sample:
        if int(passed * ranges / drawn_weight) != int((passed + times) * ranges / drawn_weight):
            quantiles.append((text_key, doc_key))
        passed += times
    hits = [text_key for text_key, _ in quantiles]
    return [(t, d if i and hits[i - 1] == t else _GROUP_START) for i, (t, d) in enumerate(quantiles)]


def constant(value: list, kind: str) -> Column:
    """A list as a literal (the optimizer folds the parsing)."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def range_number(splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or below a row's key, found in two steps of about the square root of their number."""
    if not splitters:
        return F.lit(0)
    key = F.struct("text_key", "doc_key")
    step = max(1, round(len(splitters) ** 0.5))
    pair = "struct<text_key: bigint, doc_key: bigint>"
    rows = [{"text_key": t, "doc_key": d} for t, d in splitters]
    blocks = constant([rows[i:i + step] for i in range(0, len(rows), step)], f"array<array<{pair}>>")
    below = lambda xs: F.size(F.filter(xs, lambda x: x <= key))
    block = below(constant(rows[::step], f"array<{pair}>"))
    return F.when(block == 0, 0).otherwise((block - 1) * step + below(F.element_at(blocks, F.greatest(block, F.lit(1)))))


def subdivide(keys: DataFrame, splitters: list[tuple[int, int]], ranges: int) -> tuple[list[tuple[int, int]], list[bool]]:
    """Adds splitters inside ranges with too many rows; also tells which ranges go on with a group of equal texts that was cut for its rows only."""
    counts = keys.groupBy(range_number(splitters).alias("range")).count().collect()  # at most `ranges` rows
    rows = sum(r["count"] for r in counts)
    crowded = [r["range"] for r in counts if r["count"] * ranges > 2 * rows]
    if not crowded:
        return splitters, [False] * (len(splitters) + 1)
    added = draw_splitters(keys.where(range_number(splitters).isin(crowded)), rows, ranges, weight="1")
    firm = {*splitters, *(s for s in added if s[1] == _GROUP_START)}
    merged = sorted(firm.union(added))
    return merged, [False, *(s not in firm for s in merged)]


def shard_documents(docs: DataFrame, shards: int = 16, ranges: int = RANGES) -> DataFrame:
    """Assigns every row of `docs` (doc_id, text; other columns are ignored) to a shard and a slot in it.

    Returns doc_id, size, text_crc32, shard and slot (0, 1, ... inside each shard). A null text counts
    as empty. Repeated rows are placed one by one. Shard sizes differ by about one range at most, or by
    the longest document if that is larger. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    keys = sized_keys(docs).checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters, goes_on = subdivide(keys, draw_splitters(keys, total, ranges), ranges)
    keys = keys.withColumn("range", range_number(splitters))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges_at = (keys.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("text_key").alias("first_key"))
                 .withColumn("bytes_before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
                 .withColumn("rows_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
                 .withColumn("goes_on", F.element_at(constant(goes_on, "array<boolean>"), F.col("range") + 1))
                 .withColumn("group_before", F.max(F.when(~F.col("goes_on"), F.col("bytes_before"))).over(so_far)).drop("bytes", "rows"))
    group_at = F.when(F.col("goes_on") & (F.col("text_key") == F.col("first_key")), F.col("group_before")).otherwise(F.col("bytes_before") + F.col("group_at"))
    order = Window.partitionBy("range").orderBy("text_key", "doc_key", "doc_id")
    to_here = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (keys.withColumn("bytes_in", to_here).withColumn("row_in", F.row_number().over(order) - 1)
              .withColumn("group_at", F.min("bytes_in").over(Window.partitionBy("range", "text_key")))
              .join(F.broadcast(ranges_at), "range")  # at most twice `ranges` rows
              .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("row_in")).alias("place"),
                      F.floor(group_at * F.lit(shards) / F.lit(max(total, 1))).cast("int").alias("shard"))
              .checkpoint())
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
