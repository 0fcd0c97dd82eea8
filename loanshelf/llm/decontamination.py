"""Finding benchmark passages inside documents by winnowed fingerprints.

Both sides hash every run of `GRAM` words and keep the smallest hash of each sliding window of such
runs. A shared passage of `WINDOW` words always has the same smallest hash on both sides, so joining
the kept hashes misses none. Each hit is then extended word by word, which removes chance matches and
gives the exact words covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanshelf.llm.text import ALPHANUMERIC, RangeHash, lower_ascii, mix, text_slices, words
from loanshelf.session import checkpoint_root

WINDOW = 10
GRAM = 4
REACH = WINDOW - GRAM
FILTER_BITS = 1 << 24


def _gram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position on; positions near the end have none."""
    count = max(len(word_hashes) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = mix(total + word_hashes[i:i + count] + np.uint64(length))
    return total


def winnow(hashes: np.ndarray, doc: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest hash (the last of equal ones) in every run of `span` hashes of one document."""
    runs = len(hashes) - span + 1
    if runs <= 0:
        return np.zeros(0, dtype=np.int64)
    best, at = hashes[:runs].copy(), np.arange(runs)
    for i in range(1, span):
        lower = hashes[i:i + runs] <= best
        best[lower] = hashes[i:i + runs][lower]
        at[lower] = np.flatnonzero(lower) + i
    return np.unique(at[doc[:runs] == doc[span - 1:span - 1 + runs]])


def _padded(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray, before: int, after: int) -> np.ndarray:
    """Word hashes around each position, zero outside the document."""
    near = at[:, None] + np.arange(-before, after)
    valid = (near >= 0) & (near < len(hashes))
    near = np.clip(near, 0, max(len(hashes) - 1, 0))
    return np.where(valid & (doc[near] == doc[at][:, None]), hashes[near], np.uint64(0))


def _binary(rows: np.ndarray) -> pa.Array:
    raw = np.ascontiguousarray(rows).tobytes()
    width = rows.shape[1] * 8
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32)), pa.py_buffer(raw)])


_FINGERPRINTS = "key long, size int, at long, near binary"


def benchmark_fingerprints(items: DataFrame) -> DataFrame:
    """Winnowed fingerprints of benchmark texts: item_id, key, size (words of the shared passage), and the words near.

    Items shorter than a window are one passage, with the hash of all their words as key.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data = lower_ascii(part.data)
            found = words(data, part.bounds, ALPHANUMERIC)
            hashes, count = RangeHash(data).of(found.start, found.end), np.diff(found.bounds)
            at = winnow(_gram_hashes(hashes, GRAM), found.doc, WINDOW - GRAM + 1)
            at = at[count[found.doc[at]] >= WINDOW]
            keys, sizes = _gram_hashes(hashes, GRAM)[at], np.full(len(at), WINDOW)
            for length in range(1, WINDOW):
                short = found.bounds[:-1][count == length]
                at = np.concatenate([at, short])
                keys = np.concatenate([keys, _gram_hashes(hashes, length)[short]])
                sizes = np.concatenate([sizes, np.full(len(short), length)])
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("item_id").take(pa.array(found.doc[at])), pa.array(keys.view(np.int64)), pa.array(sizes, pa.int32()),
                 pa.array(at - found.bounds[found.doc[at]]), _binary(_padded(hashes, found.doc, at, REACH, WINDOW))],
                ["item_id", "key", "size", "at", "near"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(compute, f"item_id {kind}, {_FINGERPRINTS}")


def key_filter(fingerprints: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for every key that occurs, modulo `FILTER_BITS` (2 MB at any size), and the sizes of short items."""
    slots = fingerprints.select(F.pmod("key", F.lit(FILTER_BITS)).alias("slot"))
    words_of_64 = slots.groupBy(F.expr("int(slot div 64)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words_of_64["word"].to_numpy()] = words_of_64["bits"].to_numpy()
    return bits.view(np.uint64), sorted(r[0] for r in fingerprints.select("size").distinct().collect() if r[0] < WINDOW)


def document_fingerprints(docs: DataFrame, bits: np.ndarray, short: list[int]) -> DataFrame:
    """One row per document with n_words, and its fingerprints whose key may occur in a benchmark."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value

        def known(keys: np.ndarray) -> np.ndarray:
            slot = keys % np.uint64(FILTER_BITS)
            return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

        for part in text_slices(batches):
            data = lower_ascii(part.data)
            found = words(data, part.bounds, ALPHANUMERIC)
            hashes = RangeHash(data).of(found.start, found.end)
            grams = _gram_hashes(hashes, GRAM)
            at = winnow(grams, found.doc, WINDOW - GRAM + 1)
            at = at[known(grams[at])]
            keys, sizes = grams[at], np.full(len(at), WINDOW)
            for length in short:
                grams = _gram_hashes(hashes, length)
                hit = np.flatnonzero(known(grams) & (found.doc[:len(grams)] == found.doc[length - 1:]))
                at, keys, sizes = np.concatenate([at, hit]), np.concatenate([keys, grams[hit]]), np.concatenate([sizes, np.full(len(hit), length)])
            order = np.argsort(at, kind="stable")
            at, keys, sizes = at[order], keys[order], sizes[order]
            ends = np.searchsorted(at, found.bounds).astype(np.int32)
            ends[-1] = len(at)
            hits = pa.StructArray.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(sizes, pa.int32()), pa.array(at - found.bounds[found.doc[at]]),
                 _binary(_padded(hashes, found.doc, at, REACH, WINDOW))], ["key", "size", "at", "near"])
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), pa.array(np.diff(found.bounds)),
                                              pa.ListArray.from_arrays(pa.array(ends), hits)], ["doc_id", "n_words", "hits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, n_words long, hits array<struct<{_FINGERPRINTS.replace(' ', ':').replace(',:', ',')}>>")


def extend_hits(joined: DataFrame) -> DataFrame:
    """Keeps joined fingerprints that lie in a really shared passage, with the first and last document word of it."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint64).reshape(batch.num_rows, -1) for c in ("near", "item_near"))
            same = (ours == theirs) & (ours != 0)
            size = batch.column("size").to_numpy()
            before = np.logical_and.accumulate(same[:, REACH - 1::-1], axis=1).sum(axis=1) if REACH else 0
            after = np.logical_and.accumulate(same[:, REACH:], axis=1).sum(axis=1)
            before, after = np.where(size < WINDOW, 0, before), np.where(size < WINDOW, np.minimum(after, size), after)
            at = batch.column("at").to_numpy()
            keep = (before + after >= size) & (after >= np.minimum(size, GRAM))
            yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(keep)), batch.column("items").filter(pa.array(keep)),
                                              pa.array((at - before)[keep]), pa.array((at + after)[keep])], ["row", "items", "first", "stop"])

    return joined.select("row", "items", "size", "at", "near", "item_near").mapInArrow(compute, "row long, items long, first long, stop long")


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Marks the words of documents that lie in a passage of `WINDOW` words shared with a benchmark item.

    `docs` needs doc_id and text, `items` item_id and text; other columns are ignored. Null texts have no
    words; items of fewer words are one passage. Returns per row of `docs`: doc_id, n_words, n_hit,
    item_ids (ids of the items found, sorted as text; items without an id count as hits only) and spans (first and stop word of the hit runs).
    Repeated rows are judged one by one; empty tables are allowed on both sides.
    """
    checkpoint_root(docs.sparkSession)
    wanted = benchmark_fingerprints(items).checkpoint()
    passages = (wanted.groupBy("key", "size", F.col("near").alias("item_near"))
                .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("ids")).withColumn("items", F.xxhash64("ids", "size")))
    marked = document_fingerprints(docs, *key_filter(wanted)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    hits = marked.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    spans = extend_hits(hits.join(passages.select("key", "size", "items", "item_near"), ["key", "size"])).distinct().checkpoint()
    names = passages.select("items", F.explode("ids").alias("item_id")).distinct()
    found = spans.select("row", "items").distinct().join(names, "items").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    runs = spans.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "stop"))).alias("runs")).select("row", F.aggregate(
        "runs", F.array().cast("array<struct<first: bigint, stop: bigint>>"),
        lambda done, x: F.when(F.try_element_at(done, F.lit(-1))["stop"] >= x["first"], F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["first"].alias("first"), F.greatest(F.try_element_at(done, F.lit(-1))["stop"], x["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(x)))).alias("spans"))
    none = F.array().cast("array<struct<first: bigint, stop: bigint>>")
    return marked.select("row", "doc_id", "n_words").join(runs.join(found, "row", "left"), "row", "left").select(
        "doc_id", "n_words", F.aggregate(F.coalesce("spans", none), F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["first"]).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.coalesce("spans", none).alias("spans"))
