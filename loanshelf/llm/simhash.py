"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word shingles.
Distinct fingerprints are looked up in several tables, each keyed by the bits under one mask. The masks
are the non-zero codewords of a random linear map from bit positions to vectors of `radius` + 1 bits:
for any `radius` positions some mask leaves all of them out, so every pair of fingerprints within the
radius shares a key in some table, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from loanshelf.llm.components import connected_components
from loanshelf.llm.text import lower_ascii, text_slices, words
from loanshelf.session import checkpoint_root

HASH_SEED = 42


def _majority_bits(hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per document, the bits that are set in over half of its hashes."""
    result = np.zeros(len(count), dtype=np.uint64)
    full = np.flatnonzero(count)
    if not len(full):
        return result
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, first[full], axis=0, dtype=np.int32)
    packed = np.packbits(2 * ones > count[full, None], axis=1, bitorder="little")
    result[full] = np.ascontiguousarray(packed).view("<u8").ravel()
    return result


def text_fingerprints(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> np.ndarray:
    """Fingerprints of the documents of a slice."""
    data = lower_ascii(data)
    found = words(data, bounds)
    size = found.end - found.start
    spaced = np.concatenate([[0], np.cumsum(size + 1)])  # words again, each followed by one space
    joined = np.full(spaced[-1], 32, dtype=np.uint8)
    inside = np.ones(len(joined), dtype=bool)
    inside[spaced[1:] - 1] = False
    joined[inside] = data[np.repeat(found.start - np.cumsum(size) + size, size) + np.arange(size.sum())]
    doc_words = np.diff(found.bounds)
    count = np.where(doc_words > 0, np.maximum(doc_words - shingle_words + 1, 1), 0)
    first = np.cumsum(count) - count
    start = np.repeat(found.bounds[:-1] - first, count) + np.arange(count.sum())
    stop = np.minimum(start + shingle_words, np.repeat(found.bounds[1:], count))
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in zip(spaced[start].tolist(), (spaced[stop] - 1).tolist())),
                         dtype=np.uint64, count=len(start))
    return _majority_bits(hashes, first, count)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long holding 64 bits) of every row. Null or wordless texts have fingerprint 0."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = text_fingerprints(part.data, part.bounds, shingle_words)
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int, bits: int = 64, seed: int = 1) -> list[int]:
    """2**(radius + 1) - 1 masks: any `radius` of the bit positions are all outside at least one of them."""
    vectors = np.random.default_rng(seed).permutation(np.arange(bits) % ((2 << radius) - 1) + 1)
    return [sum(1 << i for i, v in enumerate(vectors.tolist()) if (v & code).bit_count() % 2) for code in range(1, 2 << radius)]


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within `radius` bits among distinct values: a forest, not all pairs.

    Grows each component from a start value by comparing it with the values not yet reached, so a
    component costs one pass for each of its members over the values that are still left.
    """
    links, left = [], values
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            x = front.pop()
            near = np.bitwise_count(left ^ x) <= radius
            if near.any():
                reached = left[near]
                links += [(int(x), int(y)) for y in reached]
                front += list(reached)
                left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within `radius` bits of each other."""
    masks = covering_masks(radius)
    table = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m).cast("long")).alias("key")) for i, m in enumerate(masks)))).alias("t")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for batch in batches:
            near = batch.column("near")
            bounds = near.offsets.to_numpy()
            values = near.values.to_numpy(zero_copy_only=False).view(np.uint64)
            size = np.diff(bounds)
            pairs = bounds[:-1][size == 2]
            a, b = values[pairs], values[pairs + 1]
            close = np.bitwise_count(a ^ b) <= radius
            found += zip(a[close].tolist(), b[close].tolist())
            for i in np.flatnonzero(size > 2):
                found += _forest(values[bounds[i]:bounds[i + 1]], radius)
        ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    buckets = (distinct.select("fingerprint", table).groupBy("t.mask", "t.key")
               .agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1).select("near"))
    return buckets.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of `docs` (doc_id, text; other columns are ignored).

    Documents whose fingerprints differ in at most `radius` bits are linked; component_id is the smallest
    doc_id that links lead to, the document itself included. Equal fingerprints are handled once, as one
    node, so large groups of copies cost no more than one document. Rows with a null doc_id get the
    component of the others with near fingerprints, or null. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    classes = connected_components(fingerprint_links(distinct, radius))
    joined = distinct.join(classes, distinct.fingerprint == classes.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (marked.join(joined.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
