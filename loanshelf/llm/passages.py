"""Removal of word passages that a corpus has already had.

Every window of `length` words gets a Rabin-Karp hash: a polynomial in the hashes of its words, taken for all
windows at once from running sums. Windows are dealt to buckets by hash, and each bucket finds those that
occur again; all but the first occurrence go. Overlapping windows merge into maximal runs of removed words.

Texts stay in compressed blocks. A block sends only its own first window of each kind to the buckets, so a
passage in very many documents is one entry for each block, not for each document. A window costs nine bytes in
the shuffle: its hash and the step from the window before. Rows hold many windows, never none, so there are
fewer rows than windows however many blocks and buckets there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loanshelf.llm.repeats import text_blocks
from loanshelf.llm.text import RangeHash, Words, mix, words
from loanshelf.session import written

LENGTH = 20
BUCKET_BYTES = 20 << 20
"""Text for each bucket: about three million windows."""

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of the `length` words from each position on, modulo 2**64; none for positions near the end."""
    steps = np.full((2, len(word_hashes) + 1), [[_BASE], [_INVERSE]], dtype=np.uint64)
    steps[:, 0] = 1
    powers, inverse = np.multiply.accumulate(steps, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes * powers[:-1])])
    count = max(len(word_hashes) - length + 1, 0)
    return mix((sums[length:length + count] - sums[:count]) * inverse[:count])


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, Words]:
    """Bytes, document bounds and words of a block."""
    bounds = np.frombuffer(row["bounds"], np.int64)
    size = int(bounds[-1])
    data = np.frombuffer(pa.decompress(row["packed"], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return data, bounds, words(data, bounds)


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed with all their lowest bytes first, then the next ones, and so on, after their count."""
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _numbers(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(packed[8:], width * size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(raw.reshape(width, -1).T).view(kind).ravel()


def _pack_places(places: np.ndarray) -> bytes:
    return _pack(np.diff(places, prepend=0).astype(np.uint32))


def _places(packed: bytes) -> np.ndarray:
    return np.cumsum(_numbers(packed, np.uint32), dtype=np.int64)


def _dealt_windows(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """First windows of each block by bucket of their hash, with the documents they are in and the number of windows
    in each; and, without hashes, the places of the block's other windows."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, row = batch.column("doc_ids")[at].values, batch.select(["block", "bounds", "packed"]).slice(at, 1).to_pylist()[0]
                data, _, found = _unpack(row)
                hashes = window_hashes(RangeHash(data).of(found.start, found.end), length)
                inside = np.flatnonzero(found.doc[:len(hashes)] == found.doc[len(found.doc) - len(hashes):])
                rank = np.empty(len(ids), np.int64)
                rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                inside = inside[np.argsort(rank[found.doc[inside]], kind="stable")]
                again = np.ones(len(inside), dtype=bool)
                again[np.unique(hashes[inside], return_index=True)[1]] = False
                first, again = np.sort(inside[~again]), np.sort(inside[again])
                bucket = hashes[first] % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                bucket, first = bucket[order].astype(np.int64), first[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                keys, raw, places, docs, sizes = [], [], [], [], []
                for part in np.split(first, cuts[1:]) if len(first) else []:
                    doc = found.doc[part]
                    new = np.flatnonzero(np.diff(doc, prepend=-1))
                    docs.append(ids.take(pa.array(doc[new])))
                    sizes.append(np.diff(np.append(new, len(doc))))
                    raw.append(_pack(hashes[part] // np.uint64(buckets)))  # the bucket tells the rest
                    places.append(_pack_places(part))
                keys = bucket[cuts].tolist()
                if len(again):
                    keys, raw, places, docs, sizes = [*keys, row["block"] % buckets], [*raw, None], [*places, _pack_places(again)], [*docs, ids[:0]], [*sizes, []]
                ends = pa.array(np.cumsum([0, *map(len, docs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([row["block"]] * len(keys), pa.int64()), pa.array(raw, pa.binary()), pa.array(places, pa.binary()),
                     pa.ListArray.from_arrays(ends, pa.concat_arrays([ids[:0], *docs])), pa.ListArray.from_arrays(ends, pa.array(np.concatenate([[], *sizes]), pa.int32()))],
                    ["bucket", "block", "hashes", "places", "docs", "sizes"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(deal, f"bucket long, block long, hashes binary, places binary, docs array<{kind}>, sizes array<int>")


def _later_windows(bucket: pa.Table) -> pa.Table:
    """Block and places of the windows of a bucket that the corpus has already had."""
    done = bucket.filter(bucket["hashes"].is_null()).select(["block", "places"])
    rows = bucket.filter(bucket["hashes"].is_valid()).sort_by("block")
    hashes = np.concatenate([np.zeros(0, np.uint64), *(_numbers(x, np.uint64) for x in rows["hashes"].to_pylist())])
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[np.append(same, False) | np.concatenate([[False], same])[:len(order)]] if len(order) else order
    owner = np.repeat(np.arange(len(pc.list_flatten(rows["docs"]))), pc.list_flatten(rows["sizes"]).to_numpy())
    ranked = pa.table({"hash": hashes[shared], "doc": pc.list_flatten(rows["docs"]).take(pa.array(owner[shared])), "at": shared}).sort_by(
        [("hash", "ascending"), ("doc", "ascending"), ("at", "ascending")])
    shared, hashes = ranked["at"].to_numpy(), ranked["hash"].to_numpy()
    later = np.zeros(len(order), dtype=bool)
    later[shared[1:]] = hashes[1:] == hashes[:-1]
    found, at = [], 0
    for block, packed in zip(rows["block"].to_pylist(), rows["places"].to_pylist()):
        size = int.from_bytes(packed[:8], "little")
        own = later[at:at + size]
        at += size
        if own.any():
            found.append((block, _pack_places(_places(packed)[own])))
    blocks, places = zip(*found) if found else ((), ())
    return pa.concat_tables([done, pa.table({"block": pa.array(blocks, pa.int64()), "places": pa.array(places, pa.binary())})])


def remove_passages(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Removes every word covered by a window of `length` words that also starts earlier in `docs`.

    Words are separated by ASCII white space and compared as they are. Earlier means in a document with a
    smaller doc_id, or before in the same one. Documents without an id come last, and those with equal ids in the
    order in which they are read. Windows are judged on the full texts and never cross documents.

    `docs` needs doc_id and text; other columns are ignored. A null text has no words, and a text of any length
    is handled whole. Returns per row doc_id, n_words, spans (first word and stop of each removed run),
    kept_sha256 (of the kept words, joined by a space) and, if `with_text`, those words as text. An empty
    table gives an empty result. Two different windows share a hash with a chance of one in 2**64.
    """
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = written(text_blocks(docs), "passage-blocks")
    later = (_dealt_windows(blocks, length, 1 + volume // BUCKET_BYTES).groupBy("bucket")
             .applyInArrow(_later_windows, "block long, places binary"))

    def remove(block: pa.Table, later: pa.Table) -> pa.Table:
        data, _, found = _unpack(block.to_pylist()[0])
        edges = np.zeros(len(found.start) + 1, dtype=np.int64)
        for packed in later["places"].to_pylist():
            places = _places(packed)
            edges[places] += 1
            edges[places + length] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        spans, first = _runs(gone, found)
        kept, bounds = _joined_words(data, found, ~gone)
        parts = [kept[a:max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        columns = {"doc_id": block["doc_ids"].combine_chunks().flatten(), "n_words": pa.array(np.diff(found.bounds)),
                   "spans": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans),
                   "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string())}
        if with_text:
            columns["text"] = pa.array([x.decode() for x in parts], pa.string())
        return pa.table(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, spans array<struct<first: bigint, stop: bigint>>, kept_sha256 string" + ", text string" * with_text
    return blocks.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(remove, schema)


def _runs(gone: np.ndarray, found: Words) -> tuple[pa.StructArray, np.ndarray]:
    """Maximal runs of removed words within documents, and the first run of each document (plus the end)."""
    apart = np.concatenate([[True], found.doc[1:] != found.doc[:-1], [True]])[:len(gone) + 1]
    before, after = np.concatenate([[False], gone[:-1]])[:len(gone)], np.concatenate([gone[1:], [False]])[:len(gone)]
    first, last = np.flatnonzero(gone & (~before | apart[:-1])), np.flatnonzero(gone & (~after | apart[1:]))
    origin = found.bounds[found.doc[first]]
    return pa.StructArray.from_arrays([pa.array(first - origin), pa.array(last + 1 - origin)], ["first", "stop"]), np.searchsorted(first, found.bounds)


def _joined_words(data: np.ndarray, found: Words, keep: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Kept words, each followed by a space, and the bounds of the documents in them."""
    sizes = np.where(keep, found.end - found.start + 1, 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(ends[-1]) + np.repeat(found.start - ends[:-1], sizes)
    joined = np.append(data, np.uint8(32))[source]
    joined[ends[1:][keep] - 1] = 32
    return joined.tobytes(), ends[found.bounds]
