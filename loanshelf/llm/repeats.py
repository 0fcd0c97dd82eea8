"""Exact removal of byte strings that occur more than once anywhere in a corpus.

Every window of `length` bytes is filed under the smallest hash of the shorter strings inside it, so equal
windows meet under the same key wherever they are. Neighbouring windows with one key form a segment.
Keys that occur once are settled. The different segments of the others are dealt to shards by key; each
shard is sorted with a suffix array, and common prefixes of neighbours show which windows occur again.
A key whose different segments don't fit in a shard, such as that of a line in very many documents, has
its windows counted by hash instead, so that no task has to hold them all.
Texts stay in compressed blocks; only positions and the segments to compare are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from loanshelf.llm.suffixes import permuted_common_prefixes, suffix_array
from loanshelf.llm.text import RangeHash, text_slices
from loanshelf.session import written

LENGTH = 200
GRAM = 64
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 2 << 20
_SEPARATOR = np.uint8(255)  # in no UTF-8 text


def text_blocks(docs: DataFrame) -> DataFrame:
    """Rows of about BLOCK_BYTES of text: block, doc_ids, bounds, and the texts joined and compressed."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, sizes, volume, number = [], [], [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(ids)
            packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
            bounds = np.concatenate([[0], *sizes]).cumsum()
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                                               pa.array([bounds.astype(np.int64).tobytes()]), pa.array([packed])], ["block", "doc_ids", "bounds", "packed"])

        for part in text_slices(batches):
            ids.append(part.rows.column("doc_id"))
            texts.append(part.data.tobytes())
            sizes.append(np.diff(part.bounds))
            volume += len(part.data)
            if volume >= BLOCK_BYTES:
                yield block()
                ids, texts, sizes, volume, number = [], [], [], 0, number + 1
        if ids:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(gather, f"block long, doc_ids array<{kind}>, bounds binary, packed binary")


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.frombuffer(row["bounds"], np.int64)
    return np.frombuffer(pa.decompress(row["packed"], int(bounds[-1]), "zstd", asbytes=True) if bounds[-1] else b"", np.uint8), bounds


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while 2 * size <= span:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (span - size)], values[span - size:])


def segments(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """key, content hash, start, number of windows, and periodic, of each segment.

    None has more than length - gram + 1 windows. In a periodic one the key's string occurs again, so its
    own windows may be equal to each other.
    """
    span = length - gram + 1
    found: tuple[list, ...] = ([], [], [], [], [])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a < length:
            continue
        hashes, at = RangeHash(data[a:b]), np.arange(b - a - gram + 1, dtype=np.uint64)
        grams = hashes.of(at, at + np.uint64(gram))
        bits = np.uint64(len(at).bit_length())
        ranked = grams >> bits << bits
        low = np.uint64((1 << int(bits)) - 1)
        leftmost = (_sliding_minimum(ranked | at, span) & low).astype(np.int64)
        rightmost = (low - (_sliding_minimum(ranked | (low - at), span) & low)).astype(np.int64)
        key = grams[leftmost]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        periodic = np.minimum.reduceat(leftmost, first) != np.maximum.reduceat(rightmost, first)
        size = np.diff(np.append(first, len(key)))
        if (size > span).any():
            parts = -(-size // span)
            first = np.repeat(first, parts) + (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * span
            periodic = np.repeat(periodic, parts)
            size = np.diff(np.append(first, len(key)))
        for column, values in zip(found, (key[first], hashes.of(first, first + size + length - 1), first + a, size, periodic)):
            column.append(values)
    return tuple(np.concatenate(x) if x else np.zeros(0, kind) for x, kind in zip(found, (np.uint64, np.uint64, np.int64, np.int64, bool)))


def _segment_rows(blocks: DataFrame, length: int, gram: int) -> DataFrame:
    """Segments of all blocks; `place` holds the start in the block (from bit 16) and the number of windows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                key, content, start, count, periodic = segments(*_unpack(row), length, gram)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(np.full(len(key), row["block"])),
                                                  pa.array(start << 16 | count), pa.array(periodic)], ["key", "content", "block", "place", "periodic"])

    return blocks.select("block", "bounds", "packed").mapInArrow(find, "key long, content long, block long, place long, periodic boolean")


def _crowded_keys(shared: DataFrame, length: int) -> DataFrame:
    """Keys whose different segments have more than SHARD_BYTES together."""
    size = F.col("place").bitwiseAND(0xFFFF) + length
    different = shared.where("many").groupBy("key", "content").agg(F.max(size).alias("size"))
    return different.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > SHARD_BYTES).select("key")


def _crowded_windows(blocks: DataFrame, crowded: np.ndarray, length: int, gram: int) -> DataFrame:
    """Hash, block and start of every window that is filed under one of the keys `crowded`."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, bounds = _unpack(row)
                key, _, start, count, _ = segments(data, bounds, length, gram)
                own = np.isin(key.view(np.int64), crowded)
                start, count = start[own], count[own]
                begin = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays([pa.array(RangeHash(data).of(begin, begin + length).view(np.int64)), pa.array(np.full(len(begin), row["block"])), pa.array(begin)],
                                                 ["window", "block", "begin"])

    return blocks.select("block", "bounds", "packed").mapInArrow(find, "window long, block long, begin long")


def _repeated_windows(texts: list[bytes], often: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first and last of each run of windows that occur again in a shard. `often`: segments that occur more than once."""
    size = np.array([len(x) for x in texts]) + 1
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    start = np.cumsum(size) - size
    fresh = np.zeros(len(text), dtype=bool)
    fresh[start] = True
    order = suffix_array(text)
    enough = permuted_common_prefixes(text, order, fresh, length, int(size.max())) >= length
    again = enough.copy()
    again[order[:-1]] |= enough[order[1:]]
    segment = np.repeat(np.arange(len(size)), size)
    again |= often[segment]
    again &= np.arange(len(text)) + length < (start + size)[segment]
    edges = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    return segment[first], first - start[segment[first]], last - start[segment[first]]


def _sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sorts segments (in order of key) in shards of about SHARD_BYTES; one key's segments stay together."""
    waiting: list[pa.RecordBatch] = []
    volume = 0

    def settle(rows: pa.Table) -> pa.RecordBatch:
        segment, first, last = _repeated_windows(rows["text"].to_pylist(), rows["times"].to_numpy() > 1, length)
        found = rows.select(["key", "content"]).take(pa.array(segment)).combine_chunks()
        return pa.RecordBatch.from_arrays([found["key"].combine_chunks(), found["content"].combine_chunks(), pa.array(first), pa.array(last)], ["key", "content", "first", "last"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        volume += batch.column("text").nbytes
        if volume >= SHARD_BYTES:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            keys = rows["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut:
                yield settle(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
            volume = 0 if cut else volume
    if waiting:
        yield settle(pa.Table.from_batches(waiting).combine_chunks())


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = False) -> DataFrame:
    """Removes every byte covered by a string of `length` bytes that also starts anywhere else in `docs`.

    `docs` needs doc_id and text; other columns are ignored, and a null text is empty. Strings never cross
    documents and may overlap; all are judged on the full texts. Returns per row doc_id, n_bytes, spans
    (start and end of the removed runs, in bytes), kept_sha256 and, if `with_text`, the text that is left
    (characters cut in two are dropped). Repeated rows remove each other. An empty table gives an empty result.
    """
    blocks = written(text_blocks(docs), "repeat-blocks")
    found = _segment_rows(blocks, length, gram)
    size = F.sum(F.col("place").bitwiseAND(0xFFFF) + length)
    shared = (found.groupBy("key").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"), (size > SHARD_BYTES).alias("many"))
              .where("n > 1 or periodic").select("key", "many"))
    shared = written(found.drop("periodic").join(shared, "key"), "repeat-segments")
    crowded = written(_crowded_keys(shared, length), "repeat-crowded-keys")
    crowded_keys = crowded.toArrow()["key"].to_numpy()  # at most one for each SHARD_BYTES of segments
    if len(crowded_keys):
        shared = shared.join(F.broadcast(crowded), "key", "left_anti")
    different = shared.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(F.struct("block", "place")).alias("one"))
    wanted = different.select("key", "content", "times", "one.block", "one.place")

    def cut(block: pa.Table, places: pa.Table) -> pa.Table:
        if not block.num_rows or not places.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "content": pa.array([], pa.int64()), "times": pa.array([], pa.int64()), "text": pa.array([], pa.binary())})
        raw = _unpack(block.to_pylist()[0])[0].tobytes()
        place = places["place"].to_numpy()
        texts = [raw[a:a + n + length - 1] for a, n in zip((place >> 16).tolist(), (place & 0xFFFF).tolist())]
        return places.select(["key", "content", "times"]).append_column("text", pa.array(texts, pa.binary()))

    texts = (blocks.select("block", "bounds", "packed").groupBy("block").cogroup(wanted.groupBy("block"))
             .applyInArrow(cut, "key long, content long, times long, text binary"))
    again = (texts.repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: _sort_shards(batches, length), "key long, content long, first long, last long"))
    covered = shared.join(again, ["key", "content"]).select("block", (F.shiftright("place", 16) + F.col("first")).alias("begin"), (F.shiftright("place", 16) + F.col("last") + length).alias("end"))
    if len(crowded_keys):
        windows = written(_crowded_windows(blocks, crowded_keys, length, gram), "repeat-windows")
        repeated = written(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeat-window-counts")
        covered = covered.unionByName(windows.join(repeated, "window").select("block", "begin", (F.col("begin") + length).alias("end")))

    def remove(block: pa.Table, covered: pa.Table) -> pa.Table:
        row = block.select(["bounds", "packed"]).to_pylist()[0]
        data, bounds = _unpack(row)
        edges = np.bincount(covered["begin"].to_numpy(), minlength=len(data) + 1) - np.bincount(covered["end"].to_numpy(), minlength=len(data) + 1)
        gone = np.cumsum(edges)[:len(data)] > 0
        begins, ends = gone.copy(), gone.copy()
        joints = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        begins[1:] &= ~gone[:-1]
        ends[:-1] &= ~gone[1:]
        begins[joints], ends[joints - 1] = gone[joints], gone[joints - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        first = np.searchsorted(start, bounds)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        spans = pa.StructArray.from_arrays([pa.array(start - bounds[doc]), pa.array(stop - bounds[doc])], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
        kept = data[~gone].tobytes()
        parts = [kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
        columns = {"doc_id": block["doc_ids"].combine_chunks().flatten(), "n_bytes": pa.array(np.diff(bounds)), "spans": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans),
                   "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string())}
        if with_text:
            columns["text"] = pa.array([x.decode("utf-8", "ignore") for x in parts], pa.string())
        return pa.table(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string" + ", text string" * with_text
    return blocks.groupBy("block").cogroup(covered.groupBy("block")).applyInArrow(remove, schema)
