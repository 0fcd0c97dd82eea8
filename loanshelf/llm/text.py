"""Vectorised word and hash helpers for Arrow text columns.

Texts are handled as UTF-8 bytes in numpy arrays: a batch of documents is one byte buffer with
document offsets, and words are (start, end) offsets into it. Batches are cut into slices of a few
MB, so memory stays bounded however many or long the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[32, *range(9, 14)]] = False
"""Word bytes when words are separated by ASCII white space only."""

ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
"""Word bytes of lower-cased text when words are ASCII letters and digits and all other characters beyond ASCII."""

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct integers in no certain order, and the place of each value among them. Nothing is sorted."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def ascending(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and the place of each key in it."""
    order = np.argsort(keys)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return order, rank


def packed(values: np.ndarray) -> bytes:
    """Integers from 0 on, compressed: first the lowest byte of all, then the next."""
    values = np.ascontiguousarray(values, dtype="<u8")
    if not len(values):
        return b""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(8, "little") + bytes([width]) + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The integers that `packed` was given, as unsigned 64-bit ones."""
    if not data:
        return np.zeros(0, dtype=np.uint64)
    size, width = int.from_bytes(data[:8], "little"), data[8]
    values = np.zeros((size, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(pa.decompress(data[9:], size * width, codec="zstd"), np.uint8).reshape(width, size).T
    return values.view("<u8").ravel()


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


class RangeHash:
    """64-bit hashes of any byte ranges of a buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Texts:
    """A slice of documents: its rows, one byte buffer, and where each document begins and ends in it."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice: byte offsets, the document of each, and the first word of each document (plus the end)."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut Arrow batches into slices of about `slice_bytes` of text; a longer document is a slice of its own. Null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + texts.offset + 1)[texts.offset:]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1)
            stop = min(stop, len(texts))
            yield Texts(batch.slice(at, stop - at), data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at])
            at = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A-Z of UTF-8 bytes."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = SPACE_SEPARATED) -> Words:
    """Maximal runs of word bytes inside each document."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joints = bounds[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    touching = joints[inside[joints] & inside[joints + 1]]
    opens[touching] = closes[touching] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(start, bounds)
    first[-1] = len(start)
    return Words(start, end, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)
