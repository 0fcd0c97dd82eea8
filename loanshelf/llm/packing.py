"""Packing documents into fixed-length training sequences with little padding.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are dealt at random into
groups of a few thousand, and each group is packed on its own by first-fit decreasing: longest piece
first, each into the first sequence with room for it, found in a tournament tree over the free space
of the sequences. Groups are independent, so the work spreads over any number of machines.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanshelf.llm.text import RangeHash, Words, lower_ascii, text_slices, words
from loanshelf.session import checkpoint_root

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 4096
CACHED_WORDS = 1_000_000


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a tokenizer as JSON text; `folder` defaults to $TOKENIZER_DIR. A few MB, sent to every task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True


def split_full_stops(data: np.ndarray, found: Words) -> Words:
    """Make a single `.` or `,` that closes a word after an ASCII letter or digit a word of its own.

    The tokenizer starts a new token there too, so ids stay the same and far fewer distinct words remain.
    """
    last = data[found.end - 1]
    cut = ((last == 46) | (last == 44)) & (found.end - found.start > 1)
    cut &= _ENDS_WORD[data[found.end - 2]]
    extra = np.cumsum(cut)
    at = np.arange(len(cut)) + extra - cut
    start, end = np.empty(len(cut) + cut.sum(), dtype=np.int64), np.empty(len(cut) + cut.sum(), dtype=np.int64)
    start[at], end[at] = found.start, found.end - cut
    start[at[cut] + 1], end[at[cut] + 1] = found.end[cut] - 1, found.end[cut]
    doc = np.repeat(found.doc, 1 + cut)
    return Words(start, end, doc, np.concatenate([[0], extra])[found.bounds] + found.bounds)


class WordTokens:
    """Token ids of white-space separated words, each distinct word tokenised once while it stays cached."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(0x80, 0x100) if chr(i).isalpha()]
        self.latin = {ord(x): byte_level.pre_tokenize_str(x)[0][0] for x in letters}
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        """Words of lower-case Latin letters go straight to the merge model, which is all that the tokenizer does to them."""
        model, latin = self.tokenizer.model, self.latin
        plain = [x.isalpha() and x.islower() and max(x) <= "\xff" for x in texts]
        rest = iter(self.tokenizer.encode_batch_fast([x for x, p in zip(texts, plain) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(x if x.isascii() else x.translate(latin))] if p else next(rest).ids
                for x, p in zip(texts, plain)]

    def _learn(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]
        found = self._tokenize(texts)
        count = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(count.sum()))
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.ids = np.concatenate([self.ids, flat])
        self.keys = keys[order]

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a slice, each closed by `end_id`, and the bounds of the documents in them."""
        if b"<|" not in data.tobytes():  # special tokens are matched before letters are lower-cased
            data = lower_ascii(data)
        found = split_full_stops(data, words(data, bounds))
        keys, inverse = np.unique(RangeHash(data).of(found.start, found.end), return_inverse=True)
        if len(self.keys) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            example = np.empty(len(keys), dtype=np.int64)
            example[inverse] = np.arange(len(inverse))
            example = example[new]
            self._learn(data, keys[new], found.start[example], found.end[example])
            at = np.searchsorted(self.keys, keys)
        count, first = self.count[at][inverse], self.first[at][inverse]
        docs = len(bounds) - 1
        sizes = np.concatenate([[0], np.cumsum(count)])
        doc_bounds = np.concatenate([[0], np.cumsum(np.diff(sizes[found.bounds]) + 1)])
        ids = np.empty(doc_bounds[-1], dtype=np.uint32)
        inner = np.ones(len(ids), dtype=bool)
        inner[doc_bounds[1:] - 1] = False
        ids[doc_bounds[1:] - 1] = end_id
        ids[inner] = self.ids[np.repeat(first - sizes[:-1], count) + np.arange(sizes[-1])]
        assert len(doc_bounds) == docs + 1
        return ids, doc_bounds


_cached: dict[int, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, sequence_tokens: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most `sequence_tokens` ids.

    `docs` needs `doc_id` and `text`; other columns are ignored, and a null text is an empty one (its
    only id is `end_id`). Returns per piece doc_id, start (ids of the document before it), length,
    ids_crc32 (of the little-endian 32-bit ids), doc_tokens and, if `with_ids`, the ids themselves.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(tokenizer.encode())
        if key not in _cached:
            _cached[key] = WordTokens(tokenizer)
        for part in text_slices(batches):
            ids, bounds = _cached[key].encode(part.data, part.bounds, end_id)
            size = np.diff(bounds)
            cuts = -(-size // sequence_tokens)
            doc = np.repeat(np.arange(len(size)), cuts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * sequence_tokens
            length = np.minimum(size[doc] - start, sequence_tokens)
            first = bounds[doc] + start
            view = memoryview(ids.astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            columns = {"doc_id": part.rows.column("doc_id").take(pa.array(doc)), "start": pa.array(start),
                       "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": pa.array(size[doc])}
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, given longest first. The tree holds in each node the most room of any bin below it."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to pieces with a `length` of 1 to `capacity`; all other columns stay.

    The pieces are written once to the shared checkpoint folder, since their number sets the number of
    groups. Equal pieces are packed like any others. An empty table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_pylist(), capacity)
        sequence = (np.int64(table["packing_group"][0].as_py()) << 32) + np.array(bins, dtype=np.int64)
        return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets, pa.int64()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int")
    return (pieces.withColumn("packing_group", group).groupBy("packing_group")
            .applyInArrow(pack, f"{kinds}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Token pieces of all documents with their place in the training sequences."""
    return pack_pieces(token_pieces(docs, tokenizer, with_ids=with_ids))
