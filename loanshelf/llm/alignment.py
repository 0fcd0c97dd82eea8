"""Alignment of the tokens of two tokenizers over the same texts, and which tokens stand for each other.

Two tokenizations of a text agree at byte offsets where tokens of both end; these cut the tokens into groups.
Character offsets (from the first tokenizer) and piece spans (from the second) give those ends directly in plain
text. Where a character takes several bytes, tokens can end inside it, and byte-fallback pieces always do; there
the ends come from the decoded bytes of the tokens.

Neither tokenizer joins letters across a single space, so the text between two such spaces is aligned once for
all its occurrences. Each task packs its documents into parts. A part lists every pair of linked tokens once,
with its number of links, so what is counted over the corpus is far smaller than the text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from loanshelf.llm.text import RangeHash, text_slices, words
from loanshelf.session import written

PART_BYTES = 4 << 20
CACHED_STRETCHES = 500_000

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[255] = False  # in no UTF-8 text; marks the spaces to cut at
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_LATIN = 0xC3  # leads the two bytes of U+00C0 to U+00FF


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentencepiece model file; `folder` defaults to $TOKENIZER_DIR. Under a MB, sent to every task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def separable(definition: str) -> bool:
    """Whether a tokenizer (as JSON text) splits texts before spaces by the usual byte-level rule and changes nothing else."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    return parts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]


class Aligner:
    """Aligned tokens of stretches of text, each different one worked out once while it stays cached."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        size = self.first.get_vocab_size()
        self.first_bytes = [bytes(letters[x] for x in self.first.id_to_token(i)) if i not in self.first.get_added_tokens_decoder() else b"" for i in range(size)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        joined = any("▁" in x.lstrip("▁") for x in pieces)
        self.cuts = separable(definition) and not joined and self.second.normalize("a  ﬁ ") == "▁a▁▁ﬁ▁"
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.numbers = np.zeros((5, 0), np.int64)  # tokens of both, groups, whether the text came back, and the first link
        self.links = np.zeros(0, np.int64)
        self.texts = np.zeros(0, object)

    def align(self, texts: list[str]) -> Iterator[tuple[bool, list[int], list[int], list[tuple[int, int]]]]:
        """For each text after a space: whether both tokenizers give its bytes back, their ids, and how many ids of each end every group."""
        spans = self.second.encode(texts, return_type="proto")
        for text, one, two in zip(texts, self.first.encode_batch([" " + x for x in texts], add_special_tokens=False), spans):
            ids, other = one.ids, [(p.id, p.end) for p in two.pieces]
            other_ids = [i for i, _ in other]
            left, right = [self.first_bytes[i] for i in ids], [self.second_bytes[i] for i in other_ids]
            raw = b" " + text.encode()
            if b"".join(left) != raw or b"".join(right) != raw:
                yield False, [], [], []
                continue
            if len(raw) == len(text) + 1:
                ends, other_ends = [end for _, end in one.offsets], [end + 1 for _, end in other]
            else:
                ends, other_ends = accumulate(map(len, left)), accumulate(map(len, right))
            place = {end: i for i, end in enumerate(ends, 1)}
            yield True, ids, other_ids, [(place[end], i) for i, end in enumerate(other_ends, 1) if end in place]

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        numbers, links, groups = [], [], []
        for whole, ids, other, cuts in self.align(texts):
            a = b = 0
            parts = []
            for c, d in cuts:
                parts.append(f"{','.join(map(str, ids[a:c]))}|{','.join(map(str, other[b:d]))}")
                links.append(ids[c - 1] << 32 | other[d - 1])
                a, b = c, d
            numbers.append((len(ids), len(other), len(cuts), whole, len(self.links) + len(links) - len(cuts)))
            groups.append(";".join(parts))
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.numbers = np.concatenate([self.numbers, np.array(numbers, np.int64).T], axis=1)[:, order]
        self.texts = np.concatenate([self.texts, np.array(groups, object)])[order]
        self.links = np.concatenate([self.links, np.array(links, np.int64)])

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cached place of every stretch of the documents of a slice, and the first stretch of each document (plus the end)."""
        if self.cuts:
            solid = np.concatenate([[False], _SOLID[data], [False]])
            before, after = solid[:-2].copy(), solid[2:] | np.append(data[1:] == _LATIN, False)
            before[2:] |= data[:-2] == _LATIN
            cut = (data == 32) & before & after
            inner = bounds[(bounds > 0) & (bounds < len(data))]
            cut[inner] = cut[inner - 1] = False
            data = np.where(cut, np.uint8(255), data)
        found = words(data, bounds, _BETWEEN)
        keys, example = np.unique(RangeHash(data).of(found.start, found.end), return_index=True)
        if len(self.keys) > CACHED_STRETCHES:
            self.clear()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            raw, example = data.tobytes(), example[new]
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(found.start[example].tolist(), found.end[example].tolist())])
        return np.searchsorted(self.keys, RangeHash(data).of(found.start, found.end)), found.bounds


_cached: dict[str, Aligner] = {}

_PART = ("part long, doc_ids array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
         "pairs array<long>, links array<long>, used binary")


def _parts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Documents by parts of about PART_BYTES: their counts and group digests, the pairs linked in them with the number
    of links, and `used` (compressed document, pair and links of each pair of a document)."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hashlib.sha256(shared.value[0].encode() + shared.value[1]).hexdigest()
        if name not in _cached:
            _cached[name] = Aligner(*shared.value)
        aligner, number = _cached[name], TaskContext.get().partitionId() << 32
        for part in text_slices(batches, slice_bytes=PART_BYTES):
            at, bounds = aligner.stretches(part.data, part.bounds)
            n_a, n_b, n_groups, whole, first = aligner.numbers[:, at]
            broken = np.diff(np.concatenate([[0], np.cumsum(1 - whole)])[bounds]) > 0
            doc = np.repeat(np.arange(len(part)), np.diff(bounds))
            counts = [np.where(broken, 0, np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])) for x in (n_a, n_b, n_groups)]
            groups = aligner.texts[at].tolist()
            digests = ["" if none else hashlib.sha256(";".join(groups[a:b]).encode()).hexdigest()
                       for none, a, b in zip((broken | (np.diff(bounds) == 0)).tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]
            times = np.where(broken[doc], 0, n_groups)
            links = aligner.links[np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())]
            pairs, pair = np.unique(links, return_inverse=True)
            used, links = np.unique(np.repeat(doc, times) * max(len(pairs), 1) + pair, return_counts=True)
            doc, pair = np.divmod(used, max(len(pairs), 1))
            packed = np.stack([np.diff(doc, prepend=0), pair, links]).astype(np.uint32).tobytes()
            lists = [part.rows.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array(pairs, pa.int64()), pa.array(np.bincount(pair, links, len(pairs)).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                 pa.array([len(packed).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True)], pa.binary())],
                ["part", "doc_ids", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links", "used"])
            number += 1

    return docs.select("doc_id", "text").mapInArrow(compute, _PART.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def _pair_counts(parts: DataFrame) -> DataFrame:
    """pair, links (over all texts) and best (no other token of the first tokenizer is linked more often with the second's)."""
    counted = parts.select(F.explode(F.arrays_zip("pairs", "links")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.links").alias("links"))
    return counted.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))


def token_links(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How often each token of the first tokenizer ends where one of the second does: a, b, links, best (see :func:`align_tokens`)."""
    return _pair_counts(_parts(docs, definition, model)).select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "links", "best")


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer (JSON text) and a sentencepiece model over all texts.

    Both see each text after one space, and read the strings of special tokens as plain text. `docs` needs
    doc_id and text; other columns are ignored. Texts that are null or empty, or whose bytes one of the
    tokenizers doesn't give back, have no tokens. Texts of any length are aligned whole.

    Returns per row doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that end together), n_best
    (links whose pair is, over all texts, the most frequent for its second token, ties included), count_sum (the
    frequency of its pair over all texts, summed over the links) and groups_sha256 (of the ids, as
    `a1,a2|b1;a3|b2`; empty without tokens). Repeated rows count again. An empty table gives an empty result.
    """
    parts = written(_parts(docs, definition, model), "aligned-parts")
    looked = (parts.select(F.col("part").alias("owner"), F.posexplode("pairs").alias("at", "pair"))
              .join(_pair_counts(parts), "pair").select("owner", "at", "links", "best"))

    def judge(part: pa.Table, looked: pa.Table) -> pa.Table:
        row = part.combine_chunks()
        looked = looked.sort_by("at")
        links, best = looked["links"].to_numpy(), looked["best"].to_numpy()
        packed = row["used"][0].as_py()
        size = int.from_bytes(packed[:8], "little")
        step, pair, times = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b"", np.uint32).reshape(3, -1).astype(np.int64)
        doc, docs = np.cumsum(step), len(row["doc_ids"][0])
        total, most = np.zeros(docs, np.int64), np.zeros(docs, np.int64)
        np.add.at(total, doc, times * links[pair])
        np.add.at(most, doc, times * best[pair])
        lists = {c: row[c].chunk(0).flatten() for c in ("doc_ids", "n_a", "n_b", "n_groups", "groups_sha256")}
        return pa.table({"doc_id": lists["doc_ids"], "n_a": lists["n_a"], "n_b": lists["n_b"], "n_groups": lists["n_groups"], "n_links": lists["n_groups"],
                         "n_best": pa.array(most), "count_sum": pa.array(total), "groups_sha256": lists["groups_sha256"]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return parts.drop("pairs", "links").groupBy("part").cogroup(looked.groupBy("owner")).applyInArrow(
        judge, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
