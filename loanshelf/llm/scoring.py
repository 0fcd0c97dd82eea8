"""Text probabilities from a Katz back-off model counted over a whole corpus.

The model is recursive: a word that was seen after the one before it has its discounted share of that
history; otherwise the history's back-off weight times the word's own discounted share; a word never
seen has the chance left over for new words. Discounts are Good-Turing estimates, and back-off weights
make every distribution sum to one.

Documents are grouped into blocks of some MB. A block asks for each of its distinct words and word
pairs once, so a word that fills the corpus is one row per block. The count tables are partitioned by
hash, each partition sums what all blocks know about its keys, and answers every block in the order in
which it asked. Back-off weights are summed by history in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from loanshelf.llm.text import RangeHash, ascending, lower_ascii, mix, numbered, text_slices, words
from loanshelf.session import written

BLOCK_BYTES = 16 << 20
PARTITION_KEYS = 1_000_000
LARGEST_DISCOUNTED = 5
LARGE_COUNT_SHARE = 0.999
"""Share that counts above LARGEST_DISCOUNTED keep, so that every history has something left for new words."""

_END, _BEGIN = np.uint64(1), np.uint64(2)


def good_turing_discounts(found: list[int]) -> np.ndarray:
    """Factor for each count 0..k+1 (the last for all larger ones), from the numbers of keys that occur 1..k+1 times."""
    n = np.array([0, *found], dtype=float)
    k = len(found) - 1
    factors = np.ones(k + 2)
    factors[k + 1] = LARGE_COUNT_SHARE
    for r in range(1, k + 1):
        spill = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        value = ((r + 1) * n[r + 1] / (r * n[r]) - spill) / (1 - spill) if n[r] and spill != 1 else 0.0
        factors[r] = value if 0 < value < 1 else (r - 0.5) / r  # too few keys for an estimate
    return factors


def _bytes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Rows of about BLOCK_BYTES of text: document ids, which of them are held out, their sizes, the words and the tokens."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, sizes, hashes, volume, number = [], [], [], [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            vocabulary, tokens = numbered(np.concatenate(hashes))
            order, rank = ascending(vocabulary)
            doc_ids = pa.concat_arrays(ids)
            whole = pa.array([0, len(doc_ids)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.ListArray.from_arrays(whole, doc_ids), pa.array([_bytes(np.concatenate(held))]), pa.array([_bytes(np.concatenate(sizes))]),
                pa.array([_bytes(vocabulary[order])]), pa.array([_bytes(rank[tokens].astype(np.int32))])], ["block", "doc_ids", "held", "sizes", "vocabulary", "tokens"])

        for part in text_slices(batches):
            data = lower_ascii(part.data)
            found = words(data, part.bounds)
            tokens = np.full(len(found.start) + len(part), _END, dtype=np.uint64)
            tokens[np.arange(len(found.start)) + found.doc] = RangeHash(data).of(found.start, found.end)
            hashes.append(tokens)
            ids.append(part.rows.column("doc_id"))
            held.append(part.rows.column("held").to_numpy(zero_copy_only=False).astype(np.uint8))
            sizes.append((np.diff(found.bounds) + 1).astype(np.int32))
            volume += len(data)
            if volume >= BLOCK_BYTES:
                yield block()
                ids, held, sizes, hashes, volume, number = [], [], [], [], 0, number + 1
        if ids:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out.alias("held"), "text").mapInArrow(
        encode, f"block long, doc_ids array<{kind}>, held binary, sizes binary, vocabulary binary, tokens binary")


class Block:
    """One block's tokens with their distinct words and word pairs, both in ascending order of hash."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.held = np.frombuffer(row["held"], np.uint8).astype(bool)
        self.sizes = np.frombuffer(row["sizes"], np.int32)
        self.words = np.frombuffer(row["vocabulary"], np.uint64)
        self.word = np.frombuffer(row["tokens"], np.int32).astype(np.int64)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        histories = np.append(self.words, _BEGIN)
        self.before = np.concatenate([[0], self.word[:-1]])
        self.before[np.cumsum(self.sizes) - self.sizes] = len(self.words)
        pairs, pair = numbered(self.before * len(histories) + self.word)
        before, word = np.divmod(pairs, len(histories))
        keys = mix(histories[before] * np.uint64(3) + mix(self.words[word]))
        order, rank = ascending(keys)
        self.histories, self.pairs, self.pair, self.pair_before, self.pair_word = histories, keys[order], rank[pair], before[order], word[order]
        self.learn = ~self.held[self.doc]


def portions(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Bounds in ascending keys of the equal hash ranges that partitions hold."""
    splits = np.array([(i << 64) // partitions for i in range(1, partitions)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, splits), [len(keys)]])


def ask_counts(table: DataFrame, word_partitions: int, pair_partitions: int) -> DataFrame:
    """Each block's distinct words and pairs with their counts in documents to learn from, cut by partition."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, rows = Block(row), []
                for first, partitions, keys, use in ((0, word_partitions, block.words, block.word), (word_partitions, pair_partitions, block.pairs, block.pair)):
                    counts = np.bincount(use[block.learn], minlength=len(keys)).astype(np.uint32)
                    cuts = portions(keys, partitions)
                    rows += [{"part": first + i, "block": block.number, "keys": _bytes(keys[a:b]), "counts": _bytes(counts[a:b])}
                             for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return table.drop("doc_ids").mapInArrow(ask, "part int, block long, keys binary, counts binary")


def answer_counts(table: pa.Table) -> pa.Table:
    """Totals over all blocks for one partition of the count tables, for each block in its own order.

    `first` marks the keys for which the block is the first of those that hold them. `found` (in the first
    row) has the number of distinct keys, their total, and how many occur 1, 2, ... times.
    """
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
    owner = np.zeros(len(at), dtype=np.uint8)
    owner[first] = 1
    ends = np.cumsum([len(x) for x in keys])[:-1]
    found = [int((totals > 0).sum()), int(totals.sum()), *(int((totals == i).sum()) for i in range(1, LARGEST_DISCOUNTED + 2))]
    return pa.table({"part": table["part"].cast(pa.int32()), "block": table["block"], "totals": [_bytes(x) for x in np.split(totals[at], ends)],
                     "first": [_bytes(np.packbits(x)) for x in np.split(owner, ends)], "found": pa.array([found] + [None] * (len(keys) - 1), pa.list_(pa.int64()))})


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text of `docs` (doc_id, text; other columns are ignored).

    The model learns from rows where `held_out` (an expression over `docs`) is false; null counts as false.
    Words are lower-cased for A-Z and separated by white space; each text ends with one end token, so a null
    or empty text has one token. Returns doc_id, held_out, n_tokens, n_known (tokens of known words),
    train_tokens, base_score (single words with one added to each count) and score. With nothing to learn
    from, every token counts as new and both scores are 0. Repeated rows are scored one by one.
    """
    table = written(blocks(docs, F.coalesce(held_out, F.lit(False))), "scoring-blocks")
    asked = table.agg(F.sum(F.octet_length("vocabulary")), F.sum(F.octet_length("tokens"))).first()
    word_parts, pair_parts = (max(1, -(-(x or 0) // (width * PARTITION_KEYS))) for x, width in zip(asked, (8, 4)))
    answers = written(ask_counts(table, word_parts, pair_parts).groupBy("part").applyInArrow(
        answer_counts, "part int, block long, totals binary, first binary, found array<long>"), "scoring-counts")
    sums = [F.sum(F.col("found")[i]).alias(f"s{i}") for i in range(LARGEST_DISCOUNTED + 3)]
    found = {bool(r[0]): [x or 0 for x in r[1:]] for r in answers.where("found is not null").groupBy(F.col("part") >= word_parts).agg(*sums).collect()}
    empty = [0] * (LARGEST_DISCOUNTED + 3)
    (distinct, tokens, *singles), (_, _, *pairs) = found.get(False, empty), found.get(True, empty)
    word_factor, pair_factor = good_turing_discounts(singles), good_turing_discounts(pairs)
    largest = LARGEST_DISCOUNTED + 1
    kept = sum(word_factor[i] * i * singles[i - 1] for i in range(1, largest))
    kept += word_factor[largest] * (tokens - sum(i * singles[i - 1] for i in range(1, largest)))
    new_word = 1 - kept / tokens if tokens else 1.0

    def score(encoded: pa.Table, replies: pa.Table) -> pa.Table:
        row = encoded.to_pylist()[0]
        block, replies = Block(row), replies.sort_by("part").to_pylist()
        word_replies, pair_replies = replies[:word_parts], replies[word_parts:]
        count = np.concatenate([np.frombuffer(x["totals"], np.int64) for x in word_replies])
        pair_count = np.concatenate([np.frombuffer(x["totals"], np.int64) for x in pair_replies])
        first = np.concatenate([np.unpackbits(np.frombuffer(x["first"], np.uint8), count=len(x["totals"]) // 8) for x in pair_replies]).astype(bool)
        chance = np.where(count > 0, word_factor[np.minimum(count, largest)] * count / max(tokens, 1), new_word)
        begun = count[np.searchsorted(block.words, _END)]  # as many texts begin as end
        history = np.append(count, begun)
        share = pair_factor[np.minimum(pair_count, largest)] * pair_count / np.maximum(history[block.pair_before], 1)
        logs = np.log10(np.where(pair_count > 0, share, chance[block.pair_word]))
        docs, per_doc = len(block.sizes), lambda x: np.bincount(block.doc, x, len(block.sizes))
        result = pa.StructArray.from_arrays([encoded["doc_ids"].combine_chunks().flatten(), pa.array(block.held), pa.array(block.sizes.astype(np.int64)),
                                             pa.array(per_doc((count > 0)[block.word]).astype(np.int64)), pa.array(per_doc(np.log10((count + 1) / (tokens + distinct + 1))[block.word])),
                                             pa.array(per_doc(logs[block.pair]))], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
        mine = first & (pair_count > 0)
        histories = len(block.histories)
        seen, covered = (np.bincount(block.pair_before[mine], x[mine], histories) for x in (share, chance[block.pair_word]))
        back = (pair_count == 0)[block.pair] & (history[block.before] > 0)
        ask = np.unique(block.before[back] * docs + block.doc[back], return_counts=True)
        ask_history, ask_doc = np.divmod(ask[0], docs)
        order = np.argsort(block.histories)
        keys, seen, covered = block.histories[order], seen[order], covered[order]
        rank = np.empty(histories, dtype=np.int64)
        rank[order] = np.arange(histories)
        by_rank = np.argsort(rank[ask_history], kind="stable")
        ask_key, ask_doc, ask_times = block.histories[ask_history][by_rank], ask_doc[by_rank], ask[1][by_rank]
        rows = {"part": [-1], "docs": pa.ListArray.from_arrays(pa.array([0, docs], pa.int32()), result), "sums": [None], "asks": [None]}
        ours, asks = portions(keys, word_parts), portions(ask_key, word_parts)
        for i in range(word_parts):
            a, b, c, d = ours[i], ours[i + 1], asks[i], asks[i + 1]
            known = np.flatnonzero(covered[a:b] > 0) + a
            rows["part"].append(i)
            rows["sums"].append(_bytes(np.stack([keys[known], seen[known].view(np.uint64), covered[known].view(np.uint64)])))
            rows["asks"].append(_bytes(np.stack([ask_key[c:d], ask_doc[c:d].astype(np.uint64), ask_times[c:d].astype(np.uint64)])))
        rows["docs"] = pa.concat_arrays([rows["docs"], pa.nulls(word_parts, rows["docs"].type)])
        return pa.table({"part": pa.array(rows["part"], pa.int32()), "block": pa.array([block.number] * (word_parts + 1)), "docs": rows["docs"],
                         "sums": pa.array(rows["sums"], pa.binary()), "asks": pa.array(rows["asks"], pa.binary())})

    def back_off(table: pa.Table) -> pa.Table:
        stacked = lambda name: [np.frombuffer(x, np.uint64).reshape(3, -1) for x in table[name].to_pylist()]
        keys, seen, covered = np.concatenate(stacked("sums"), axis=1)
        histories, at = np.unique(keys, return_inverse=True)
        seen, covered = (np.bincount(at, x.view(np.float64), len(histories)) for x in (seen, covered))
        weight = np.log10((1 - seen) / (1 - covered))
        rows = []
        for key, doc, times in stacked("asks"):
            value = weight[np.searchsorted(histories, key)] * times if len(histories) else np.zeros(len(key))
            asked, at = np.unique(doc, return_inverse=True)
            rows.append((_bytes(asked.astype(np.int32)), _bytes(np.bincount(at, value, len(asked)))))
        return pa.table({"part": table["part"].cast(pa.int32()), "block": table["block"], "at": pa.array([x[0] for x in rows], pa.binary()), "value": pa.array([x[1] for x in rows], pa.binary())})

    def add_weights(scored: pa.Table, weights: pa.Table) -> pa.Table:
        rows = scored["docs"].combine_chunks().flatten()
        score = rows.field("score").to_numpy().copy()
        for row in weights.sort_by("part").to_pylist():
            score[np.frombuffer(row["at"], np.int32)] += np.frombuffer(row["value"], np.float64)
        return pa.table({**{k: rows.field(k) for k in ["doc_id", "held_out", "n_tokens", "n_known"]}, "train_tokens": pa.array(np.full(len(rows), tokens, dtype=np.int64)),
                         "base_score": rows.field("base_score"), "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    entry = f"struct<doc_id: {kind}, held_out: boolean, n_tokens: bigint, n_known: bigint, base_score: double, score: double>"
    scored = written(table.groupBy("block").cogroup(answers.drop("found").groupBy("block")).applyInArrow(
        score, f"part int, block long, docs array<{entry}>, sums binary, asks binary"), "scoring-histories")
    weights = scored.where("part >= 0").select("part", "block", "sums", "asks").groupBy("part").applyInArrow(back_off, "part int, block long, at binary, value binary")
    return scored.where("part = -1").select("block", "docs").groupBy("block").cogroup(weights.where("octet_length(at) > 0").groupBy("block")).applyInArrow(
        add_weights, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
