"""Quality rules: text statistics and perplexity bands of a Kneser-Ney language model.

The model is an interpolated bigram model with modified Kneser-Ney discounts, one for each language,
counted over all documents labelled as good. A document is rejected when its perplexity lies outside the
band of its language: far above it for noise, far below it for repetition. Documents whose language is
unknown or has no good documents are scored by every model and judged by the one that fits them best.

The counts are never in one place. Documents are grouped into blocks, which ask partitions of the words, then
of the word pairs, then of the words again for what all blocks know about them. A word that no other block
holds needs no question, nor do its pairs. The block that is the first to hold a pair adds it to the sums of
its two words. The blocks are stored once, by number, and only questions and answers move; both are packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from loanshelf.llm import scoring
from loanshelf.llm.text import RangeHash, Texts, Words, ascending, lower_ascii, mix, numbered, packed, text_slices, unpacked, words
from loanshelf.session import bucketed, freed_shuffles, written

BLOCK_BYTES = 8 << 20
BAND_SHARE = 0.995
BAND_MARGIN = 0.15

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[*b"#*$%&|<>"]] = True
_END = np.uint64(1)
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MARKS, _WORDS, _PAIRS, _SUMS = range(4)
_MESSAGE = "step int, part int, block long, data array<binary>, found array<array<long>>"


def _per_document(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), dtype=bool)


def text_statistics(part: Texts, found: Words) -> dict[str, np.ndarray]:
    """Exact counts for each document of a slice."""
    data, bounds = part.data, part.bounds
    hashes = RangeHash(data)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[found.start] += 1
    np.subtract.at(inside, found.end, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1][np.diff(bounds) > 0])
    breaks = breaks[breaks < len(data)]
    ends = np.append(breaks[1:], len(data))[:len(breaks)]
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    doc = np.searchsorted(bounds, breaks, side="right") - 1
    worded = np.searchsorted(found.start, ends) > np.searchsorted(found.start, breaks)
    lines = mix(hashes.of(breaks[worded], ends[worded]) + doc[worded].astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    duplicate = np.ones(len(lines), dtype=np.int64)
    duplicate[first] = 0
    word = hashes.of(found.start, found.end)
    covered = np.zeros(len(word), dtype=bool)
    if len(word) > 2:
        triples = np.flatnonzero(found.doc[2:] == found.doc[:-2])
        key = mix(mix(word[triples] * np.uint64(3) + word[triples + 1]) * np.uint64(5) + word[triples + 2] + found.doc[triples].astype(np.uint64))
        hit = triples[_repeated(key)]
        for i in range(3):
            covered[hit + i] = True
    return {"n_words": np.diff(found.bounds), "word_chars": _per_document(inside & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": _per_document(_SYMBOLS[data], bounds),
            "n_dup_lines": np.bincount(doc[worded], duplicate, len(part)).astype(np.int64), "n_repeat_words": _per_document(covered, found.bounds)}


def _blocks(docs: DataFrame) -> DataFrame:
    """Rows of about BLOCK_BYTES of text: the documents with their statistics, their sizes, words and tokens, as `_Block` reads them.

    `docs` has doc_id, lang, model, choice, spoken (a number for `model`) and text. Equal words of two languages differ.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sizes, hashes, volume, number = [], [], [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            vocabulary, tokens = numbered(np.concatenate(hashes))
            times = np.bincount(tokens)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order))
            coded = np.where(times[tokens] > 1, rank[tokens] + 1, 0)  # words that occur once follow in the order of the text
            members = pa.concat_arrays(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members), pa.array([len(vocabulary)]), pa.array([len(tokens)]),
                 *(pa.array([x]) for x in (packed(np.concatenate(sizes)), vocabulary[order].tobytes(), packed(coded)))],
                ["block", "docs", "n_distinct", "n_tokens", "sizes", "vocabulary", "tokens"])

        for part in text_slices(batches):
            found = words(part.data, part.bounds)
            size = np.diff(found.bounds) + 1
            tokens = np.full(len(found.start) + len(part), _END, dtype=np.uint64)
            tokens[np.arange(len(found.start)) + found.doc] = RangeHash(lower_ascii(part.data)).of(found.start, found.end)
            spoken = part.rows.column("spoken").to_numpy().astype(np.uint64)
            hashes.append(mix(tokens + np.repeat(mix(spoken), size)))
            sizes.append(size)
            measured = text_statistics(part, found)
            rows.append(pa.StructArray.from_arrays([*(part.rows.column(k) for k in given), *(pa.array(measured[k].astype(np.int64)) for k in _STATISTICS)], [*given, *_STATISTICS]))
            volume += len(part.data)
            if volume >= BLOCK_BYTES:
                yield block()
                rows, sizes, hashes, volume, number = [], [], [], 0, number + 1
        if rows:
            yield block()

    given = ["doc_id", "lang", "model", "choice", "spoken"]
    entry = ", ".join(f"{k}: {docs.schema[k].dataType.simpleString()}" for k in given) + "".join(f", {k}: bigint" for k in _STATISTICS)
    return docs.select(*given, "text").mapInArrow(
        encode, f"block long, docs array<struct<{entry}>>, n_distinct long, n_tokens long, sizes binary, vocabulary binary, tokens binary")


def _message(step: int, parts: list[int], blocks: list[int], data: list[list[bytes]], found: list[list[list[int]]]) -> pa.Table:
    return pa.table({"step": pa.array([step] * len(parts), pa.int32()), "part": pa.array(parts, pa.int32()), "block": pa.array(blocks, pa.int64()),
                     "data": pa.array(data, pa.list_(pa.binary())), "found": pa.array(found, pa.list_(pa.list_(pa.int64())))})


class _Block:
    """One block's tokens and distinct words (in ascending order of hash), with what the answers so far say about them.

    `number` is -1 for words that no other block shares with good documents; `count` is how often good documents have a word.
    """

    def __init__(self, encoded: pa.Table, answers: pa.Table, word_parts: int):
        row = encoded.select(["block", "sizes", "vocabulary", "tokens"]).to_pylist()[0]
        self.id, self.sizes = row["block"], unpacked(row["sizes"]).astype(np.int64)
        self.answers = {step: [] for step in range(4)}
        for x in answers.select(["step", "part", "data"]).sort_by("part").to_pylist():
            self.answers[x["step"]].append(x["data"])
        vocabulary, tokens = np.frombuffer(row["vocabulary"], np.uint64), unpacked(row["tokens"]).astype(np.int64) - 1
        once = np.flatnonzero(tokens < 0)
        tokens[once] = np.arange(len(vocabulary) - len(once), len(vocabulary))
        order, rank = ascending(vocabulary)
        self.words, self.word = vocabulary[order], rank[tokens]
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.good = np.zeros(len(self.sizes), dtype=bool)
        for positions, in self.answers[_MARKS]:
            self.good[unpacked(positions).astype(np.int64)] = True
        self.learn = self.good[self.doc]
        self.count = np.bincount(self.word[self.learn], minlength=len(self.words))
        self.cuts = scoring.portions(self.words, word_parts)
        self.rank, self.number = np.zeros(len(self.words), dtype=np.int64), np.full(len(self.words), -1)
        for i, (shared, ranks, count) in enumerate(self.answers[_WORDS]):
            at = self.cuts[i] + np.flatnonzero(unpacked(shared))
            self.rank[at], self.count[at] = np.cumsum(unpacked(ranks)), unpacked(count)
            self.number[at] = self.rank[at] * word_parts + i

    def find_pairs(self, limit: int) -> None:
        """Distinct pairs and their counts in the good documents of this block; `asked` are those that other blocks may hold, in ascending order of key."""
        size = len(self.words)
        self.before = np.concatenate([[0], self.word[:-1]])
        self.before[np.cumsum(self.sizes) - self.sizes] = size  # the start of a text
        pairs, self.pair = numbered(self.before * (size + 1) + self.word)
        self.pair_before, self.pair_word = np.divmod(pairs, size + 1)
        self.pair_count = np.bincount(self.pair[self.learn], minlength=len(pairs))
        before, word = np.append(self.number, 0)[self.pair_before], self.number[self.pair_word]
        self.asked = np.flatnonzero((before >= 0) & (word >= 0))
        bits = (limit * limit).bit_length()
        keys = (before[self.asked].astype(np.uint64) * np.uint64(limit) + word[self.asked].astype(np.uint64)) * _SPREAD << np.uint64(64 - bits)
        order = np.argsort(keys)
        self.asked, self.keys, self.shift = self.asked[order], keys[order], np.uint64(64 - bits)

    def add_pair_counts(self) -> None:
        """Counts over all blocks, and `first`: the pairs of good documents that this block adds to the sums of their words."""
        answers = np.concatenate([unpacked(x) for x, in self.answers[_PAIRS]]).astype(np.int64)
        first = np.ones(len(self.pair_count), dtype=bool)
        self.pair_count[self.asked], first[self.asked] = answers >> 1, answers & 1
        self.pair_count[self.pair_before == len(self.words)] = 0
        self.first = first & (self.pair_count > 0)

    def sum_pairs(self) -> np.ndarray:
        """For each word, how many different pairs end in it, and how many that begin with it occur once, twice and more often."""
        size, n = len(self.words), np.minimum(self.pair_count, 3)
        return np.stack([np.bincount(self.pair_word[self.first], minlength=size), *(np.bincount(self.pair_before[self.first & (n == i)], minlength=size) for i in (1, 2, 3))])


def _steps(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences."""
    return packed(np.diff(keys, prepend=keys.dtype.type(0)))


def _joined(data: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The ascending keys (the first item) of all messages, and where each message but the first begins."""
    keys = [np.cumsum(unpacked(x[0])) for x in data]
    return np.concatenate(keys), np.cumsum([len(x) for x in keys])[:-1]


def _answer_words(table: pa.Table) -> pa.Table:
    """For each block, which of its words other blocks share with good documents, with their numbers and counts. `found` has the largest number."""
    data = table["data"].to_pylist()
    keys, cuts = _joined(data)
    distinct, at = np.unique(keys, return_inverse=True)
    count = np.bincount(at, np.concatenate([unpacked(x[1]) for x in data]), len(distinct)).astype(np.int64)
    shared = (np.bincount(at, minlength=len(distinct)) > 1) & (count > 0)
    rank = np.cumsum(shared)
    replies = [(shared[x], x[shared[x]]) for x in np.split(at, cuts)]
    return _message(_WORDS, table["part"].to_pylist(), table["block"].to_pylist(), [[packed(s), _steps(rank[x]), packed(count[x])] for s, x in replies],
                    [[[int(shared.sum())]]] + [[]] * (len(data) - 1))


def _answer_pairs(table: pa.Table) -> pa.Table:
    """For each block, twice the count of each pair, plus one if it is the first block that holds it. `found` has how many pairs occur 1, 2, 3 and 4 times."""
    data, found = table["data"].to_pylist(), table["found"].to_pylist()
    keys, cuts = _joined(data)
    distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
    count = np.bincount(at, np.concatenate([unpacked(x[1]) for x in data]), len(distinct)).astype(np.int64)
    answer = 2 * count[at]
    answer[first] += 1
    found[0].append([int((count == i).sum()) for i in range(1, 5)])
    return _message(_PAIRS, table["part"].to_pylist(), table["block"].to_pylist(), [[packed(x)] for x in np.split(answer, cuts)], found)


def _endings(spoken: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """For each language its number, its known words, the different pairs that end in them, and how many words end 1, 2, 3 and 4 different pairs."""
    spoken, ends = spoken[ends > 0], ends[ends > 0]
    each = ((name, ends[spoken == name]) for name in np.unique(spoken).tolist())
    return [[name, len(x), int(x.sum()), *(int((x == i).sum()) for i in range(1, 5))] for name, x in each]


def _answer_sums(table: pa.Table) -> pa.Table:
    """Sums over all blocks for the shared words of one partition, for each block in its own order. `found` has the endings of each language."""
    data, found = table["data"].to_pylist(), table["found"].to_pylist()
    keys, cuts = _joined(data)
    distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.concatenate([unpacked(x[1]).reshape(4, -1) for x in data], axis=1)
    sums = np.stack([np.bincount(at, x, len(distinct)) for x in sums]).astype(np.int64)
    found[0] += _endings(np.concatenate([unpacked(x[2]) for x in data])[first].astype(np.int64), sums[0])
    return _message(_SUMS, table["part"].to_pylist(), table["block"].to_pylist(), [[packed(sums[:, x].ravel())] for x in np.split(at, cuts)], found)


def _discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many keys occur 1, 2, 3 and 4 times."""
    n = [max(x, 1) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], 0.05, [1, 0.95, 1.95, 2.95]) * [0, 1, 1, 1]


def _own_sums(doc: np.ndarray, key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """For each token, how often its document has its key, and the sums of `values` over these places."""
    _, at, times = np.unique(doc * (int(key.max(initial=0)) + 1) + key, return_inverse=True, return_counts=True)
    return [times[at], *(np.bincount(at, x, len(times))[at] for x in values)]


def measure_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row's doc_id, lang, good, model, text statistics, log_perplexity and log_unseen.

    model is the language whose model was used: the row's own, or, if that has no good documents, the one with
    the lowest perplexity. log_perplexity is the log10 perplexity under its good documents; log_unseen, for good
    documents only, is that without the document's own counts. Both are NaN without words or without any good
    document. A text's end counts as a word, and its first word has no history.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    known = sorted(r["lang"] for r in docs.select("doc_id", "lang").where("lang is not null").join(good, "doc_id", "left_semi").select("lang").distinct().collect())
    rows = docs.select("doc_id", "lang", "text")
    if known:  # an entry for each language
        own, languages = F.coalesce(F.col("lang").isin(known), F.lit(False)), F.array(*map(F.lit, known))
        rows = rows.withColumn("choice", F.when(~own, F.monotonically_increasing_id())).withColumn("model", F.explode(F.when(own, F.array("lang")).otherwise(languages)))
        rows = rows.withColumn("spoken", F.array_position(languages, F.col("model")).cast("long") - 1)
    else:
        rows = rows.withColumn("choice", F.lit(None).cast("long")).withColumn("model", F.col("lang")).withColumn("spoken", F.lit(0).cast("long"))
    with freed_shuffles(docs.sparkSession), bucketed(_blocks(rows), "block", "quality-blocks") as table:
        measured = _measure_blocks(table, good, len(known), docs.schema["doc_id"].dataType.simpleString())
    result = [k for k in measured.columns if k != "choice"]
    best = measured.where("choice is not null").groupBy("choice").agg(F.min(F.struct("log_perplexity", "model", F.struct(*result).alias("row"))).alias("best"))
    return measured.where("choice is null").select(result).unionByName(best.select("best.row.*"))


def _measure_blocks(table: DataFrame, good: DataFrame, languages: int, kind: str) -> DataFrame:
    """The documents of all blocks with their perplexities. `good` has the ids (of type `kind`) of good documents."""
    asked = table.agg(F.sum("n_distinct"), F.sum("n_tokens")).first()
    word_parts, pair_parts = (max(least, -(-(x or 0) // scoring.PARTITION_KEYS)) for x, least in zip(asked, (1, 2)))

    def mark(found: pa.Table) -> pa.Table:
        return _message(_MARKS, [0], [found["block"][0].as_py()], [[packed(found["at"].to_numpy())]], [[]])

    def ask_words(encoded: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(encoded, answers, word_parts)
        pieces = [slice(a, b) for a, b in zip(block.cuts[:-1], block.cuts[1:])]
        return _message(_WORDS, list(range(word_parts)), [block.id] * word_parts, [[_steps(block.words[x]), packed(block.count[x])] for x in pieces], [[]] * word_parts)

    def answered(answers: DataFrame, ask, answer, purpose: str) -> DataFrame:
        return written(table.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask, _MESSAGE).groupBy("part").applyInArrow(answer, _MESSAGE), purpose)

    places = table.select("block", F.posexplode("docs").alias("at", "doc")).where("doc.lang is not null").select("block", "at", "doc.doc_id")
    marks = written(places.join(good, "doc_id").select("block", "at").groupBy("block").applyInArrow(mark, _MESSAGE), "quality-marks")
    known = answered(marks, ask_words, _answer_words, "quality-words")
    limit = ((known.select(F.explode("found").alias("x")).agg(F.max(F.col("x")[0])).first()[0] or 0) + 1) * word_parts
    answers = marks.union(known)

    def ask_pairs(parts: range):
        def ask(encoded: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Block(encoded, answers, word_parts)
            block.find_pairs(limit)
            count, cuts = block.pair_count[block.asked], scoring.portions(block.keys, pair_parts)
            alone = np.delete(block.pair_count, block.asked)
            found = [[int((alone == i).sum()) for i in range(1, 5)]]
            pieces = [slice(cuts[i], cuts[i + 1]) for i in parts]
            return _message(_PAIRS, list(parts), [block.id] * len(parts), [[_steps(block.keys[x] >> block.shift), packed(count[x])] for x in pieces], [found if i == 0 else [] for i in parts])
        return ask

    half = pair_parts // 2  # the questions for pairs are the largest, so only half of them are on disk at a time
    pairs = answered(answers, ask_pairs(range(half)), _answer_pairs, "quality-pairs").union(answered(answers, ask_pairs(range(half, pair_parts)), _answer_pairs, "quality-pairs"))
    found = pairs.select(F.explode("found").alias("x")).agg(*(F.sum(F.col("x")[i]) for i in range(4))).first()
    discount = _discounts([x or 0 for x in found])
    answers = answers.union(pairs)

    def read(encoded: pa.Table, answers: pa.Table) -> tuple[_Block, np.ndarray, np.ndarray]:
        """The block with its pair counts, the language of each word, and the sums of `_Block.sum_pairs`."""
        block = _Block(encoded, answers, word_parts)
        block.find_pairs(limit)
        block.add_pair_counts()
        spoken = np.zeros(len(block.words), dtype=np.int64)
        spoken[block.word] = encoded["docs"].combine_chunks().flatten().field("spoken").to_numpy()[block.doc]
        return block, spoken, block.sum_pairs()

    def ask_sums(encoded: pa.Table, answers: pa.Table) -> pa.Table:
        block, spoken, sums = read(encoded, answers)
        pieces = [a + np.flatnonzero(block.number[a:b] >= 0) for a, b in zip(block.cuts[:-1], block.cuts[1:])]
        alone = block.number < 0
        return _message(_SUMS, list(range(word_parts)), [block.id] * word_parts, [[_steps(block.rank[x]), packed(sums[:, x].ravel()), packed(spoken[x])] for x in pieces],
                        [_endings(spoken[alone], sums[0][alone])] + [[]] * (word_parts - 1))

    sums = answered(answers, ask_sums, _answer_sums, "quality-sums")
    each = sums.select(F.explode("found").alias("x")).groupBy(F.col("x")[0]).agg(*(F.sum(F.col("x")[i]) for i in range(1, 7))).collect()
    cut, ends_in, new = np.zeros((languages + 1, 4)), np.ones(languages + 1), np.full(languages + 1, np.nan)
    for name, distinct, ends, *times in each:  # an entry for each language
        d = cut[name] = _discounts(times)
        ends_in[name] = ends
        new[name] = (d[1] * times[0] + d[2] * times[1] + d[3] * (distinct - times[0] - times[1])) / ends / (distinct + 1)

    def chance(n: np.ndarray, total: np.ndarray, spare: np.ndarray, single: np.ndarray) -> np.ndarray:
        whole = np.maximum(total, 1)
        return np.where(total > 0, (n - discount[np.minimum(n, 3)]) / whole + spare / whole * single, single)

    def measure(encoded: pa.Table, answers: pa.Table) -> pa.Table:
        block, spoken, sums = read(encoded, answers)
        sums[:, block.number >= 0] = np.concatenate([unpacked(x).reshape(4, -1) for x, in block.answers[_SUMS]], axis=1)
        n, count, ends = block.pair_count, block.count, sums[0]
        total, spare = np.append(count, 0), np.append(discount[1:] @ sums[1:], 0)  # the start of a text is no history
        rows = encoded["docs"].combine_chunks().flatten()
        single = (ends - cut[spoken, np.minimum(ends, 3)]) / ends_in[spoken] + new[spoken]
        logs = np.log10(chance(n, total[block.pair_before], spare[block.pair_before], single[block.pair_word]))[block.pair]

        at = np.flatnonzero(block.learn)
        doc, pair, before, word = block.doc[at], block.pair[at], block.before[at], block.word[at]
        own, = _own_sums(doc, pair)
        rest = np.maximum(n[pair] - own, 0)
        own_total, own_spare = _own_sums(doc, before, (discount[np.minimum(n[pair], 3)] - discount[np.minimum(rest, 3)]) / own)
        own_word, = _own_sums(doc, word)
        others = np.where(count[word] > own_word, single[word], new[spoken[word]])
        unseen = np.log10(chance(rest, total[before] - own_total, spare[before] - own_spare, others))
        worded = rows.field("n_words").to_numpy() > 0
        per_text = lambda doc, logs: np.where(worded, -np.bincount(doc, logs, len(rows)) / block.sizes, np.nan)
        return pa.table({**{k: rows.field(k) for k in ["doc_id", "lang"]}, "good": pa.array(block.good), **{k: rows.field(k) for k in ["model", "choice", *_STATISTICS]},
                         "log_perplexity": per_text(block.doc, logs), "log_unseen": np.where(block.good, per_text(doc, unseen), np.nan)})

    return written(table.groupBy("block").cogroup(answers.union(sums).groupBy("block")).applyInArrow(
        measure, f"doc_id {kind}, lang string, good boolean, model string, choice long, {', '.join(f'{k} long' for k in _STATISTICS)}, log_perplexity double, log_unseen double"), "quality-measures")


def perplexity_bands(measured: DataFrame, share: float = BAND_SHARE, margin: float = BAND_MARGIN) -> dict[str, tuple[float, float]]:
    """Lowest and highest log10 perplexity allowed in each language, from all its good documents of 50 words or more.

    The upper end is what a `share` of them stay below as unseen texts, the lower end what the same share
    stay above as known ones; both move out by `margin`. So good documents stay, copies included.
    """
    known = measured.where("good and n_words >= 50 and not isnan(log_perplexity)")
    ends = known.groupBy("lang").agg(F.percentile_approx("log_perplexity", 1 - share, 10000), F.percentile_approx("log_unseen", share, 10000))
    return {name: (low - margin, high + margin) for name, low, high in ends.collect()}


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, perplexity and verdict of every row of `docs` (doc_id, text, lang; other columns are ignored).

    base_failed: fewer than 50 words, or over half of them in repeated runs of three words. kept is false
    for those and for documents whose perplexity is outside the band of their language. A null text has no
    words. A null language, or one without labelled good documents, has no band of its own: the text is judged
    by the language whose model fits it best. Without any good document only the base rules count. `labels` needs doc_id and quality. Empty tables are allowed.
    """
    measured = measure_documents(docs, labels)
    bands = perplexity_bands(measured)
    band = F.create_map(*(x for k, (low, high) in bands.items() for x in (F.lit(k), F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))))) if bands else None
    outside = F.lit(False) if band is None else F.coalesce(~F.col("log_perplexity").between(band[F.col("model")]["low"], band[F.col("model")]["high"]), F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~outside).drop("good", "model", "log_unseen")
