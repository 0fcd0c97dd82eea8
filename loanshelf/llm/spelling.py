"""Spelling variants: words of a corpus that differ by one letter, and the common form behind them.

Words are counted over all texts. If two words differ by one edit, the letters before it or those after it make
up at least half of the longer word, so words are grouped once by their first and once by their last half
(turned round, so that the shared letters come first). A group with too many words is split by the same rule
over its remaining letters until it is small, which ends at words that differ in one place only.

Within a group the sorted list of words is searched with rows of the edit matrix, cut to the three cells that
one edit can reach. Neighbours in the list share their first letters, so one row serves a whole range of the
list; a range is left as soon as every cell of its row exceeds one edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loanshelf.llm.text import SPACE_SEPARATED, RangeHash, lower_ascii, text_slices, words
from loanshelf.session import written

MIN_LETTERS = 5
MIN_COUNT = 3
GROUP_WORDS = 20_000
CHUNK_WORDS = 50_000


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: runs of Latin letters (A to Z and U+00C0 to U+00FF) in all texts, with A to Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data = lower_ascii(part.data)
            wide = data == 0xC3  # leads the two bytes of U+00C0 to U+00FF
            wide[1:] |= wide[:-1]
            data = np.where(wide | ((data >= 97) & (data <= 122)), data, np.uint8(32))
            found = words(data, part.bounds, SPACE_SEPARATED)
            _, first, n = np.unique(RangeHash(data).of(found.start, found.end), return_index=True, return_counts=True)
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([raw[a:b].decode() for a, b in zip(found.start[first].tolist(), found.end[first].tolist())], pa.string()),
                                              pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _half(letters: Column) -> Column:
    return F.ceil(letters / 2).cast("int")


def _entries(vocabulary: DataFrame) -> DataFrame:
    """Each word four times: by its first and its last half, as the longer or equally long word of a pair and as the shorter one.

    `longest` is the length of the longer word, `head` and `tail` the numbers of letters that a pair shares at
    both ends. Pairs that share their first `apart` letters (if not 0) are found in another group.
    """
    sized = vocabulary.withColumn("longest", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    half = _half(F.col("longest") - 1)
    none = F.lit(0)
    return sized.withColumn("split", F.explode(F.array(
        F.struct(half.alias("head"), none.alias("tail"), none.alias("apart")),
        F.struct(none.alias("head"), half.alias("tail"), half.alias("apart"))))).select("word", "n", "longest", "split.*")


def _keyed(entries: DataFrame) -> DataFrame:
    return entries.withColumn("key", F.xxhash64("longest", "head", "tail", "apart", F.expr("left(word, head)"), F.expr("right(word, tail)")))


def _small_groups(entries: DataFrame, group_words: int) -> DataFrame:
    """Entries with their group's key, after groups of more than `group_words` words are split."""
    done, entries = None, _keyed(entries)
    while True:
        free = F.col("longest") - 1 - F.col("head") - F.col("tail")
        crowded = written(entries.where(free > 0).groupBy("key").count().where(F.col("count") > group_words).select("key"), "crowded-spellings")
        if crowded.isEmpty():
            return entries if done is None else done.unionByName(entries)
        small = entries.join(crowded, "key", "left_anti")
        done = small if done is None else done.unionByName(small)
        more = _half(free)
        nearer = F.when(F.col("apart") == 0, F.col("head") + more).otherwise(F.least("apart", F.col("head") + more))
        entries = _keyed(entries.join(crowded, "key", "left_semi").withColumn("split", F.explode(F.array(
            F.struct((F.col("head") + more).alias("head"), "tail", "apart"),
            F.struct("head", (F.col("tail") + more).alias("tail"), nearer.alias("apart"))))).select("word", "n", "longest", "split.*"))


def near_pairs(letters: np.ndarray, first: np.ndarray, size: np.ndarray, group: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of words one edit apart within groups of a sorted list.

    The letters of word i start at `first[i]`, with four free places (0) before and after them. `group`
    is the first word of each word's group, whose words share their first `shared` letters and are all different.
    """
    def common(depths: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        same, open_ = np.zeros(len(left), np.int64), np.arange(len(left))
        for depth in range(depths):
            open_ = open_[(size[left[open_]] > depth) & (size[right[open_]] > depth)]
            open_ = open_[letters[first[left[open_]] + depth] == letters[first[right[open_]] + depth]]
            if not len(open_):
                break
            same[open_] += 1
        return same

    count = len(size)
    prefix = np.full(count, -1)  # letters shared with the word before
    prefix[1:] = common(int(size.max(initial=0)), np.arange(count - 1), np.arange(1, count))
    prefix[group == np.arange(count)] = -1
    entering = np.argsort(shared, kind="stable")
    entered, found = 0, []
    listed = np.arange(count)  # words that are at least `depth` long
    query, node, cells = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((3, 0), np.int8)
    depth = int(shared.min(initial=0))
    start = np.flatnonzero(prefix < depth)
    while len(query) or entered < count:
        more = entering[entered:entered + np.searchsorted(shared[entering[entered:]], depth, side="right")]
        entered += len(more)
        query = np.concatenate([query, more])
        node = np.concatenate([node, np.searchsorted(listed[start], group[more])])
        cells = np.concatenate([cells, np.repeat(np.array([[1], [0], [1]], np.int8), len(more), axis=1)], axis=1)
        ended = listed[start[node]]
        gap = size[query] - depth
        hit = (size[ended] == depth) & (np.abs(gap) <= 1)
        hit[hit] = cells[gap[hit] + 1, np.flatnonzero(hit)] == 1
        found.append((query[hit], ended[hit]))
        longer = np.flatnonzero(size[listed] > depth)
        if not len(longer):
            break
        parent = np.searchsorted(start, longer, side="right") - 1
        prefix = np.minimum.reduceat(prefix[:longer[-1] + 1], np.concatenate([[0], longer[:-1] + 1]))
        listed = listed[longer]
        start = np.flatnonzero(prefix < depth + 1)
        parent = parent[start]
        low, high = np.searchsorted(parent, node), np.searchsorted(parent, node, side="right")
        times = high - low
        node = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        query, cells = np.repeat(query, times), np.repeat(cells, times, axis=1)
        letter, place = letters[first[listed[start[node]]] + depth], first[query] + depth
        left = np.minimum(cells[0] + (letters[place - 1] != letter), cells[1] + 1)
        middle = np.minimum(np.minimum(cells[1] + (letters[place] != letter), cells[2] + 1), left + 1)
        right = np.minimum(cells[2] + (letters[place + 1] != letter), middle + 1)
        cells = np.minimum(np.stack([left, middle, right]), 2).astype(np.int8)
        alive = cells.min(axis=0) <= 1
        query, node, cells = query[alive], node[alive], cells[:, alive]
        depth += 1
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches groups (in order of key) in chunks of about CHUNK_WORDS; a group stays together."""
    waiting: list[pa.RecordBatch] = []

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        key, spelled, apart, longest = rows["key"].to_numpy(), rows["spelled"].to_pylist(), rows["apart"].to_numpy(), rows["longest"].to_numpy()
        size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        letters = np.frombuffer(("\0" * 4 + "".join(x + "\0" * 4 for x in spelled)).encode("utf-32-le"), np.uint32)
        first = 4 + np.cumsum(size + 4) - size - 4
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        group = np.repeat(begins, np.diff(np.append(begins, len(key))))
        one, other = near_pairs(letters, first, size, group, rows["shared"].to_numpy())
        new = (apart[one] != apart[other]) & (np.maximum(size[one], size[other]) == longest[one])
        found = rows.select(["spelled", "turned", "n"]).combine_chunks()
        left, right = found.take(pa.array(one[new])), found.take(pa.array(other[new]))
        return pa.RecordBatch.from_arrays([x.combine_chunks() for x in (left["spelled"], right["spelled"], left["turned"], right["n"])], ["word", "near", "turned", "near_n"])

    volume = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        volume += batch.num_rows
        if volume >= CHUNK_WORDS:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            key = rows["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last group may go on in the next batch
            if cut:
                yield pairs(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
            volume = 0 if cut else volume
    if waiting:
        yield pairs(pa.Table.from_batches(waiting).combine_chunks())


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """word, near and near_n for all ordered pairs of words in `vocabulary` (word, n) that are one edit apart.

    An edit inserts, deletes or replaces one code point. Words must be distinct and have two letters or more.
    """
    entries = _small_groups(_entries(vocabulary), group_words)
    turned = F.col("tail") > F.col("head")
    dealt = entries.select("key", F.when(turned, F.reverse("word")).otherwise(F.col("word")).alias("spelled"), turned.alias("turned"), "n", "longest",
                           F.greatest("head", "tail").alias("shared"), F.when(F.col("apart") > 0, F.xxhash64(F.expr("left(word, apart)"))).otherwise(F.xxhash64("word")).alias("apart"))
    found = dealt.repartition("key").sortWithinPartitions("key", "spelled").mapInArrow(_search, "word string, near string, turned boolean, near_n long")
    return found.select(*[F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")], "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain of forms that starts at each word of `forms` (word, form).

    Every step doubles the distance covered, so the number of joins grows with the logarithm of the longest chain.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, group_words: int = GROUP_WORDS) -> DataFrame:
    """Words of `docs` with the more common word that each is probably a variant of.

    `docs` needs text; other columns are ignored, and a null text has no words. Words (see :func:`count_words`)
    count if they have `min_letters` letters and occur `min_count` times. A word's form is the most frequent word
    one edit away (the first in code-point order, if several are), if it occurs at least twice as often.
    Returns word, form, root (the end of the chain of forms; the word itself, if it has none), n, n_near (words
    one edit away) and form_n. Repeated rows count again. An empty table gives an empty result.
    """
    vocabulary = written(count_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "spelling-vocabulary")
    near = near_words(vocabulary, group_words).select("word", F.lit(None).cast("long").alias("n"), F.lit(1).alias("near"), F.struct((-F.col("near_n")).alias("order"), "near").alias("best"))
    alone = vocabulary.select("word", "n", F.lit(0).alias("near"), F.lit(None).cast("struct<order: bigint, near: string>").alias("best"))
    known = near.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.order") >= 2 * F.col("n")
    judged = written(known.select("word", "n", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")), "spelling-forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
