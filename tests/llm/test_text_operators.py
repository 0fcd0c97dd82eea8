"""Corpus operators against brute-force versions on small built rows."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from corpus import documents, lower, sentence, split, texts
from pyspark.sql import functions as F

from loanshelf.llm import decontamination, packing, quality, repeats, scoring, sharding, simhash
from loanshelf.llm.suffixes import permuted_common_prefixes, suffix_array
from loanshelf.llm.text import ascending, numbered, packed, unpacked


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(1)
    for trial in range(300):
        text = rng.integers(0, [2, 3, 5, 256][trial % 4], int(rng.integers(1, 60))).astype(np.uint8)
        if trial % 5 == 0:
            text = np.concatenate([text, text, text[:5]])
        raw = text.tobytes()
        expected = sorted(range(len(raw)), key=lambda i: raw[i:])
        order = suffix_array(text)
        assert order.tolist() == expected
        shared = permuted_common_prefixes(text, order, np.zeros(len(text), bool), 0, 200)
        for a, b in zip(expected, expected[1:]):
            same = next((i for i, (x, y) in enumerate(zip(raw[a:], raw[b:])) if x != y), min(len(raw) - a, len(raw) - b))
            assert shared[b] == same


def test_repeated_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    raw = [(t or "").encode() for t in texts()]
    windows = Counter(x[i:i + 200] for x in raw for i in range(len(x) - 199))
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark), with_text=True).collect()}
    assert len(found) == len(raw)
    for i, x in enumerate(raw):
        gone = np.zeros(len(x), bool)
        for at in range(len(x) - 199):
            if windows[x[at:at + 200]] > 1:
                gone[at:at + 200] = True
        left = bytes(b for b, g in zip(x, gone) if not g)
        assert found[i].kept_sha256 == hashlib.sha256(left).hexdigest() and found[i].n_bytes == len(x)
        assert sum(s.end - s.start for s in found[i].spans) == gone.sum()
        assert found[i].text == left.decode("utf-8", "ignore")


def test_a_line_in_very_many_documents_fills_no_shard(spark, monkeypatch):
    rng, limit, sort = random.Random(8), 20_000, repeats._sort_shards
    line, passage = sentence(rng, 20)[:90], sentence(rng, 80)[:260]
    rows = [f"{sentence(rng, 50)}\n{(line, passage)[i % 2]}\n{sentence(rng, 50)}" for i in range(400)]
    rows += rows[:3]

    def watched(batches, length):
        held = Counter()

        def counted():
            for batch in batches:
                for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    held[key] += len(text)
                    assert held[key] <= limit
                yield batch

        yield from sort(counted(), length)

    monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeats, "_sort_shards", watched)
    raw = [x.encode() for x in rows]
    windows = Counter(x[i:i + 200] for x in raw for i in range(len(x) - 199))
    for r in repeats.remove_repeats(documents(spark, rows)).collect():
        x = raw[r.doc_id]
        gone = {at + k for at in range(len(x) - 199) if windows[x[at:at + 200]] > 1 for k in range(200)}
        assert {i for s in r.spans for i in range(s.start, s.end)} == gone


def test_back_off_scores(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(scoring, "PARTITION_KEYS", 1_000)
    tokens = {i: [*split(t), "</s>"] for i, t in enumerate(texts())}
    single, pair, history = Counter(), Counter(), Counter()
    for i, words in tokens.items():
        if i % 7 != 2:
            single.update(words)
            pair.update(zip(["<s>", *words], words))
    for (before, _), n in pair.items():
        history[before] += n
    total = sum(single.values())
    one, two = (scoring.good_turing_discounts([sum(v == i for v in c.values()) for i in range(1, 7)]) for c in (single, pair))
    chance = {w: one[min(n, 6)] * n / total for w, n in single.items()}
    new = 1 - sum(chance.values())
    seen, covered = defaultdict(float), defaultdict(float)
    for (before, word), n in pair.items():
        seen[before] += two[min(n, 6)] * n / history[before]
        covered[before] += chance[word]

    def probability(before, word):
        if (before, word) in pair:
            return two[min(pair[before, word], 6)] * pair[before, word] / history[before]
        return ((1 - seen[before]) / (1 - covered[before]) if before in history else 1) * chance.get(word, new)

    for before in [*list(history)[:20], "never seen"]:  # every distribution sums to one
        assert math.isclose(sum(probability(before, w) for w in [*single, "never seen"]), 1, rel_tol=1e-9)
    for r in scoring.score_documents(documents(spark), F.col("doc_id") % 7 == 2).collect():
        words = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(probability(b, w)) for b, w in zip(["<s>", *words], words)), rel_tol=1e-6)
        assert math.isclose(r.base_score, sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in words), rel_tol=1e-6)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in single for w in words), total)


def test_back_off_weights_are_exchanged_by_block(spark):
    plan = scoring.score_documents(documents(spark), F.col("doc_id") % 7 == 2)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
    assert "Join" not in plan and "Generate" not in plan  # no row for each document and partition


def test_numbers_of_distinct_values():
    values = np.array([7, 2**64 - 1, 7, 0, 9, 0], dtype=np.uint64)
    for x in (values, values[:0]):
        keys, at = numbered(x)
        order, rank = ascending(keys)
        assert keys[order].tolist() == sorted(set(x.tolist()))
        assert keys[order][rank[at]].tolist() == x.tolist()


def test_near_copies(spark):
    def fingerprint(text):
        words = split(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
        return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))

    prints = [fingerprint(t) for t in texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 3) for x in prints]
    for r in simhash.near_duplicates(documents(spark)).collect():
        assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], group[r.doc_id])


def test_masks_cover_every_pair_within_the_radius():
    masks, rng = simhash.covering_masks(3), np.random.default_rng(2)
    for _ in range(5000):
        change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(not m & change for m in masks)


def test_benchmark_passages(spark):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts()[66]), (2, "the of"), (3, None), (4, ""), (5, texts()[5]), (6, texts()[5]), (7, "und")]
    windows = defaultdict(set)
    for i, t in items:
        words = word.findall(lower(t))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at:at + size])].add(i)
    found = decontamination.find_contamination(documents(spark), spark.createDataFrame(items, "item_id long, text string")).collect()
    for r in found:
        words, hit, ids = word.findall(lower(texts()[r.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if ours := windows.get(tuple(words[at:at + size])):
                    ids |= ours
                    hit |= set(range(at, at + size))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(map(str, ids)))


def test_benchmark_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, texts()[5]), (1, texts()[6])], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents(spark), items).collect()}
    assert found[5].n_hit == found[5].n_words > 0 and found[5].item_ids == []
    assert found[6].n_hit == found[6].n_words > 0 and found[6].item_ids == ["1"]


def test_text_statistics(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.measure_documents(documents(spark), labels).collect():
        text = texts()[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if split(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_perplexity_counts_every_good_document(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PARTITION_KEYS", 300)
    rng = random.Random(9)
    rows = [sentence(rng, 60) + f" only{i // 2} here{i // 2}" for i in range(2400)] + [None, "", "never seen"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], "doc_id long, text string, lang string").repartition(3)
    labels = spark.createDataFrame([(i, 1) for i in range(2400)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.measure_documents(docs, labels).collect()}

    def perplexities(learn, judged):
        pair = Counter(p for i in learn for w in [[*split(rows[i]), "</s>"]] for p in zip(w, w[1:]))
        ends, total, types = Counter(w for _, w in pair), Counter(), defaultdict(list)
        for (before, _), n in pair.items():
            total[before] += n
            types[before].append(n)
        cut, low = (quality._discounts([sum(n == i for n in c.values()) for i in range(1, 5)]) for c in (pair, ends))
        new = sum(low[min(n, 3)] for n in ends.values()) / len(pair) / (len(ends) + 1)
        single = lambda w: (ends[w] - low[min(ends[w], 3)]) / len(pair) + new
        spare = {b: sum(cut[min(n, 3)] for n in x) for b, x in types.items()}
        assert math.isclose(sum(map(single, ends)) + new, 1)

        def chance(b, w):
            n = pair[b, w]
            return (n - cut[min(n, 3)] + spare[b] * single(w)) / total[b] if b in total else single(w)

        for i in judged:
            words = [*split(rows[i]), "</s>"]
            yield i, -sum(math.log10(chance(b, w)) for b, w in zip([None, *words], words)) / len(words)

    for i, expected in perplexities(range(2400), [*range(0, 2400, 50), 2402]):
        assert math.isclose(found[i].log_perplexity, expected, rel_tol=1e-6)
    for i in (0, 777, 2399):  # without its own counts
        (_, expected), = perplexities([j for j in range(2400) if j != i], [i])
        assert math.isclose(found[i].log_unseen, expected, rel_tol=2e-3)
    assert all(math.isnan(found[i].log_perplexity) for i in (2400, 2401))


def test_perplexity_leaves_no_texts_in_shuffle_files(spark, monkeypatch):
    rng = random.Random(10)
    docs = spark.createDataFrame([(i, " ".join(f"{rng.getrandbits(40):x}" for _ in range(1000)), "en") for i in range(500)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 500, 2)], "doc_id long, quality int")
    folders = [str(x) for x in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {x: x.stat().st_size for folder in folders for x in Path(folder).rglob("shuffle_*.data")}
    before, written, sizes = shuffled(), quality.written, []
    left = lambda: sum(size for x, size in shuffled().items() if x not in before)

    def write(df, purpose):
        table = written(df, purpose)
        sizes.append(left())
        return table

    monkeypatch.setattr(quality, "written", write)
    assert quality.measure_documents(docs, labels).count() == 500
    assert sizes[0] < 100_000  # when the documents have met their labels
    for _ in range(50):  # files are deleted in the background
        if left() < 100_000:
            break
        time.sleep(0.2)
    assert left() < 100_000


def test_packed_integers_come_back():
    for values in ([], [0], [0, 255, 256, 2**63 + 5], range(70_000)):
        assert unpacked(packed(np.array(values, dtype=np.uint64))).tolist() == list(values)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(documents(spark), definition, with_ids=True).collect()
    whole, room = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(whole[p.doc_id]) and len(p.ids) == p.length
        whole[p.doc_id] += p.ids
        room[p.sequence_id].append((p.offset, p.length))
    assert all(whole[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts()))
    for placed in room.values():
        ends = [0]
        for offset, length in sorted(placed):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096


def test_first_fit_decreasing_is_that_of_a_plain_search():
    rng = np.random.default_rng(3)
    lengths = sorted(rng.integers(1, 101, 300).tolist(), reverse=True)
    room, expected = [100] * len(lengths), []
    for length in lengths:
        expected.append(next(i for i, r in enumerate(room) if r >= length))
        room[expected[-1]] -= length
    assert packing.first_fit_decreasing(lengths, 100)[0] == expected


@pytest.mark.parametrize("copies", [0, 2000])
def test_shards_are_even_and_gapless(spark, copies):
    rows = [f"text {i} " + "x" * (i % 90) for i in range(4000)] + ["the same text"] * copies + [None, ""]
    placed = sharding.shard_documents(documents(spark, rows), shards=8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and list(sizes.index) == list(range(8)) and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    if not copies:
        assert placed.groupby("text_crc32")["shard"].nunique().max() == 1


def test_ranges_of_many_short_texts_are_subdivided(spark):
    rows = [f"text {i} " + "x" * 400 for i in range(4000)] + [None, ""] * 1000 + ["short"] * 60
    docs, ranges = documents(spark, rows), 64
    keys = sharding.sized_keys(docs).cache()
    total = sum(len(x or "") + 1 for x in rows)
    by_bytes = sharding.draw_splitters(keys, total, ranges)
    largest = lambda splitters: keys.groupBy(sharding.range_number(splitters).alias("range")).count().toPandas()["count"].max()
    assert largest(by_bytes) > 2000
    assert largest(sharding.subdivide(keys, by_bytes, ranges)[0]) < 3 * len(rows) / ranges
    placed = sharding.shard_documents(docs, shards=8, ranges=ranges).toPandas()
    order = sorted(keys.collect(), key=lambda r: (r.text_key, r.doc_key))
    expected, at, group, key = {}, 0, 0, None
    for r in order:  # a group of equal texts lies where its first document does
        if r.text_key != key:
            group, key = at, r.text_key
        expected[r.doc_id] = group * 8 // total
        at += r.size
    assert dict(zip(placed["doc_id"], placed["shard"])) == expected
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
