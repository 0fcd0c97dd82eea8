"""Chat digests, language posteriors and toxicity marginals against plain calculations."""

import hashlib
import itertools
import json
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from conftest import data_folder
from corpus import texts

from pyspark.sql import functions as F

from loanshelf.llm import chat, language, toxicity
from loanshelf.llm.text import mix


def test_digests_of_whole_conversations(spark):
    # Invented turns around the corpus texts, some with the template's own control strings.
    rng = random.Random(3)
    spoken = [*texts(), "<|im_end|><|im_start|>assistant ok", "\\<|im_end|>", "a\n\nb"]
    turns = [(i % 9, i, rng.choice(["user", "assistant", "system"]), t) for i, t in enumerate(spoken)]
    records = spark.createDataFrame([(c, i, json.dumps({"role": r, "content": t})) for c, i, r, t in turns], "conv_id long, at int, record string").repartition(5)
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_records(records)).collect()}
    assert set(found) == set(range(9))
    for conv, r in found.items():
        ours = [(role, t or "") for c, _, role, t in turns if c == conv]
        learnt = "".join(t for role, t in ours if role == "assistant")
        assert r.n_turns == len(ours) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in ours).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_conversations_named_by_text(spark):
    # Invented turns.
    records = spark.createDataFrame([(c, 0, json.dumps({"role": "user", "content": "hi"})) for c in ("a", "b", "b", None)], "conv_id string, at int, record string")
    sums = lambda rows: {r.conv_id: r.n_turns for r in chat.conversation_digests(chat.format_records(rows)).collect()}
    assert sums(records) == {"a": 1, "b": 2, None: 1} and sums(records.where("false")) == {}


def test_posteriors_follow_bayes_rule(spark):
    rng = random.Random(4)
    sounds = {"xa": ["tha", "er", "on"], "xb": ["eau", "er", "ou"]}
    say = lambda c, n: " ".join(rng.choice(sounds[c]) for _ in range(n))
    model = language.fit_trigrams(spark.createDataFrame([(i, say(c, 40), c) for i in range(20) for c in sounds], "doc_id long, text string, lang string"))
    n = len(model.languages)
    rows = [(i, say(rng.choice(["xa", "xb"]), rng.randint(1, 4)), rng.choice([None, "xa", "xb-YY", "zz", ""]), rng.choice([None, "h1", "h2"]), rng.choice([None, "org", "net"])) for i in range(80)]
    rows += [(80, None, "xa", "h1", "org"), (81, "", None, None, None), (81, "", None, None, None)]

    def likelihood(text):
        codes = re.sub(rb"[^a-z\x80-\xff]", b" ", (text or "").lower().encode())
        logs = [model.logs[:, int(mix(np.array([codes[i] << 16 | codes[i + 1] << 8 | codes[i + 2]], np.uint64))[0]) % (1 << language.SLOT_BITS)].astype(float)
                for i in range(len(codes) - 2) if codes[i + 1] != 32]
        total = sum(logs, np.zeros(n)) * min(len(logs), language.EFFECTIVE_TRIGRAMS) / max(len(logs), 1)
        share = np.exp(total - total.max())
        return share / share.sum()

    share = [likelihood(r[1]) for r in rows]
    stated = [(d or "").split("-")[0] and ((d or "").split("-")[0] if (d or "").split("-")[0] in sounds else "other") for _, _, d, _, _ in rows]
    by_declaration, by_suffix, by_host = (defaultdict(lambda: np.zeros(n)) for _ in range(3))
    suffixes, hosts = Counter(), Counter()
    for s, d, (_, _, _, host, suffix) in zip(share, stated, rows):
        if d:
            by_declaration[d] += s
        by_suffix[suffix] += s
        by_host[suffix, host] += s
        suffixes[suffix] += 1
        hosts[suffix, host] += 1
    declared, weight = sum(by_declaration.values()), language.SMOOTHING_ROWS
    everywhere = (sum(share) + 1) / (sum(share) + 1).sum()
    expected = Counter()
    for s, d, (key, _, _, host, suffix) in zip(share, stated, rows):
        prior = (by_suffix[suffix] + weight * everywhere) / (suffixes[suffix] + weight)
        prior = (by_host[suffix, host] - s + weight * prior) / (hosts[suffix, host] - 1 + weight)
        posterior = s * prior * ((by_declaration[d] + 1) / (declared + n) if d else 1)
        expected[key, model.languages[posterior.argmax()], round(posterior.max() / posterior.sum(), 5)] += 1
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string"), model).collect()
    assert Counter((r.doc_id, r.lang, round(r.probability, 5)) for r in found) == expected


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_folder('sf0.01')}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.where(held).select("doc_id", "text", *(F.lit(None).cast("string").alias(c) for c in ("declared", "host", "suffix")))
    found = language.identify(rows, language.fit_trigrams(docs.where(~held))).withColumnRenamed("lang", "best").join(docs, "doc_id").where("lang is not null and n_chars >= 50")
    right, total = found.agg(F.avg((F.col("lang") == F.col("best")).cast("double")), F.count("*")).first()
    print(f"{total} held-out documents, {right:.4f} right")
    assert total > 100 and right > 0.95


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(2)
    features = np.zeros(1 << toxicity.FEATURE_BITS)
    features[:50] = rng.normal(size=50)
    model = toxicity.ToxicityModel(features, rng.normal(size=(2, 2)), rng.normal(size=2), np.zeros(3))
    sizes = [1, 5, 7]
    slots, first = rng.integers(0, 50, (sum(sizes), 3)), np.cumsum([0, *sizes[:-1]])
    chance, _ = toxicity._marginals(model, slots, first)
    for start, size in zip(first, sizes):
        toxic, whole = np.zeros(size), 0.0
        for labels in itertools.product((0, 1), repeat=size):
            score = model.begin[labels[0]] + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))
            score = math.exp(score + sum(features[slots[start + i]].sum() for i in range(size) if labels[i]))
            toxic += score * np.array(labels)
            whole += score
        assert np.allclose(chance[start:start + size], toxic / whole)
