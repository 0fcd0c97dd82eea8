"""Chat formatting, language identification, toxicity and quality verdicts; and all operators on empty tables."""

import json
import random

import numpy as np
from corpus import SCHEMA, documents, sentence

from pyspark.sql import functions as F

from loanshelf.llm import chat, decontamination, language, packing, quality, repeats, scoring, sharding, simhash, toxicity


def test_turns_are_restored_exactly():
    for text in ["", "plain", "<|im_end|>", "<\\|x", "<\\\\|<|", "a\nb", "\\n<|im_start|>assistant ok"]:
        for role in ["user", "assistant", text]:
            formatted, start, length = chat.write_turn(role, text)
            assert chat.read_turn(formatted) == (role, text)
            assert formatted.count("<|") == 2 and chat.restore(formatted[start:start + length]) == (text if role == "assistant" else "")


def test_fingerprints_choose_the_layout(spark):
    # Invented chat records, one for each kind of layout and some that fit none.
    records = [{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, {"from": "human", "value": "b"},
               {"instruction": "c", "input": "d", "output": "e"}, {"prompt": "f", "completion": "g"}, {"other": 1}, [], None]
    rows = [(1, i, json.dumps(r)) for i, r in enumerate(records)] + [(1, 90, "{no json"), (None, 0, json.dumps({"prompt": "h"})), (2, 0, None)]
    turns = chat.format_records(spark.createDataFrame(rows, "conv_id long, at int, record string"))
    found = [chat.read_turn(r.formatted) for r in turns.where("conv_id = 1 and formatted is not null").orderBy("at", "step").collect()]
    assert found == [("user", "a"), ("assistant", ""), ("user", "b"), ("system", "c"), ("user", "d"), ("assistant", "e"), ("user", "f"), ("assistant", "g")]
    assert turns.where("layout is null").count() == 5
    sums = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(turns).collect()}
    assert sums == {1: (8, 2), None: (1, 0), 2: (0, 0)}


def spoken(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_from_text_markup_and_host(spark):
    rng = random.Random(5)
    sounds = {"xa": ["tha", "ing", "er", "on"], "xb": ["eau", "qui", "ment", "ou"]}
    docs = spark.createDataFrame([(i, spoken(rng, sounds[c], 60), c) for i in range(40) for c in sounds], "doc_id long, text string, lang string")
    model = language.fit_trigrams(docs)
    pages = [(i, f"https://{c}{i % 2}.example.org/p", f"<html lang='{c}-XX'><style>eau</style><p>{spoken(rng, sounds[c], 30)}</p>") for i, c in enumerate(["xa", "xb"] * 20)]
    pages += [(100, "https://xa0.example.org/", "<html lang=xa><p>12 34</p>"), (101, None, None), (102, "no address", "<p>" + spoken(rng, sounds["xb"], 30)),
              (103, "https://xa0.example.org/", "<p>" + "zqj wxk vvq " * 40)]
    found = {r.page_id: r for r in language.identify(language.page_rows(spark.createDataFrame(pages, "page_id long, url string, html string")), model, "page_id").collect()}
    assert len(found) == len(pages)
    assert [(found[i].lang, found[i].accepted) for i in range(40)] == [("xa", True), ("xb", True)] * 20
    assert not found[100].accepted and found[100].lang == "xa"  # no letters: only markup and host speak
    assert not found[101].accepted and found[102].lang == "xb" and found[103].lang == language.UNKNOWN


def test_chain_states_follow_the_plain_recursion():
    matrices, state = np.random.default_rng(0).random((1000, 2, 2)) + 0.1, np.array([0.5, 0.5])
    for got, m in zip(toxicity.chain_states(matrices), matrices):
        state = state @ m / (state @ m).sum()
        assert np.allclose(got, state)


def test_toxic_documents_are_found_in_held_out_rows(spark):
    rng = random.Random(6)
    # Invented insults stand for toxic words.
    rows = [(i, sentence(rng, 40) + (" " + rng.choice(["grumfoo", "blarghead", "snotwit"]) + " " + sentence(rng, 20)) * (i % 3 == 0)) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, "...")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(1000, None)], "doc_id long, toxic int")
    for r in toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels, F.col("doc_id") % 5 != 0).collect():
        text = dict(rows)[r.doc_id]
        if r.doc_id < 600:
            assert (r.score > 0.5) == (r.doc_id % 3 == 0)
        else:
            assert 0 <= r.score < 0.5 and not r.spans
        assert all(text.encode()[s.start:s.end].decode() in ("grumfoo", "blarghead", "snotwit") for s in r.spans)


def test_perplexity_bands_reject_noise_and_keep_good_text(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 150), "en") for i in range(300)]
    rows += [(300 + i, " ".join("".join(rng.choice("bcdfgxz") for _ in range(8)) for _ in range(80)), "en") for i in range(10)] + [(400, None, None), (401, "short", "en")]
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert sum(kept[i] for i in range(300)) >= 297 and not any(kept[i] for i in [*range(300, 310), 400, 401])


def test_texts_of_no_known_language_are_judged_by_the_model_that_fits_best(spark):
    rng = random.Random(8)
    backwards = lambda text: " ".join(w[::-1] + "q" for w in text.split())  # a second, made-up language
    speak = {"en": lambda: sentence(rng, 150), "xx": lambda: backwards(sentence(rng, 150))}
    noise = lambda: " ".join("".join(rng.choice("bcdfgxz") for _ in range(8)) for _ in range(80))
    good = [(i, speak[k](), k) for i, k in enumerate(["en", "xx"] * 150)]
    clean = [(1000, speak[k](), lang) for k in speak for lang in (None, "new", None)]  # one id for all of them
    docs = spark.createDataFrame(good + clean + [(2000, noise(), lang) for lang in (None, "new")] + [(3000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)] + [(1000, 0)], "doc_id long, quality int")
    models = sorted(r.model for r in quality.measure_documents(docs, labels).where("doc_id = 1000").collect())
    assert models == ["en"] * 3 + ["xx"] * 3
    rest = [(r.doc_id, r.kept) for r in quality.judge_documents(docs, labels).where("doc_id >= 1000").collect()]
    assert sorted(rest) == [(1000, True)] * 6 + [(2000, False)] * 2 + [(3000, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items, labels = docs.select(F.col("doc_id").alias("item_id"), "text"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    evidence = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.col("source").alias("suffix"))
    for found in (repeats.remove_repeats(docs), scoring.score_documents(docs, F.lit(False)), simhash.near_duplicates(docs), sharding.shard_documents(docs),
                  decontamination.find_contamination(docs, items), packing.pack_documents(docs, packing.read_tokenizer()), quality.judge_documents(docs, labels),
                  toxicity.score_documents(docs, labels, F.lit(True)), language.identify(evidence, language.fit_trigrams(docs))):
        assert found.count() == 0
    some = documents(spark, ["one text", None])
    assert decontamination.find_contamination(some, items).where("n_hit = 0").count() == 2
    assert toxicity.score_documents(some, labels, F.lit(True)).where("score = 0.5").count() == 2
    assert quality.judge_documents(some, labels).count() == scoring.score_documents(some, F.lit(True)).count() == 2
