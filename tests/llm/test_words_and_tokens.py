"""Spelling variants, token alignment and passage removal against brute-force versions on small built rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from corpus import documents, sentence, texts
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from loanshelf.llm import alignment, packing, passages, spelling

# Texts made up for the test: control strings, byte fallback, split characters, and runs of spaces.
ODD = ["a  b ", "ﬁ é ½\n\tx", " ", "  lead", "<s>hi</s> 😀 <0x41> 🦒🦒 x", "<|endoftext|> a <|endoftext|>", "x\r\ny\x00z", "é", "\n", "a  b",
       "日本語 テキスト です。", "a ▁b ▁", "𐍈𐍈 𐍈", "é x", "don't I'll 'S it's", None, "", "a" * 3000 + " b", "x   y é à ü", "tab\t x\t y", "ÿ ÿ × ÷"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(rows, length):
    """Words left of each text, in order, without windows that came before."""
    seen, left = set(), []
    for text in rows:
        found = words_of(text)
        gone = [False] * len(found)
        for at in range(len(found) - length + 1):
            window = tuple(found[at:at + length])
            if window in seen:
                gone[at:at + length] = [True] * length
            seen.add(window)
        left.append([w for w, g in zip(found, gone) if not g])
    return left


@pytest.mark.parametrize("length", [1, 20])
def test_passages_that_came_before_go(spark, monkeypatch, length):
    monkeypatch.setattr(passages, "BUCKET_BYTES", 3000)
    rows = texts()
    found = {r.doc_id: r for r in passages.remove_passages(documents(spark, rows).repartition(5), length, with_text=True).collect()}
    assert len(found) == len(rows)
    for i, left in enumerate(without_repeats(rows, length)):
        assert found[i].text == " ".join(left) and found[i].n_words == len(words_of(rows[i]))
        assert found[i].kept_sha256 == hashlib.sha256(found[i].text.encode()).hexdigest()
        assert sum(s.stop - s["first"] for s in found[i].spans) == found[i].n_words - len(left)
        assert all(a.stop < b["first"] for a, b in zip(found[i].spans, found[i].spans[1:]))


def test_one_of_equal_documents_stays_even_without_ids(spark):
    text = sentence(random.Random(3), 40)
    rows = spark.createDataFrame([(None, text)] * 3 + [(None, "x")], "doc_id long, text string")
    left = [r.text for r in passages.remove_passages(rows, with_text=True).collect()]
    assert sorted(left) == sorted(["", "", " ".join(text.split()), "x"])
    assert passages.remove_passages(rows.limit(0)).count() == 0


def one_edit(word, other):
    """Whether one inserted, deleted or replaced letter makes `other` of `word`."""
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    short, long = sorted((word, other), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def vocabulary(texts):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


@pytest.mark.parametrize("group_words", [20_000, 4])
def test_spelling_variants(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "CHUNK_WORDS", 100)
    rng = random.Random(5)
    stock = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(150)] + ["aaaaa", "aaaaaa", "ÀÉaaa", "x" * 3000, "x" * 2999]
    rows = [rng.choice([" ", "—", "1", "\n"]).join(rng.choices(stock, [1 + 400 / (i + 1) for i in range(len(stock))], k=60)) for _ in range(60)] + [None, "", "Aaaaa AAAAA"]
    known = vocabulary(rows)
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        forms[word] = best if best and known[best] >= 2 * known[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    found = {r.word: tuple(r) for r in spelling.spelling_variants(documents(spark, rows), group_words=group_words).collect()}
    assert found == {w: (w, forms[w], root(w), n, len(near[w]), known.get(forms[w])) for w, n in known.items()}
    assert any(root(w) != forms[w] for w in known if forms[w])


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "ab cd"])).count() == 0
    assert spelling.spelling_variants(documents(spark).limit(0)).count() == 0


def token_bytes():
    """Encoders to (id, bytes) of both tokenizers, from the libraries' own decoders."""
    first = Tokenizer.from_str(packing.read_tokenizer(name="byte_bpe_50k.json"))
    first.encode_special_tokens = True
    letters = alignment._byte_letters()
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert decoders.ByteLevel().decode([x for x, b in letters.items() if b < 128]) == bytes(b for b in letters.values() if b < 128).decode()

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    return (lambda t: [(i, bytes(letters[x] for x in first.id_to_token(i))) for i in first.encode(" " + t, add_special_tokens=False).ids],
            lambda t: [(i, piece(i)) for i in second.encode(t)])


def cut_groups(tokens, cuts):
    """Ids of the tokens between byte offsets `cuts`."""
    groups, at, ids = [], 0, []
    for i, raw in tokens:
        ids.append(i)
        at += len(raw)
        if at in cuts:
            groups.append(ids)
            ids = []
    return groups


def ends(tokens):
    at, found = 0, set()
    for _, raw in tokens:
        at += len(raw)
        found.add(at)
    return found


@pytest.mark.parametrize("separate", [True, False])
def test_aligned_tokens(spark, monkeypatch, separate):
    rows = ODD + texts()
    if not separate:  # tokenizers that join across spaces see whole texts
        rows = ODD
        monkeypatch.setattr(alignment, "_cached", {})
    first, second = token_bytes()
    expected, counts = [], Counter()
    for text in rows:
        one, two = (first(text), second(text)) if text else ([], [])
        if any(b"".join(raw for _, raw in x) != b" " + (text or "").encode() for x in (one, two)):
            one, two = [], []
        cuts = ends(one) & ends(two)
        groups = list(zip(cut_groups(one, cuts), cut_groups(two, cuts)))
        expected.append((len(one), len(two), groups))
        counts.update((a[-1], b[-1]) for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    definition = packing.read_tokenizer(name="byte_bpe_50k.json")
    if not separate:
        definition = definition.replace('"normalizer":null', '"normalizer":{"type":"Sequence","normalizers":[]}').replace('"normalizer": null', '"normalizer": {"type":"Sequence","normalizers":[]}')
        assert not alignment.separable(definition)
    found = {r.doc_id: r for r in alignment.align_tokens(documents(spark, rows), definition, alignment.read_model()).collect()}
    assert len(found) == len(rows)
    for i, (n_a, n_b, groups) in enumerate(expected):
        row, links = found[i], [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(groups))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(counts[x] for x in links) and row.n_best == sum(counts[x] == most[x[1]] for x in links)


def test_token_links_and_empty_tables(spark):
    definition, model = packing.read_tokenizer(name="byte_bpe_50k.json"), alignment.read_model()
    rows = documents(spark, ["the the cat", "the", None])
    links = alignment.token_links(rows, definition, model).collect()
    assert sum(r.links for r in links) == sum(r.n_links for r in alignment.align_tokens(rows, definition, model).collect())
    assert max(r.links for r in links) == 3
    assert alignment.align_tokens(rows.limit(0), definition, model).count() == 0
