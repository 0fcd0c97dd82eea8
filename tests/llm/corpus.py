"""Small corpora built for the tests: made-up words, copies, shared passages and odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, row string, key string, block string"


def sentence(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "Bla", "tor", "mi", "sen", "RA", "é", "ost.", "und,"]) + rng.choice(["", "", "ka", "lo", "vi", "zu"]) for _ in range(n))


def texts(seed=1, n=60):
    """Texts with copies, near copies, a shared passage, periodic text, and null, empty and wordless ones."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    found = [sentence(rng, rng.randint(1, 200)) for _ in range(n)]
    found += [found[3]] * 3 + [found[4] + " end"] + [sentence(rng, 20) + " " + passage + "\n" + sentence(rng, 9) for _ in range(4)]
    return found + ["a" * 500, "ab " * 150, "é" * 150, None, "", " \t\n", "<|endoftext|> x", " one two", sentence(rng, 4000)]


def documents(spark, rows=None):
    """Documents with columns whose names operators also use inside."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, ["en", "de", None][i % 3], f"s{i % 4}", None, "x", "y", "z", "b") for i, t in enumerate(rows)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
