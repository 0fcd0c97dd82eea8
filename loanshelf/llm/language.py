"""Language identification by combining evidence with Bayes' rule.

The posterior of a language is the likelihood of the text under its byte trigrams, times the chance that
such a text declares the language that it declares, times the prior of its host. Host priors are shrunk
towards those of the address suffix, and these towards the whole collection, so that small hosts borrow
from larger groups. Priors and declaration chances are grouped sums over all rows. An extra class with
even trigram chances stands for text in none of the languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from loanshelf.llm.text import lower_ascii, mix, text_slices
from loanshelf.session import written

SAMPLE_DOCUMENTS = 500
SLOT_BITS = 16
UNKNOWN = "und"
SMOOTHING_ROWS = 20.0
EFFECTIVE_TRIGRAMS = 60

_MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


@dataclass
class TrigramModel:
    """Log chances of byte trigrams (hashed to slots) in each language; the last language is UNKNOWN."""

    languages: list[str]
    logs: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the trigrams that hold a letter, and the document of each."""
    data = lower_ascii(data)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    codes = np.where(letter, data, 32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slots = mix(codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]) & np.uint64((1 << SLOT_BITS) - 1)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keep = letter[1:-1] & (doc[2:] == doc[:-2])
    return slots[keep].astype(np.int64), doc[1:-1][keep]


def fit_trigrams(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> TrigramModel:
    """Counts trigrams in at most `per_language` documents of each value of `lang`."""
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language)
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select("lang", "text").toArrow()  # bounded by per_language
    languages = sorted(set(sample["lang"].to_pylist()))
    counts = np.full((len(languages), 1 << SLOT_BITS), 0.1)
    for part in text_slices(iter(sample.to_batches())):
        slots, doc = _trigrams(part.data, part.bounds)
        spoken = np.searchsorted(languages, part.rows.column("lang").to_pylist()) if languages else doc
        np.add.at(counts, (spoken[doc], slots), 1)
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return TrigramModel([*languages, UNKNOWN], np.concatenate([logs, np.full((1, 1 << SLOT_BITS), -SLOT_BITS * np.log(2))]).astype(np.float32))


def text_evidence(rows: DataFrame, model: TrigramModel, key: str, *extra: str) -> DataFrame:
    """key, `extra` columns, n_trigrams, and the text's share for each language (`evidence`, summing to 1).

    Neighbouring trigrams repeat each other, so a text counts like EFFECTIVE_TRIGRAMS independent ones at most.
    Markup is removed where `text` holds any.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a fixed size for each language

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            slots, doc = _trigrams(part.data, part.bounds)
            count = np.bincount(doc, minlength=len(part))
            logs = np.stack([np.bincount(doc, x[slots], len(part)) for x in model.logs], axis=1)
            logs *= (np.minimum(count, EFFECTIVE_TRIGRAMS) / np.maximum(count, 1))[:, None]
            share = np.exp(logs - logs.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            ends = pa.array(np.arange(len(part) + 1) * share.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*(part.rows.column(c) for c in (key, *extra)), pa.array(count), pa.ListArray.from_arrays(ends, pa.array(share.ravel()))],
                                             [key, *extra, "n_trigrams", "evidence"])

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, *extra))
    return rows.select(key, *extra, "text").mapInArrow(weigh, f"{kinds}, n_trigrams long, evidence array<double>")


def _sums(languages: int) -> list[Column]:
    return [F.sum(F.col("evidence")[i]).alias(f"n{i}") for i in range(languages)]


def identify(rows: DataFrame, model: TrigramModel, key: str = "doc_id") -> DataFrame:
    """Most probable language of every row of `rows`: `key`, text, declared (language code), host and suffix.

    Returns key, lang, probability and accepted, which is false for texts without letters and for those in
    none of the known languages. Other columns are ignored. A null declaration, host or suffix is no
    evidence of its own: such rows share the prior of the group that they form. Repeated rows are judged
    one by one; an empty table gives an empty result.
    """
    languages = model.languages
    code = F.lower(F.substring_index(F.trim("declared"), "-", 1))
    stated = F.when(code.isin(languages[:-1]), code).when(code.isNotNull() & (code != ""), "other")
    known = rows.select(key, "text", stated.alias("declared"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("host", "suffix")))
    weighed = written(text_evidence(known, model, key, "declared", "host", "suffix"), "language-evidence")
    n = len(languages)
    table = {r[0]: np.array(r[1:], dtype=float) for r in weighed.where("declared is not null").groupBy("declared").agg(*_sums(n)).collect()}  # a row for each language
    total = sum(table.values(), np.zeros(n))
    chance = {k: (v + 1) / (total + n) for k, v in table.items()}
    everywhere = np.array(weighed.agg(*_sums(n)).first(), dtype=float) if table or weighed.limit(1).count() else np.ones(n)
    everywhere = (everywhere + 1) / (everywhere.sum() + n)

    hosts = weighed.groupBy("suffix", "host").agg(*_sums(n), F.count("*").alias("rows"))
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"n{i}").alias(f"s{i}") for i in range(n)), F.sum("rows").alias("suffix_rows"))
    prior = lambda i: (F.col(f"s{i}") + SMOOTHING_ROWS * float(everywhere[i])) / (F.col("suffix_rows") + SMOOTHING_ROWS)
    priors = hosts.join(suffixes, "suffix").select(
        "suffix", "host", "rows", F.array(*(F.col(f"n{i}") for i in range(n))).alias("host_sums"), F.array(*(prior(i) for i in range(n))).alias("suffix_prior"))
    # A row's own text must not count twice, so it is taken out of its host's sums.
    others = lambda i: (F.greatest(F.col("host_sums")[i] - F.col("evidence")[i], F.lit(0.0)) + SMOOTHING_ROWS * F.col("suffix_prior")[i]) / (F.col("rows") - 1 + SMOOTHING_ROWS)
    declared = lambda i: F.coalesce(*(F.when(F.col("declared") == k, F.lit(float(v[i]))) for k, v in chance.items()), F.lit(1.0))
    joined = weighed.join(priors, ["suffix", "host"])
    ranked = joined.select(key, "n_trigrams", F.array(*(F.struct((F.col("evidence")[i] * declared(i) * others(i)).alias("weight"), F.lit(x).alias("lang"))
                                                        for i, x in enumerate(languages))).alias("ranked"))
    best = F.array_max("ranked")
    whole = F.aggregate("ranked", F.lit(0.0), lambda a, x: a + x["weight"])
    return ranked.select(key, best["lang"].alias("lang"), (best["weight"] / whole).alias("probability"),
                         ((F.col("n_trigrams") > 0) & (best["lang"] != UNKNOWN)).alias("accepted"))


def page_rows(pages: DataFrame) -> DataFrame:
    """page_id, visible text, declared markup language, host and address suffix of web pages (page_id, url, html)."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_MARKUP.sub(" ", x or "") for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("page_id", "declared", "host")] + [pa.array(texts, pa.string())], ["page_id", "declared", "host", "text"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1)
    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "html", host.alias("host"), F.nullif(declared, F.lit("")).alias("declared"))
    return found.mapInArrow(strip, f"page_id {kind}, declared string, host string, text string").withColumn("suffix", F.substring_index("host", ".", -1))
