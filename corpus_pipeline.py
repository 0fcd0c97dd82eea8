"""Corpus preparation from raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is written as Parquet and read again as
the next stage's `docs`. All stages but the last return the columns of `docs`. Rows are told apart by
their place in the input, so null or repeated document ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanshelf.llm import decontamination, language, packing, repeats, simhash
from loanshelf.session import written


def _numbered(docs: DataFrame) -> DataFrame:
    """Row number (as doc_id), text and the whole row of each document. `docs` must be a plain read of files.

    Columns of `docs` stay inside `row`, so none can clash with those that operators use.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("row"))


def _keep(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """Documents whose row number is in `marked`."""
    return rows.join(marked.select("doc_id"), "doc_id", "left_semi").select("row.*")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in a language that the collection knows; texts without letters or in no such language go."""
    rows = _numbered(docs)
    evidence = rows.select("doc_id", "text", F.col("row.lang").alias("declared"), F.col("row.source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    return _keep(rows, language.identify(evidence, language.fit_trigrams(docs)).where("accepted"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    rows = _numbered(docs)
    return _keep(rows, simhash.near_duplicates(rows, shingle_words=3, radius=3).where("component_id = doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur elsewhere out of the texts; documents of which nothing is left go."""
    rows = _numbered(docs)
    left = repeats.remove_repeats(rows, with_text=True).where("text <> ''").select("doc_id", "text")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select("doc_id", "row").join(left, "doc_id").select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that share no passage with a benchmark item."""
    rows = _numbered(docs)
    found = decontamination.find_contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _keep(rows, found.where("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences of 4096."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("language identification", identify_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
