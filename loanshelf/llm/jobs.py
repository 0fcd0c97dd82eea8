"""Corpus jobs over a folder of tables: each function takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanshelf.llm import alignment, decontamination, language, packing, passages, quality, repeats, scoring, sharding, simhash, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fixed fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; one in seven is held out from the model."""
    return scoring.score_documents(_table(spark, folder, "documents"), _fold(7) == 2)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur elsewhere in the corpus."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page from its text, markup and address."""
    model = language.fit_trigrams(_table(spark, folder, "documents"))
    return language.identify(language.page_rows(_table(spark, folder, "pages")), model, "page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document with the offending spans; one in five is held out from the model."""
    scored = toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(5) != 0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts share a shard where they fit."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document appears in benchmark items, and in which."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    judged = quality.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         F.pow(F.lit(10.0), "log_perplexity").alias("perplexity"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.read_tokenizer())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under two tokenizers, aligned, with how typical their links are for the corpus."""
    return alignment.align_tokens(_table(spark, folder, "documents"), packing.read_tokenizer(name="byte_bpe_50k.json"), alignment.read_model())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that the corpus has already had."""
    found = passages.remove_passages(_table(spark, folder, "documents"), length=20)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["first"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256", "spans")
