"""Every stage of the corpus pipeline on documents with null and repeated ids, repeated rows and clashing columns."""

import random

import corpus_pipeline
import pytest
from corpus import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, given_id long, left_text string, row string"
STAGES = dict(corpus_pipeline.STAGES)
RNG = random.Random(11)
LEAK, PASSAGE = sentence(RNG, 15), sentence(RNG, 60)
CLEAN = [sentence(RNG, 80) for _ in range(12)]
TEXTS = [*CLEAN, f"{sentence(RNG, 60)} {LEAK} {sentence(RNG, 60)}", CLEAN[0], *[f"{sentence(RNG, 70)} {PASSAGE} {sentence(RNG, 70)}" for _ in range(2)], None, "", "123 456"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents (the first copy has the same id as its original, one has none) and a benchmark that holds LEAK."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(None if i == 1 else 0 if i == len(CLEAN) + 1 else i, text, "en", "site", len(text or ""), i, "left", "row") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/none.parquet")
    spark.createDataFrame([("b1", LEAK), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run(spark, folder, stage, table="documents"):
    """Rows by their number in TEXTS."""
    docs = spark.read.parquet(f"{folder}/{table}.parquet")
    result = STAGES[stage](spark, docs, folder)
    assert result.columns == docs.columns
    rows = {r["given_id"]: r for r in result.collect()}
    assert all((r["left_text"], r["row"]) == ("left", "row") for r in rows.values())
    return rows


def test_language_identification_keeps_texts_with_letters(spark, folder):
    kept = run(spark, folder, "language identification")
    assert set(range(len(CLEAN))) <= set(kept) and not {len(TEXTS) - 1, len(TEXTS) - 2, len(TEXTS) - 3} & set(kept)
    assert kept[1]["doc_id"] is None and kept[1]["text"] == CLEAN[1]


def test_one_of_each_group_of_copies_stays(spark, folder):
    kept = run(spark, folder, "near copies")
    assert len({0, len(CLEAN) + 1} & set(kept)) == 1
    assert set(range(1, len(CLEAN) + 1)) <= set(kept)


def test_repeated_passages_are_cut(spark, folder):
    kept = run(spark, folder, "repeated passages")
    assert all(kept[i]["text"] == CLEAN[i] for i in range(1, len(CLEAN)))
    assert not {0, len(CLEAN) + 1} & set(kept)  # whole copies cut each other
    with_passage = [kept[i] for i in (len(CLEAN) + 2, len(CLEAN) + 3)]
    assert all(PASSAGE not in r["text"] and r["n_chars"] == len(r["text"]) > 0 for r in with_passage)


def test_benchmark_leaks_go(spark, folder):
    assert set(run(spark, folder, "benchmark leaks")) == set(range(len(TEXTS))) - {len(CLEAN)}


def test_every_document_is_packed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = STAGES["packing"](spark, docs, folder).collect()
    assert len(pieces) == len(TEXTS) and sum(p["doc_id"] is None for p in pieces) == 1


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_empty_tables(spark, folder, stage):
    assert STAGES[stage](spark, spark.read.parquet(f"{folder}/none.parquet"), folder).count() == 0
