"""Jobs without equivalent SQL, checked against brute-force forms."""

import tempfile

from compare import normalise
from conftest import data_folder

from loanshelf.operators import changes
from loanshelf.plans import jobs
from loanshelf.sources import records_json
from loanshelf.sources.tables import CIRCULATION_TABLES, read_table, table_path

FOLDER = data_folder("sf0.01")


def test_source_scan_lands_every_row_unchanged(spark):
    landing = tempfile.mkdtemp(prefix="loanshelf-landed-") + "/set"
    counts = {r["table_name"]: r["row_count"] for r in jobs.source_scan(spark, FOLDER, landing).collect()}
    assert set(counts) == set(CIRCULATION_TABLES)
    for name in CIRCULATION_TABLES:
        source = read_table(spark, table_path(FOLDER, name), name)
        landed = read_table(spark, table_path(landing, name), name)
        assert counts[name] == source.count()
        assert normalise(landed.collect()) == normalise(source.collect())


def test_change_feed_holds_the_documents_of_changed_titles(spark):
    feed = jobs.changed_records_json(spark, FOLDER)
    nxt = changes.snapshot_apply(jobs.snapshot_diff(spark, FOLDER))
    diff = jobs.snapshot_diff(spark, FOLDER).where("change_type in ('new', 'updated')").select("biblionumber", "change_type")
    expected = records_json.records_to_json(nxt).join(diff, "biblionumber").select("biblionumber", "change_type", "json")
    assert normalise(feed.collect()) == normalise(expected.collect())
    assert all('"Updated":"2026-12-01T00:00:00Z"' in r["json"] for r in feed.collect())


def test_record_documents_round_trip_through_the_export(spark):
    docs = jobs.records_to_json(spark, FOLDER, tempfile.mkdtemp(prefix="loanshelf-export-") + "/out")
    back = records_json.records_from_json(docs.withColumnRenamed("json", "doc"))
    assert normalise(back.collect()) == normalise(jobs.records_from_json(spark, FOLDER).collect())
