"""The JSON snapshot codec: strict reads, canonical writes, validation."""

import datetime as dt
import gzip
import glob
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from frames import frame

from loanshelf.sources import records_json as rj

# An invented record: three made-up branches, nanosecond time.
EXAMPLE = ('{"Biblionumber":4077,"Updated":"2025-03-09T18:40:12.250499731Z","ItemsTotal":6,'
           '"Checkouts1m":2,"Checkouts6m":13,"Branches":["east","north","west"],"Availability":["west"]}')


def docs(spark, *texts):
    return frame(spark, "stored_records", [dict(biblionumber=i + 1, doc=t) for i, t in enumerate(texts)])


def test_example_round_trips_with_time_cut_to_microseconds(spark):
    rec = rj.records_from_json(docs(spark, EXAMPLE)).collect()[0]
    assert rec["biblionumber"] == 4077 and rec["items_total"] == 6
    assert rec["checkouts_1m"] == 2 and rec["checkouts_6m"] == 13
    assert rec["branches"] == ["east", "north", "west"] and rec["availability"] == ["west"]
    out = rj.records_to_json(rj.records_from_json(docs(spark, EXAMPLE))).collect()[0]["json"]
    assert out == EXAMPLE.replace(".250499731Z", ".250499Z")


def test_offsets_missing_counts_and_empty_lists(spark):
    text = '{"Biblionumber":5,"Updated":"2026-07-01T04:15:48.5+01:00","ItemsTotal":3,"Branches":[],"Availability":null}'
    rec = rj.records_from_json(docs(spark, text)).collect()[0]
    assert (rec["checkouts_1m"], rec["checkouts_6m"], rec["branches"], rec["availability"]) == (0, 0, None, None)
    out = rj.records_to_json(rj.records_from_json(docs(spark, text))).collect()[0]["json"]
    assert out == ('{"Biblionumber":5,"Updated":"2026-07-01T03:15:48.5Z","ItemsTotal":3,'
                   '"Checkouts1m":0,"Checkouts6m":0,"Branches":null,"Availability":null}')


def test_strings_are_escaped_like_the_stored_format(spark):
    codes = ['a"b', "c\\d", "tab\there", "nl\nx", "<&>", "\x01", "sør"]
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), 1, 0, 0, codes, None)],
                               "biblionumber long, updated timestamp, items_total long, checkouts_1m long, "
                               "checkouts_6m long, branches array<string>, availability array<string>")
    out = rj.records_to_json(df).collect()[0]["json"]
    assert '["a\\"b","c\\\\d","tab\\there","nl\\nx","\\u003c\\u0026\\u003e","\\u0001","sør"]' in out
    back = rj.records_from_json(rj.records_to_json(df).withColumnRenamed("json", "doc")).collect()[0]
    assert back["branches"] == codes


# Deliberately corrupted documents, made up for the test.
MALFORMED = [
    '[1,2]', 'null', '"x"', '{bad', '{"Biblionumber":1} trailing', '{"Biblionumber":1,"ItemsTotal":"5"}',
    '{"Biblionumber":1,"ItemsTotal":5.5}', '{"Biblionumber":1,"Branches":3}', '{"Biblionumber":1,"Branches":[1,2]}',
    '{"Biblionumber":-1}', '{"Biblionumber":4294967296}', '{"Biblionumber":1,"Updated":7}',
    '{"Biblionumber":1,"Updated":"yesterday"}',
]


@pytest.mark.parametrize("text", MALFORMED)
def test_a_malformed_document_fails_the_read(spark, text):
    good = '{"Biblionumber":2,"Updated":"2026-01-01T00:00:00Z","ItemsTotal":1}'
    with pytest.raises(PySparkException):
        rj.records_from_json(docs(spark, good, text)).count()


def test_validation_reports_each_problem(spark):
    texts = [
        '{"Biblionumber":1,"Updated":"2026-01-01T00:00:00Z","ItemsTotal":1,"Checkouts1m":0,"Checkouts6m":0,'
        '"Branches":["a","b"],"Availability":["a"]}',
        '{"Biblionumber":9,"Updated":"2026-01-01T00:00:00Z","ItemsTotal":1,"Checkouts1m":0,"Checkouts6m":0}',
        '{"Biblionumber":3,"Updated":"2026-01-01T00:00:00Z","ItemsTotal":1}',
        '{"Biblionumber":4,"Updated":"2026-13-01T00:00:00Z","ItemsTotal":1,"Checkouts1m":0,"Checkouts6m":0}',
        '{"Biblionumber":5,"ItemsTotal":1,"Checkouts1m":0,"Checkouts6m":0,"Branches":["b","a"],"Availability":["a","a"]}',
        '{"Biblionumber":6,"Updated":"2026-01-01T00:00:00Z","ItemsTotal":-1,"Checkouts1m":3,"Checkouts6m":2}',
        '{"Biblionumber":"7"}',
    ]
    got = {(r[0], r[1]) for r in rj.snapshot_problems(docs(spark, *texts)).collect()}
    assert got == {(2, "key_mismatch"), (3, "missing_counts"), (4, "bad_time"), (5, "bad_time"),
                   (5, "unsorted"), (6, "negative"), (6, "checkouts_order"), (7, "malformed")}


def test_export_writes_gzip_json_lines(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="loanshelf-test-"), "export")
    rj.write_json_lines(rj.records_to_json(rj.records_from_json(docs(spark, EXAMPLE))), out)
    parts = glob.glob(os.path.join(out, "*.gz"))
    lines = [line for p in parts for line in gzip.open(p, "rt", encoding="utf-8").read().splitlines()]
    assert lines == [EXAMPLE.replace(".250499731Z", ".250499Z")]


@pytest.mark.parametrize("text", ['{"Biblionumber":5}] {}', '{"Biblionumber":5},{}', '{"Biblionumber":5,"Branches":["a",null]}', '{"ItemsTotal":5}', '{"Biblionumber":null}'])
def test_other_than_one_whole_record_fails(spark, text):
    with pytest.raises(PySparkException):
        rj.records_from_json(docs(spark, text)).collect()


def test_white_space_around_a_document_is_allowed(spark):
    assert rj.records_from_json(docs(spark, ' {"Biblionumber":5}\n')).select("biblionumber").collect()[0]["biblionumber"] == 5


def test_offsets_up_to_a_day_are_times_and_others_are_reported(spark):
    stamp = '{{"Biblionumber":{},"Updated":"2026-07-02T04:00:00{}","ItemsTotal":1,"Checkouts1m":0,"Checkouts6m":0,"Branches":null,"Availability":null}}'
    good = rj.records_from_json(docs(spark, stamp.format(1, "+19:00"), stamp.format(2, "-23:59"), stamp.format(3, "+23:59"))).orderBy("biblionumber").collect()
    assert [r["updated"] for r in good] == [dt.datetime(2026, 7, 1, 9), dt.datetime(2026, 7, 3, 3, 59), dt.datetime(2026, 7, 1, 4, 1)]
    bad = rj.snapshot_problems(docs(spark, stamp.format(1, "+25:00"), stamp.format(2, "+02:60"))).collect()
    assert len(bad) == 2 and {r["problem"] for r in bad} == {"bad_time"}


@pytest.mark.parametrize("time", ["", '"Updated":null,', '"Updated":"0001-01-01T00:00:00Z",'])
def test_a_record_without_a_time_has_the_zero_time(spark, time):
    records = rj.records_from_json(docs(spark, f'{{"Biblionumber":5,{time}"ItemsTotal":1}}'))
    assert records.selectExpr("date_format(updated, 'yyyy-MM-dd HH:mm:ss')").collect()[0][0] == "0001-01-01 00:00:00"
    [text] = [r["json"] for r in rj.records_to_json(records).collect()]
    assert '"Updated":"0001-01-01T00:00:00Z"' in text
    again = rj.records_from_json(docs(spark, text))
    assert again.exceptAll(records).isEmpty() and records.exceptAll(again).isEmpty()


def test_line_and_paragraph_separators_are_escaped(spark):
    records = spark.createDataFrame([(5, 1, 0, 0, ["a\u2028b\u2029c\u2027"], None, dt.datetime(2026, 1, 1))],
                                    "biblionumber long, items_total long, checkouts_1m long, checkouts_6m long, branches array<string>, availability array<string>, updated timestamp")
    [text] = [r["json"] for r in rj.records_to_json(records).collect()]
    assert '["a\\u2028b\\u2029c\u2027"]' in text
    assert rj.records_from_json(docs(spark, text)).collect()[0]["branches"] == ["a\u2028b\u2029c\u2027"]
