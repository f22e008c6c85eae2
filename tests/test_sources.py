"""Feed readers and the re-sent document check, on inputs built here."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from gridlake.sources.document_json import NO_ENVELOPE, NO_RECORDS, NOT_JSON, check
from gridlake.sources.files import read_feed, write_csv
from gridlake.sources.order_documents import document_issues, document_records


def test_check_keeps_bare_numbers_as_written():
    reason, records = check('{"result": {"records": [{"_id": 7, "ExecutedVolume": 12.50, "1P": 1e3, "EFA": 0}]}}')
    assert reason is None
    (row,) = json.loads(records)
    assert row == {"_id": "7", "ExecutedVolume": "12.50", "1P": "1e3", "EFA": "0"}


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"result": {"records": [{"_id": 1}', NOT_JSON),  # cut off mid-document
        ("<html><body>502 Bad Gateway</body></html>", NOT_JSON),
        ('{"x": 1} trailing', NOT_JSON),
        ('{"records": [{"_id": 1}]}', NO_ENVELOPE),
        ('{"result": 5}', NO_ENVELOPE),
        ("[1, 2]", NO_ENVELOPE),
        ('{"result": {"records": null}}', NO_RECORDS),
        ('{"result": {}}', NO_RECORDS),
        ('{"result": {"records": 7}}', NO_RECORDS),
        ('{"result": {"records": []}}', None),
    ],
)
def test_check_reasons(body, reason):
    assert check(body)[0] == reason


def test_documents_to_records_and_issues(spark):
    # Order documents made up for the test.
    rows = [
        ("a.json", '{"result": {"records": [{"_id": 1, "ExecutedVolume": 12.50}, {"_id": 2, "MemberName": " X "}]}}'),
        ("b.json", '{"records": []}'),
        ("c.json", '{"result": {"records": []}}'),
        ("d.json", "not json"),
    ]
    files = spark.createDataFrame(rows, "file_name string, body string").selectExpr(
        "file_name", "current_timestamp() AS received_at", "body"
    )
    recs = {(r.file_name, r._id): r for r in document_records(files).collect()}
    assert set(recs) == {("a.json", 1), ("a.json", 2)}
    assert recs[("a.json", 1)].ExecutedVolume == "12.50"
    assert recs[("a.json", 2)].MemberName == " X " and recs[("a.json", 2)].ExecutedVolume is None
    issues = {(r.file_name, r.reason) for r in document_issues(files).collect()}
    assert issues == {("b.json", NO_ENVELOPE), ("d.json", NOT_JSON)}


def test_read_feed_rejects_unknown_format(spark, scratch_dir):
    with pytest.raises(ValueError):
        read_feed(spark, scratch_dir, "xml")


def test_read_feed_reports_missing_path(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        read_feed(spark, f"{scratch_dir}/absent", "csv").collect()


def test_csv_round_trip_keeps_awkward_values(spark, scratch_dir):
    rows = [("1", "a,b", ' padded "quoted" '), ("2", "line\nbreak", None), ("3", "", "x")]
    df = spark.createDataFrame(rows, "Column1 string, note string, other string")
    write_csv(df, f"{scratch_dir}/csv")
    back = read_feed(spark, f"{scratch_dir}/csv", "csv")
    assert back.schema.simpleString() == "struct<Column1:string,note:string,other:string>"
    got = sorted(back.collect(), key=lambda r: r.Column1)
    assert [tuple(r) for r in got[:2]] == rows[:2]


def test_documents_reach_the_checker_in_small_batches(spark):
    # Arrow batches hold thousands of documents, each of any size.
    files = spark.createDataFrame([("a", None, '{"result": {"records": []}}')], "file_name string, received_at timestamp, body string")
    plan = document_records(files)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
