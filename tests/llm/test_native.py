"""Exact copies, shards and the page archive against SQL and plain Python."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from gridlake.llm import archive, exact_copies, sharding
from gridlake.session import Stages
from tests.frames import assert_same_rows, sql_rows


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compare(df, folder, sql):
    expected = sql_rows(folder, sql)
    assert_same_rows(df.select(*expected.columns).toPandas(), expected)


def test_exact_copies(spark, folder):
    compare(exact_copies.document_copies(spark, folder), folder, exact_copies.EXACT_COPIES_SQL)


def test_long_copies_with_other_spaces(spark):
    long = "".join(random.Random(1).choices("abc. ", k=90_000))
    texts = [long, long.replace(" ", "\n\t "), long[:-1] + "x", None, "", "  ", "a b", "ab"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, group_size int")
    rows = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.exact_copies(docs).collect()}
    assert rows == {0: (1, 2), 1: (1, 2), 2: (2, 1), 3: (5, 3), 4: (5, 3), 5: (5, 3), 6: (6, 1), 7: (7, 1)}
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_page_archive(spark, folder):
    compare(archive.archived_pages(spark, folder), folder, archive.ARCHIVED_PAGES_SQL)


def test_whole_records(spark):
    big = "é" * 600
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "http://b", None), (4, "http://b", "small"), (5, "http://c", "small")]
    with Stages(spark, "test") as stages:
        path = stages.new_folder()
        archive.write_archive(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int"), path, captured_at="2024-01-01T00:00:00Z")
        assert spark.read.parquet(f"{path}/payloads").count() == 3
        records = {r.page_id: bytes(r.record) for r in archive.read_records(spark, path).collect()}
    for page_id, _, html in pages:
        header, rest = records[page_id].split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        payload = (html or "").encode()
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert len(rest) == int(fields["Content-Length"]) + 4 and "X" not in fields
        assert rest.split(b"\r\n\r\n", 1)[1] == (b"" if page_id == 1 else payload) + b"\r\n\r\n"
        assert fields["WARC-Type"] == ("revisit" if page_id == 1 else "response")


def test_smallest_capacity_matches_all_cuts():
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 3, 9, 40]) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        largest = lambda at: max(sum(sizes[a:b]) for a, b in zip((0, *at), (*at, len(sizes))))
        best = min(largest(at) for at in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert sharding.smallest_capacity(sizes, shards) == best
        assert largest(sharding.cuts(sizes, shards)) == best and len(sharding.cuts(sizes, shards)) == shards - 1


def test_shards(spark, folder):
    rows = sharding.document_shards(spark, folder).toPandas()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").toPandas()
    assert sorted(rows.doc_id) == sorted(texts.doc_id)
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sums = rows.groupby("shard")["size"].sum()
    groups = texts.assign(size=texts.text.map(lambda t: len((t or "").encode()) + 8)).groupby("text", dropna=False)["size"].sum()
    assert len(sums) == 24 and sums.max() - sums.min() <= 2 * groups.max()
    assert rows.merge(texts, on="doc_id").groupby("text", dropna=False).shard.nunique().max() == 1


def test_shards_of_odd_tables(spark):
    docs = spark.createDataFrame([(k, "same", 0) for k in range(50)] + [(k, None, 0) for k in (90, 91, 91)] + [(99, "x" * 100, 0)], "doc_id long, text string, shard int")
    rows = sharding.even_shards(docs, 3).collect()
    assert len(rows) == 54 and len({r.shard for r in rows if r.doc_id < 50}) == 1 and {r.shard for r in rows} == {0, 1, 2}
    assert sharding.even_shards(docs.where("false"), 3).count() == 0
