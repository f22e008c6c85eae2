"""Stored tables: jobs run twice, merges in parts, failed writes, and streams
over tables of one file and of many."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridlake.plans import market, orders
from gridlake.sources.store import FolderStore
from gridlake.streaming import jobs
from gridlake.streaming import orders as streams
from gridlake.streaming.forecast import fill_forecast, read_filled
from tests.frames import assert_same_rows


def test_merge_in_parts_and_after_a_failed_write(spark, scratch_dir):
    store = FolderStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, 5, "old"), (1, 7, "new"), (2, 3, "only"), (1, 6, "middle")], "id int, at int, what string")
    store.merge("t", rows.where("at < 6"), "id", [F.col("at").desc()])
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", rows.withColumn("what", F.raise_error(F.lit("made to fail")).cast("string")))
    assert {r.what for r in store.read("t").collect()} == {"old", "only"}
    for _ in range(2):
        merged = store.merge("t", rows.where("at >= 6"), "id", [F.col("at").desc()])
        assert {r.what for r in merged.collect()} == {"new", "only"}


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The same tables as folders of several files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("forecast_feed", "order_pages", "order_files"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.orders_stream_ingest, jobs.stream_orders_upsert, jobs.stream_slot_totals_watermark, jobs.order_files_stream_ingest])
def test_streams_read_files_and_folders(spark, sf001, parts, job):
    assert_same_rows(job(spark, parts).toPandas(), job(spark, sf001).toPandas())


def test_streams_merge_several_batches(spark, sf001, parts, scratch_dir):
    pages = streams.table_stream(spark, parts, "order_pages", files_per_batch=1)
    streams.run_until_done(streams.upsert_orders(pages, f"{scratch_dir}/orders", f"{scratch_dir}/c1"))
    assert_same_rows(streams.read_upserted(spark, f"{scratch_dir}/orders").toPandas(), orders.linear_orders_upsert(spark, sf001).toPandas())
    wind = market.wind_forecast_job(spark, sf001)
    streams.run_until_done(streams.stream_rolling_median(wind, pages, f"{scratch_dir}/median", f"{scratch_dir}/c2"))
    assert_same_rows(FolderStore(spark, f"{scratch_dir}/median").read("medians").toPandas(), market.rolling_median_job(spark, sf001).toPandas())


def test_open_slots_are_reported(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/order_pages.parquet")
    delivered = orders.record_copies(pages, with_page=False, fields=["DeliveryStart"]).select(orders.P.delivery_time("DeliveryStart").alias("t"))
    totals = jobs.stream_slot_totals_watermark(spark, sf001).agg(F.sum("copies"), F.max("slot")).first()
    assert tuple(totals) == tuple(delivered.where("t is not null").agg(F.count("*"), F.max("t")).first())


def test_forecast_filled_from_scattered_batches(spark, odd, scratch_dir):
    """Lines arrive in random order, stop half-way and go on from the checkpoint."""
    lines = spark.read.parquet(f"{odd}/forecast_feed.parquet").repartition(6, F.xxhash64("Column1", F.lit(3)))
    for part in range(6):
        landed = lines.where(F.spark_partition_id() == part).coalesce(1)
        landed.write.mode("append").parquet(f"{scratch_dir}/landing")
        if part in (2, 5):
            feed = streams.file_stream(spark, f"{scratch_dir}/landing", files_per_batch=1)
            streams.run_until_done(fill_forecast(feed, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"))
    rows = read_filled(spark, f"{scratch_dir}/table")
    assert_same_rows(rows.toPandas(), market.wind_forecast_job(spark, odd).toPandas())


def test_no_usable_document(spark, scratch_dir):
    files = spark.createDataFrame([("a.json", "not a document")], "file_name string, body string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    files.write.parquet(f"{scratch_dir}/order_files.parquet")
    assert jobs.order_files_stream_ingest(spark, scratch_dir).count() == 0


def test_a_new_version_closes_the_stored_one(spark, odd, scratch_dir):
    """Pages that arrive later close the versions stored before them."""
    pages = spark.read.parquet(f"{odd}/order_pages.parquet")
    middle = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    pages.where(F.col("fetched_at") <= middle).write.parquet(f"{scratch_dir}/order_pages.parquet")
    orders.order_versions_history(spark, scratch_dir)
    pages.where(F.col("fetched_at") > middle).write.mode("append").parquet(f"{scratch_dir}/order_pages.parquet")
    orders.order_versions_history(spark, scratch_dir)
    history = defaultdict(dict)
    copies = orders.record_copies(pages).collect()
    for r in sorted(copies, key=lambda r: (r.fetched_at, r.page_id, r.pos)):
        history[r._id].setdefault(tuple(r[:24]), r)
    expected = set()
    for _id, versions in history.items():
        rows = list(versions.values())
        for k, r in enumerate(rows):
            later = rows[k + 1].fetched_at if k + 1 < len(rows) else None
            expected.add((_id, k + 1, r.ExecutedVolume, r.TradeID, r.fetched_at, later, later is None))
    stored = FolderStore.of_input(spark, scratch_dir).read("order_versions")
    names = ["_id", "version", "ExecutedVolume", "TradeID", "valid_from", "valid_to", "is_current"]
    got = [tuple(r) for r in stored.select(*names).collect()]
    assert set(got) == expected and len(got) == len(expected) and any(not r[-1] for r in got)
