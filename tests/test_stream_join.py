"""The join of two feeds that both still arrive equals the batch join."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlake.plans import market
from gridlake.streaming import jobs
from gridlake.streaming import orders as streams
from gridlake.streaming.delivered import join_feeds, read_delivered

from .frames import assert_same_rows


def test_both_feeds_in_parts_with_restarts(spark, odd, scratch_dir):
    """Orders come before their forecast and after it; the query stops twice."""
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("forecast_feed", "order_pages")}

    def land(name: str, part: int) -> None:
        rows = tables[name]
        rows.where(F.pmod(F.xxhash64(rows.columns[0], F.lit(5)), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")

    def run() -> None:
        both = [streams.file_stream(spark, f"{scratch_dir}/{name}", files_per_batch=1, schema=tables[name].schema) for name in tables]
        streams.run_until_done(join_feeds(*both, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"))

    tables["forecast_feed"].where("false").write.parquet(f"{scratch_dir}/forecast_feed")
    land("order_pages", 0)
    run()
    assert read_delivered(spark, f"{scratch_dir}/table").count() == 0
    for name, part in (("forecast_feed", 0), ("forecast_feed", 1), ("order_pages", 1)):
        land(name, part)
    run()
    assert read_delivered(spark, f"{scratch_dir}/table").count() > 0
    for name in tables:
        land(name, 2)
    run()
    expected = market.delivered_orders_job(spark, odd)
    assert_same_rows(read_delivered(spark, f"{scratch_dir}/table").toPandas(), expected.toPandas())


def test_whole_tables_and_tables_without_rows(spark, sf001, scratch_dir):
    assert_same_rows(jobs.stream_forecast_orders(spark, sf001).toPandas(), market.delivered_orders_job(spark, sf001).toPandas())
    for name in ("forecast_feed", "order_pages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").where("false").write.parquet(f"{scratch_dir}/{name}.parquet")
    assert jobs.stream_forecast_orders(spark, scratch_dir).count() == 0
