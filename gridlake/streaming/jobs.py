"""Streaming jobs run over a table folder until its files are consumed.

Each ``name(spark, folder)`` function streams the folder's order files with
a fresh checkpoint under the shared folder, waits until every available
file is processed, and returns the stored result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.forecast import clean_forecast
from ..session import cut_lineage, run_folder, use_utc
from ..sources.store import FolderStore
from ..sources.tables import FORECAST_FEED, ORDER_FILES, ORDER_PAGES, read_table
from . import orders as S
from .delivered import join_feeds, read_delivered
from .forecast import fill_forecast, read_filled


def _pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return S.table_stream(spark, folder, ORDER_PAGES)


def _wind(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(spark, clean_forecast(read_table(spark, folder, FORECAST_FEED)))


def orders_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "streams/orders_ingest")
    S.run_until_done(S.ingest_orders(_pages_stream(spark, folder), f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink")


def stream_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "streams/orders_upsert")
    S.run_until_done(S.upsert_orders(_pages_stream(spark, folder), f"{root}/table", f"{root}/checkpoint"))
    return S.read_upserted(spark, f"{root}/table")


def stream_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "streams/delivered")
    pages = _pages_stream(spark, folder)
    S.run_until_done(S.stream_delivered(_wind(spark, folder), pages, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink")


def _period(spark: SparkSession, folder: str, key: str) -> DataFrame:
    root = run_folder(spark, f"streams/{key}_volume")
    pages = _pages_stream(spark, folder)
    S.run_until_done(S.stream_period_volume(_wind(spark, folder), pages, key, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _period(spark, folder, "day")


def stream_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _period(spark, folder, "week").withColumn("week", F.col("week").cast("int"))


def stream_efa_block_volume(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "streams/efa_blocks")
    S.run_until_done(S.stream_efa_blocks(_pages_stream(spark, folder), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_slot_totals_watermark(spark: SparkSession, folder: str, lateness: timedelta = timedelta(days=2)) -> DataFrame:
    root = run_folder(spark, "streams/slot_totals")
    pages = _pages_stream(spark, folder)
    S.run_until_done(S.stream_slot_totals(pages, f"{root}/sink", f"{root}/checkpoint", lateness=lateness))
    return S.read_latest(spark, f"{root}/sink", "slot")


def stream_rolling_median(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "streams/rolling_median")
    pages = _pages_stream(spark, folder)
    S.run_until_done(S.stream_rolling_median(_wind(spark, folder), pages, f"{root}/table", f"{root}/checkpoint"))
    return FolderStore(spark, f"{root}/table").read("medians")


def order_files_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "streams/order_files")
    files = S.table_stream(spark, folder, ORDER_FILES)
    S.run_until_done(S.ingest_documents(files, f"{root}/records", f"{root}/quarantine", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/records").drop("batch_id")


def stream_forecast_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned forecast, kept current while the feed's lines arrive."""
    use_utc(spark)
    root = run_folder(spark, "streams/forecast")
    S.run_until_done(fill_forecast(S.table_stream(spark, folder, FORECAST_FEED), f"{root}/table", f"{root}/checkpoint"))
    return read_filled(spark, f"{root}/table")


def stream_forecast_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered orders, kept complete while both feeds still arrive."""
    root = run_folder(spark, "streams/forecast_orders")
    pages, feed = _pages_stream(spark, folder), S.table_stream(spark, folder, FORECAST_FEED)
    S.run_until_done(join_feeds(feed, pages, f"{root}/table", f"{root}/checkpoint"))
    return read_delivered(spark, f"{root}/table")
