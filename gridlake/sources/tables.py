"""Columnar tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORECAST_FEED = "forecast_feed"
ORDER_PAGES = "order_pages"
ORDER_FILES = "order_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))
