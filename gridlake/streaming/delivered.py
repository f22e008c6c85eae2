"""Delivered orders while the forecast and the order pages both still arrive.

Either side of a pair may come first, and a forecast value that was filled in
may change when later lines close its gap. So nothing that arrives is final:
each batch finds the delivery days that it touches and joins those anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from ..functions import parsing as P
from ..plans.delivery import ORDER_COLUMNS, delivered_orders
from ..plans.forecast import FORECAST_COLUMNS, TIME
from ..sources.order_feed import q, record_copies
from .forecast import read_filled, refilled
from .orders import _append_batch, _start


def _arrivals(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Both feeds as one: a row holds a forecast ``line``, or the ``copy`` of an
    order record and its delivery ``day``. Copies without a readable delivery
    time never find a slot and are left out."""
    lines = feed.select(F.struct(*FORECAST_COLUMNS).alias("line"))
    copies = record_copies(pages, with_page=False, fields=ORDER_COLUMNS).select(
        F.struct(*[q(c) for c in ORDER_COLUMNS]).alias("copy"), P.day_key(P.delivery_time(q("DeliveryStart"))).alias("day")
    )
    return lines.unionByName(copies.where("day IS NOT NULL"), allowMissingColumns=True)


def _lines(arrived: DataFrame) -> DataFrame:
    return arrived.where("day IS NULL").select("line.*")


def join_feeds(feed: DataFrame, pages: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Join two streams, the forecast's lines and the order pages, into ``table``.

    One query reads both, so one checkpoint covers them and no two writers
    meet. Everything received is stored by delivery day; a batch reads the days
    of its orders and of the forecast rows that it adds or changes, and replaces
    these days' pairs. A batch that runs again replaces its own output.
    """
    spark = feed.sparkSession
    arrivals = _arrivals(feed, pages)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Rebalanced by day, each day of a batch is a few files, and a crowded day several.
        own_folder = f"{table}/received/batch_id={batch_id}"
        batch.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(own_folder)
        own = spark.read.schema(arrivals.schema).parquet(own_folder)
        received = spark.read.schema(arrivals.schema).parquet(f"{table}/received")
        _append_batch(f"{table}/filled")(refilled(_lines(received), _lines(own)), batch_id)

        day = P.day_key(TIME).alias("day")
        wind = read_filled(spark, table)
        touched = own.select("day").union(spark.read.parquet(f"{table}/filled/batch_id={batch_id}").select(day))
        # At most the days that the forecast covers.
        days = [row.day for row in wind.select(day).distinct().join(touched, "day", "left_semi").collect()]
        copies = received.where(F.col("day").isin(days)).select("copy.*")
        pairs = delivered_orders(wind.where(day.isin(days)), pages, orders=copies)
        pairs.withColumn("day", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/pairs")

    return _start(arrivals, checkpoint, batch=write)


def read_delivered(spark: SparkSession, table: str) -> DataFrame:
    """The pairs as of the latest batch: the twelve forecast columns, then the
    23 record fields other than EFA."""
    # The columns are named, as a table without pairs has no file that tells them.
    columns = StructType([read_filled(spark, table).schema[c] for c in FORECAST_COLUMNS])
    for name in ORDER_COLUMNS:
        columns = columns.add(name, LongType() if name == "_id" else StringType())
    return spark.read.schema(columns.add("day", StringType())).parquet(f"{table}/pairs").drop("day")
