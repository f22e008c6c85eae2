"""Structured Streaming jobs over the order book pages and re-sent documents.

Pages (and documents) arrive as files in a landing folder; each micro-batch
takes up to ``files_per_batch`` new files. Every job keeps its progress and
operator state in a checkpoint folder, so it can stop at any point and
resume from the checkpoint without losing or doubling records. Sinks are
either the exactly-once file sink (append) or ``foreachBatch`` writes that
are idempotent per batch id (a replayed batch rewrites the same output).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import parsing as P
from ..operators.rolling import rolling_median
from ..session import Stages
from ..sources.order_documents import checked_documents, document_records
from ..sources.order_feed import RECORD_FIELDS, fingerprint, q, record_copies
from ..sources.store import FolderStore
from ..sources.tables import read_table
from ..plans.delivery import ORDER_COLUMNS, SLOT_FIELDS
from ..plans.forecast import FORECAST_COLUMNS, INITIAL, TIME


def file_stream(
    spark: SparkSession, path: str, *, name_glob: str = "*", files_per_batch: int | None = None, schema=None
) -> DataFrame:
    """Stream the Parquet files under ``path`` whose names match ``name_glob``,
    oldest first. ``files_per_batch`` limits a micro-batch; by default it
    takes all files there are, spread over all tasks."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", name_glob).parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table of ``folder``, be it one file or a folder of files."""
    schema = read_table(spark, folder, name).schema
    pattern = f"{folder.rstrip('/')}/{{{name}}}.parquet"  # a pattern, as a stream takes no plain path of a file
    return file_stream(spark, pattern, files_per_batch=files_per_batch, schema=schema)


def _append_batch(path: str):
    """A foreachBatch writer with a folder per batch: a batch that is run
    again replaces its own rows and no others."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Per ``key`` the row of the latest batch that wrote it."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("batch_id").desc()))
    return spark.read.parquet(path).withColumn("_rank", rank).where("_rank = 1").drop("_rank", "batch_id")


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to consume its input, and surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, checkpoint: str, *, mode: str = "append", sink: str | None = None,
           batch: Callable | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format("parquet").option("path", sink).start()


# -- record ingest -------------------------------------------------------------


def distinct_record_stream(pages: DataFrame) -> DataFrame:
    """Records of streamed pages, each distinct set of 24 fields once.

    A digest of each record seen is kept in the checkpointed state store, so
    a record repeated in any later batch is dropped.
    """
    return record_copies(pages, with_page=False).withColumn("_seen", fingerprint()).dropDuplicates(["_seen"]).drop("_seen")


def ingest_orders(pages: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct record once to the Parquet folder ``sink``."""
    return _start(distinct_record_stream(pages), checkpoint, sink=sink, name=None)


def upsert_orders(pages: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Add each batch's latest copy of every order to ``table``.

    A batch writes only its own rows; ``read_upserted`` picks the current row
    per _id. So the cost of a batch doesn't grow with the table, and a batch
    that fails or runs twice loses and doubles nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_batch(table)(_latest_copies(batch), batch_id)

    return _start(record_copies(pages), checkpoint, batch=write)


def _latest_copies(copies: DataFrame) -> DataFrame:
    latest = Window.partitionBy("_id").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc())
    return copies.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """One row per _id: the copy fetched last over all batches."""
    current = _latest_copies(spark.read.parquet(table))
    return current.select(*[q(f) for f in RECORD_FIELDS], "page_id", "fetched_at")


# -- joined to the forecast ------------------------------------------------------


def delivered_stream(wind: DataFrame, pages: DataFrame, fields: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Stream-static join: each record copy with the forecast rows of its slot.
    ``fields`` names the record fields to read."""
    right = record_copies(pages, with_page=False, fields=fields).withColumn(
        "_delivery", P.delivery_time(q("DeliveryStart"))
    )
    left = wind.where(F.col(TIME).isNotNull())
    joined = right.join(left, right["_delivery"] == left[TIME], "inner")
    return joined.select(*[F.col(c) for c in FORECAST_COLUMNS], *[q(c) for c in fields])


def stream_delivered(wind: DataFrame, pages: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return _start(delivered_stream(wind, pages), checkpoint, sink=sink)


def _replace_table(path: str):
    """A foreachBatch writer that replaces a small result table whole."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def period_volume_stream(wind: DataFrame, pages: DataFrame, key: str) -> DataFrame:
    """Running forecast and volume totals per delivery day or ISO week."""
    joined = delivered_stream(wind, pages, SLOT_FIELDS).withColumn("_slot", P.delivery_time(q("DeliveryStart")))
    keys = {"day": P.day_key("_slot"), "week": P.iso_week("_slot")}
    return joined.groupBy(keys[key].alias(key)).agg(
        F.sum(INITIAL).alias("sum_initialForecastSpnGeneration"),
        F.sum(P.decimal_text(q("ExecutedVolume"))).alias("_volume"),
    )


def stream_period_volume(wind: DataFrame, pages: DataFrame, key: str, table: str, checkpoint: str) -> StreamingQuery:
    """Keep per-period totals in the state store; each batch replaces the
    (small, one row per period) result table with the full running totals."""
    totals = period_volume_stream(wind, pages, key).select(
        key,
        F.col("sum_initialForecastSpnGeneration").cast("double"),
        F.col("_volume").cast("double").alias("sum_ExecutedVolume"),
    )
    return _start(totals, checkpoint, mode="complete", batch=_replace_table(table))


def stream_efa_blocks(pages: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Distinct records counted in four-hour EFA windows of delivery time.

    Windows start at 23:00, 03:00, ..., 19:00; without a watermark no late
    record is dropped, and the window totals live in the state store.
    """
    records = distinct_record_stream(pages).withColumns(
        {"_delivery": P.delivery_time(q("DeliveryStart")), "_volume": P.decimal_text(q("ExecutedVolume"))}
    ).where(F.col("_delivery").isNotNull())
    windows = records.groupBy(F.window("_delivery", "4 hours", startTime="3 hours").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_volume").cast("double").alias("volume")
    )
    return _start(
        windows.select(F.col("w.start").alias("window_start"), "orders", "volume"),
        checkpoint,
        mode="complete",
        batch=_replace_table(table),
    )


def stream_slot_totals(pages: DataFrame, sink: str, checkpoint: str, *, lateness: timedelta) -> StreamingQuery:
    """Slot totals of executed volume with a watermark on delivery time.

    Each batch writes the slots it changed, open ones included;
    ``read_latest`` gives the current totals. Records of slots that the
    watermark (latest delivery seen minus ``lateness``) has passed are
    dropped as too late, and their state is freed.
    """
    copies = record_copies(pages, with_page=False, fields=SLOT_FIELDS).withColumns(
        {"_delivery": P.delivery_time(q("DeliveryStart")), "_volume": P.decimal_text(q("ExecutedVolume"))}
    ).where(F.col("_delivery").isNotNull())
    seconds = int(lateness.total_seconds())
    totals = (
        copies.withWatermark("_delivery", f"{seconds} seconds")
        .groupBy(F.window("_delivery", "30 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("copies"), F.sum("_volume").cast("double").alias("volume"))
        .select(F.col("w.start").alias("slot"), "copies", "volume")
    )
    return _start(totals, checkpoint, mode="update", batch=_append_batch(sink))


def stream_rolling_median(wind: DataFrame, pages: DataFrame, table: str, checkpoint: str,
                          width: timedelta = timedelta(hours=6)) -> StreamingQuery:
    """Keep slot totals and their trailing medians up to date.

    Slot totals are a streaming aggregation (state per slot); each batch
    receives the slots it changed, merges them into the stored totals and
    recomputes the medians of the slots whose window they touch: from the
    earliest changed slot to ``width`` after the latest.
    """
    spark = pages.sparkSession
    joined = delivered_stream(wind, pages, SLOT_FIELDS).withColumn("_slot", P.delivery_time(q("DeliveryStart")))
    slot_totals = joined.groupBy(F.col("_slot").alias("slot")).agg(
        F.sum(INITIAL).alias("initial"),
        F.sum(P.truncate_to_long(P.decimal_text(q("ExecutedVolume")))).alias("volume"),
    )
    store = FolderStore(spark, table)
    width_us = int(width / timedelta(microseconds=1))

    def merge(changed: DataFrame) -> None:
        stored = store.read("slot_totals")
        merged = changed if stored is None else stored.join(changed.select("slot"), "slot", "left_anti").unionByName(changed)
        merged = store.replace("slot_totals", merged)
        bounds = changed.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
        lo_hi = F.unix_micros(F.col("slot"))
        affected = merged.join(
            bounds,
            (lo_hi >= F.unix_micros("lo") - F.lit(width_us)) & (lo_hi < F.unix_micros("hi") + F.lit(width_us)),
        ).drop("lo", "hi")
        recomputed = rolling_median(
            affected.select(
                F.col("slot").alias(TIME),
                F.col("initial").cast("double").alias(INITIAL),
                F.col("volume").cast("long").alias("ExecutedVolume"),
            ),
            TIME, [INITIAL, "ExecutedVolume"], width,
        ).join(bounds, (F.unix_micros(TIME) >= F.unix_micros("lo")) & (F.unix_micros(TIME) < F.unix_micros("hi") + F.lit(width_us))).drop("lo", "hi")
        old = store.read("medians")
        result = recomputed if old is None else old.join(recomputed.select(TIME), TIME, "left_anti").unionByName(recomputed)
        store.replace("medians", result)

    def update(batch: DataFrame, batch_id: int) -> None:
        with Stages(spark, "slot_totals") as stages:  # the batch's copy goes with the batch
            merge(stages.store(batch))

    return _start(slot_totals, checkpoint, mode="update", batch=update)


# -- re-sent documents ------------------------------------------------------------


def ingest_documents(files: DataFrame, records_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Unnest usable documents into ``records_path`` and list unusable ones in
    ``quarantine_path``. Each file counts once: file names seen before are
    dropped by checkpointed state, and each batch writes its own folder, with
    or without rows, so a replayed batch overwrites rather than doubles its output."""
    spark = files.sparkSession
    unique = files.dropDuplicates(["file_name"])

    def write(batch: DataFrame, batch_id: int) -> None:
        with Stages(spark, "documents") as stages:  # the batch's copy goes with the batch
            documents = stages.store(batch)
            issues = checked_documents(documents).where(F.col("reason").isNotNull()).select("file_name", "reason")
            for df, path in ((document_records(documents), records_path), (issues, quarantine_path)):
                _append_batch(path)(df, batch_id)

    return _start(unique, checkpoint, batch=write)
