"""Keeping the cleaned forecast current while its feed arrives.

The feed's lines arrive in any order and in batches of any size. A missing
value lies on the line between the known values around it, which may come
many batches later, so a filled value holds until a line near it arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import parsing as P
from ..plans.forecast import COLUMN1, TIME, VALUE_COLUMNS, clean_forecast, coerce_forecast
from .orders import _append_batch, _start, read_latest


def _around(known: DataFrame, low, high) -> tuple:
    """The times between which the known values before ``low`` and after
    ``high`` lie, for all columns; None where a column has no such value."""
    time = F.col(TIME)
    before = [F.max(F.when((time < low) & F.col(c).isNotNull(), time)) for c in VALUE_COLUMNS]
    after = [F.min(F.when((time > high) & F.col(c).isNotNull(), time)) for c in VALUE_COLUMNS]
    found = known.agg(*before, *after).first()  # one row of six times
    first, last = found[: len(before)], found[len(before) :]
    return None if None in first else min(first), None if None in last else max(last)


def _between(time: Column, low, high) -> Column:
    bounds = [time >= low if low is not None else None, time <= high if high is not None else None]
    return reduce(lambda a, b: a & b, [b for b in bounds if b is not None], time.isNotNull())


def refilled(received: DataFrame, own: DataFrame) -> DataFrame:
    """The cleaned lines that a batch adds or changes.

    ``own`` holds the batch's lines and ``received`` all lines so far, these
    included. Only a stretch is filled again: from the known values before the
    batch's earliest time to those after its latest.
    """
    time = P.forecast_time(TIME)
    low, high = own.agg(F.min(time), F.max(time)).first()
    stretch = own.where(time.isNull())  # lines without a readable time change no others
    changed = F.col(TIME).isNull()
    if low is not None:
        known = coerce_forecast(received)
        low, high = _around(known, low, high)
        # Lines of one time are ordered among themselves, so known values one
        # time further out close the gaps at both ends.
        outer = _around(known, F.lit(low), F.lit(high))
        outer = (None if low is None else outer[0], None if high is None else outer[1])
        stretch = received.where(_between(time, *outer)).unionByName(stretch)
        changed |= _between(F.col(TIME), low, high)
    return clean_forecast(stretch).where(changed)


def fill_forecast(feed: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Clean and fill the lines of a streamed forecast into ``table``.

    Each batch adds its lines to those received and fills again only what it
    can change. ``read_filled`` gives the current rows. A batch that runs again
    replaces its own output.
    """
    spark = feed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_batch(f"{table}/received")(batch, batch_id)
        received = spark.read.parquet(f"{table}/received").drop("batch_id")
        own = spark.read.schema(feed.schema).parquet(f"{table}/received/batch_id={batch_id}")
        _append_batch(f"{table}/filled")(refilled(received, own), batch_id)

    return _start(feed, checkpoint, batch=write)


def read_filled(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned forecast as of the latest batch: one row per distinct line,
    known by its row number in the feed."""
    return read_latest(spark, f"{table}/filled", COLUMN1)
