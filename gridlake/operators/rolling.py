"""Trailing-interval medians over a time series, partitioned by time bucket.

The interval of a row at time t is (t - width, t]. Each row is copied into
every bucket that the next ``width`` of time touches (two when the bucket is
at least as wide as the window), medians are taken over a range frame
partitioned by bucket, and each row is kept only in its own bucket. No task
ever holds more than a bucket and its preceding window of a series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def _micros(d: timedelta) -> int:
    return int(d / timedelta(microseconds=1))


def rolling_median(
    df: DataFrame,
    time_column: str,
    value_columns: Sequence[str],
    width: timedelta,
    *,
    output_columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    bucket: timedelta | None = None,
    relative_error: float | None = None,
) -> DataFrame:
    """Add the median of each value column over the trailing ``width``.

    The frame of a row at t holds the rows of its series with time s,
    t - width < s <= t; a row exactly ``width`` earlier is outside. NULL (and
    NaN) values are skipped, a frame without values gives NULL and an even
    count averages the middle pair. With ``relative_error`` the median is
    approximate: a frame value whose rank is within that fraction of the
    frame size from the middle, which keeps memory bounded on wide frames.
    """
    width_us = _micros(width)
    if width_us <= 0:
        raise ValueError("width must be positive")
    bucket_us = max(_micros(bucket or DAY), width_us)
    outputs = list(output_columns or [f"rolling_median_{v}" for v in value_columns])
    keys = list(partition_by)

    t = F.unix_micros(F.col(time_column).cast("timestamp"))
    home = F.floor(t / F.lit(bucket_us))
    reach = F.floor((t + F.lit(width_us - 1)) / F.lit(bucket_us))
    copies = df.withColumns({"_t": t, "_home": home}).withColumn(
        "_b", F.explode(F.sequence(F.col("_home"), reach))
    )
    frame = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(-(width_us - 1), 0)

    def clean(v: str):
        c = F.col(v).cast("double")
        return F.when(~F.isnan(c), c)

    medians = {}
    for v, out in zip(value_columns, outputs):
        if relative_error is None:
            medians[out] = F.percentile(clean(v), F.lit(0.5)).over(frame)
        else:
            accuracy = max(1, int(round(1.0 / relative_error)))
            medians[out] = F.percentile_approx(clean(v), F.lit(0.5), F.lit(accuracy)).over(frame).cast("double")
    return (
        copies.withColumns(medians)
        .where(F.col("_b") == F.col("_home"))
        .drop("_t", "_home", "_b")
    )
