"""Joins by keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 64


def look_up(rows: DataFrame, values: DataFrame, key: str, *, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``values``, one row per ``key``, to ``rows``.

    The rows of a key are dealt over ``SPREAD`` parts by a hash of
    ``spread_by``, and its value is copied only to the parts it has rows in,
    so no task gets all rows of a frequent key. ``rows`` is read twice: pass
    stored rows. Rows whose key is null or has no value are dropped, or kept
    with ``how`` "left".
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    copies = parts.select(key, "_part").distinct().join(values, key)
    return parts.join(copies, [key, "_part"], how).drop("_part")
