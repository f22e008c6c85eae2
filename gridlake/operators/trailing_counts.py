"""Exact trailing medians over long intervals, from counts per value.

A month or a year of rows is too much to look through for each row. Here time
is cut into parts, and a part's rows are counted per distinct value once. The
interval of a row then consists of whole parts, known by their counts, and of
the rows of two parts, its own and the one that the interval is leaving.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValueCounts:
    """Counts per value, by the value's rank, in a binary indexed tree: a
    change and a search for the k-th smallest each take logarithmic time."""

    def __init__(self, counts: np.ndarray):
        self.tree = [0, *counts.tolist()]
        self.total = int(counts.sum())
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]

    def add(self, rank: int, count: int) -> None:
        self.total += count
        i = rank + 1
        while i < len(self.tree):
            self.tree[i] += count
            i += i & -i

    def smallest(self, k: int) -> int:
        """The rank of the value at place ``k``, from 0."""
        found, step = 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if found + step < len(self.tree) and self.tree[found + step] <= k:
                found += step
                k -= self.tree[found]
        return found


def _medians(changes: pd.DataFrame) -> pd.DataFrame:
    """The size and median of the interval at each time at which rows enter.

    ``changes`` has at, value and n, the number of rows that enter (leave, if
    negative) at that time; ``before`` marks those there from the start.
    """
    values, ranks = np.unique(changes["value"].to_numpy(), return_inverse=True)
    at, n, there = (changes[c].to_numpy() for c in ("at", "n", "before"))
    counts = ValueCounts(np.bincount(ranks[there], weights=n[there], minlength=len(values)).astype(np.int64))
    order = np.flatnonzero(~there)
    order = order[np.argsort(at[order], kind="stable")]
    times, ranks, n = at[order].tolist(), ranks[order].tolist(), n[order].tolist()
    found, entered = [], False
    for k, time in enumerate(times):
        counts.add(ranks[k], n[k])
        entered |= n[k] > 0
        if k + 1 == len(times) or times[k + 1] != time:
            if entered:
                middle = [values[counts.smallest(place)] for place in ((counts.total - 1) // 2, counts.total // 2)]
                found.append((time, counts.total, sum(middle) / 2))
            entered = False
    return pd.DataFrame(found, columns=["at", "compared", "median"])


def trailing_median(df: DataFrame, time_column: str, value_column: str, width: timedelta, *, partition_by: Sequence[str] = (), parts: int = 30) -> DataFrame:
    """Add ``compared`` and ``median``: how many rows of the same series lie in
    the ``width`` of time up to each row, and the median of their values.

    Rows of the same instant count, and one exactly ``width`` earlier doesn't.
    An even number averages the middle pair. NULL is a series of its own. Rows
    without a time or value (NaN included) are left out. ``df`` is read several
    times, so store it first if it is costly.

    A task holds the distinct values of one interval and the rows, equal ones
    of an instant as one, of two of its ``parts``; more parts make it smaller.
    """
    width_us = width // timedelta(microseconds=1)
    if parts < 1 or width_us < parts or width_us % parts:
        raise ValueError("width must be a whole number of microseconds in each part")
    keys = [f"_series{k}" for k in range(len(partition_by))]
    series = [F.col(c).alias(k) for c, k in zip(partition_by, keys)]
    value = F.col(value_column).cast("double")
    usable = df.where(F.col(time_column).isNotNull() & value.isNotNull() & ~F.isnan(value))

    rows = usable.select(*series, F.unix_micros(time_column).alias("at"), value.alias("value")).groupBy(*keys, "at", "value").agg(F.count("*").alias("n"))
    # Whole division: a part is known by a whole number, also before 1970.
    rows = rows.withColumn("part", F.expr(f"(at - pmod(at, {width_us // parts})) div {width_us // parts}"))
    counted = rows.groupBy(*keys, "part", "value").agg(F.sum("n").alias("n"))
    earlier = counted.withColumn("part", F.explode(F.sequence(F.col("part") + 1, F.col("part") + parts)))
    earlier = earlier.groupBy(*keys, "part", "value").agg(F.sum("n").alias("n")).withColumns({"at": F.lit(0).cast("long"), "before": F.lit(True)})
    leaving = rows.withColumns({"part": F.col("part") + parts, "at": F.col("at") + width_us, "n": -F.col("n")})
    changes = rows.unionByName(leaving).withColumn("before", F.lit(False)).unionByName(earlier)

    def medians(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = _medians(group)
        for name, part_of_key in zip(keys, key):
            found[name] = part_of_key
        return found[[*keys, "at", "compared", "median"]]

    types = ", ".join([*(f"{k} {df.schema[c].dataType.simpleString()}" for c, k in zip(partition_by, keys)), "at long, compared long, median double"])
    found = changes.groupBy(*keys, "part").applyInPandas(medians, types).withColumnRenamed("at", "_at")
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    return usable.join(found, [*same, F.unix_micros(time_column) == F.col("_at")]).drop(*keys, "_at")
