"""Linear gap filling over an ordered series, distributed by time bucket.

A plain ``Window.orderBy(time)`` would send the whole series to one task.
Instead each row gets a time bucket (one day by default) and the work runs in
three steps:

1. Inside each bucket, number the rows and find, per value column, the first
   and the last known point (position, time, value).
2. On the bucket summary, one row per bucket, take running row counts (the
   global offset of each bucket) and carry the last known point forward and
   the first known point backward, so a gap may span any number of buckets.
3. Join the summary back on the bucket and find each row's neighbours inside
   its bucket with partitioned windows, falling back on the carried points.

The summary has one row per bucket of the covered span, so it stays small
however many rows a bucket holds; all row-level work is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _point(pos: Column, t: Column, v: Column) -> Column:
    return F.struct(pos.cast("long").alias("p"), t.cast("long").alias("t"), v.cast("double").alias("v"))


def with_known_neighbours(
    df: DataFrame,
    value_columns: Sequence[str],
    *,
    time_column: str,
    tie_breakers: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Rows with a time, each with its nearest known points per value column.

    Adds ``_t`` (time in microseconds), ``_gpos`` (position in the series,
    from 1, ordered by time then ``tie_breakers``) and, per value column v,
    ``_prev_<v>`` and ``_next_<v>``: structs (p, t, v) of the last known row
    at or before this one and the first known row at or after it, NULL when
    there is none. NaN values become NULL. Rows whose time is NULL are left out.
    """
    keys = list(partition_by)
    t = F.unix_micros(F.col(time_column).cast("timestamp"))
    timed = df.where(F.col(time_column).isNotNull()).withColumns(
        {"_t": t, "_b": F.floor(t / F.lit(bucket_micros))}
        | {v: F.when(~F.isnan(v), F.col(v)) for v in value_columns}
    )

    order = [F.col("_t")] + list(tie_breakers)
    in_bucket = Window.partitionBy(*keys, "_b")
    timed = timed.withColumn("_pos", F.row_number().over(in_bucket.orderBy(*order)))
    points = {v: F.when(F.col(v).isNotNull(), _point(F.col("_pos"), F.col("_t"), F.col(v))) for v in value_columns}
    timed = timed.withColumns({f"_pt_{v}": points[v] for v in value_columns})

    # Step 1: one summary row per bucket.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for v in value_columns:
        aggs += [F.min(f"_pt_{v}").alias(f"_first_{v}"), F.max(f"_pt_{v}").alias(f"_last_{v}")]
    summary = timed.groupBy(*keys, "_b").agg(*aggs)

    # Step 2: global offsets and carried points over the (small) summary.
    series = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    )

    def shift(name: str) -> Column:
        c = F.col(name)
        return F.when(c.isNotNull(), _point(c["p"] + F.col("_offset"), c["t"], c["v"]))

    summary = summary.withColumns(
        {f"_gfirst_{v}": shift(f"_first_{v}") for v in value_columns}
        | {f"_glast_{v}": shift(f"_last_{v}") for v in value_columns}
    )
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = {}
    for v in value_columns:
        carried[f"_cprev_{v}"] = F.last(f"_glast_{v}", ignorenulls=True).over(before)
        carried[f"_cnext_{v}"] = F.last(f"_gfirst_{v}", ignorenulls=True).over(after)
    summary = summary.select(*keys, "_b", "_offset", *[c.alias(n) for n, c in carried.items()])

    # Step 3: neighbours inside the bucket, else the carried points.
    rows = timed.join(summary, on=[*keys, "_b"], how="inner")
    up_to_row = in_bucket.orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    from_row = in_bucket.orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns(
        {f"_lprev_{v}": F.last(f"_pt_{v}", ignorenulls=True).over(up_to_row) for v in value_columns}
        | {f"_lnext_{v}": F.last(f"_pt_{v}", ignorenulls=True).over(from_row) for v in value_columns}
    )
    neighbours = {"_gpos": F.col("_pos") + F.col("_offset")}
    for v in value_columns:
        neighbours[f"_prev_{v}"] = F.coalesce(shift(f"_lprev_{v}"), F.col(f"_cprev_{v}"))
        neighbours[f"_next_{v}"] = F.coalesce(shift(f"_lnext_{v}"), F.col(f"_cnext_{v}"))
    rows = rows.withColumns(neighbours)
    helpers = ["_b", "_pos", "_offset"] + [
        f"_{k}_{v}" for v in value_columns for k in ("pt", "cprev", "cnext", "lprev", "lnext")
    ]
    return rows.drop(*helpers)


def interpolate_linear(
    df: DataFrame,
    value_columns: Sequence[str],
    *,
    time_column: str,
    tie_breakers: Sequence[Column] = (),
    by: str = "position",
    partition_by: Sequence[str] = (),
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Fill NULLs and NaNs in ``value_columns`` linearly between the nearest known rows.

    Rows are ordered by ``time_column`` then ``tie_breakers``, which must give
    a total order. A NULL between known points (p0, v0) and (p1, v1) becomes
    ``v0 + (v1 - v0) * (p - p0) / (p1 - p0)``, where p is the row position
    (``by="position"``) or the row time in microseconds (``by="time"``; equal
    times give v0). After the last known point a gap takes that value; before
    the first it stays NULL. Rows whose time is NULL pass through unfilled.
    ``partition_by`` names key columns of independent series.
    """
    if by not in ("position", "time"):
        raise ValueError("by must be 'position' or 'time'")
    original = df.columns
    rows = with_known_neighbours(
        df, value_columns, time_column=time_column, tie_breakers=tie_breakers,
        partition_by=partition_by, bucket_micros=bucket_micros,
    )
    filled = {}
    for v in value_columns:
        prev, nxt = F.col(f"_prev_{v}"), F.col(f"_next_{v}")
        if by == "position":
            span = (nxt["p"] - prev["p"]).cast("double")
            step = (nxt["v"] - prev["v"]) * (F.col("_gpos").cast("double") - prev["p"]) / span
        else:
            span = (nxt["t"] - prev["t"]).cast("double")
            step = F.when(span == 0, F.lit(0.0)).otherwise((nxt["v"] - prev["v"]) * (F.col("_t") - prev["t"]) / span)
        filled[v] = (
            F.when(F.col(v).isNotNull(), F.col(v).cast("double"))
            .when(prev.isNull(), F.lit(None).cast("double"))
            .when(nxt.isNull(), prev["v"])
            .otherwise(prev["v"] + step)
        )
    rows = rows.withColumns(filled).select(*original)
    untimed = df.where(F.col(time_column).isNull())
    untimed = untimed.withColumns({v: F.col(v).cast("double") for v in value_columns}).select(*original)
    return rows.unionByName(untimed)


def null_runs(
    df: DataFrame,
    value_columns: Sequence[str],
    *,
    time_column: str,
    tie_breakers: Sequence[Column] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Maximal runs of consecutive NULLs per value column, over rows with a time.

    One row per run: ``value_column`` (from ``names``), ``gap_start`` and
    ``gap_end`` (times of its first and last row), ``run_rows`` and
    ``filled`` (a known value follows the run and one precedes it, so linear
    filling closes it). Rows of one run share their previous known point, so
    grouping by it finds the runs without a global ordering.
    """
    names = list(names or value_columns)
    rows = with_known_neighbours(df, value_columns, time_column=time_column, tie_breakers=tie_breakers)
    runs = None
    for v, name in zip(value_columns, names):
        prev, nxt = F.col(f"_prev_{v}"), F.col(f"_next_{v}")
        part = (
            rows.where(F.col(v).isNull())
            .groupBy(F.coalesce(prev["p"], F.lit(0)).alias("_run"))
            .agg(
                F.min(time_column).alias("gap_start"),
                F.max(time_column).alias("gap_end"),
                F.count(F.lit(1)).alias("run_rows"),
                F.max(prev.isNotNull() & nxt.isNotNull()).alias("filled"),
            )
            .select(F.lit(name).alias("value_column"), "gap_start", "gap_end", "run_rows", "filled")
        )
        runs = part if runs is None else runs.unionByName(part)
    return runs
