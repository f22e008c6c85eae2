"""Operators against brute-force versions on small rows built here.

Buckets are made tiny so gaps and windows cross many buckets, and the rows
include NULL times, repeated times and all-NULL stretches.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from gridlake.operators.interpolate import interpolate_linear, null_runs
from gridlake.operators.rolling import rolling_median
from gridlake.operators.trailing_counts import trailing_median

BASE = datetime(2024, 1, 1)
HOUR_MICROS = 3_600_000_000


def _series(seed: int, n: int = 60, series: int = 1):
    rng = random.Random(seed)
    rows = []
    for s in range(series):
        for i in range(n):
            t = BASE + timedelta(minutes=30 * rng.randint(0, 3 * n)) if rng.random() > 0.05 else None
            v = float(rng.randint(0, 100)) if rng.random() > 0.45 else None
            w = float(rng.randint(0, 100)) if rng.random() > 0.8 else None
            rows.append((f"s{s}", i, t, v, w))
    return rows


def _fill_expected(rows, by: str):
    """Linear filling computed directly on the sorted rows of each series."""
    out = {}
    for key in {r[0] for r in rows}:
        timed = sorted([r for r in rows if r[0] == key and r[2] is not None], key=lambda r: (r[2], r[1]))
        for col in (3, 4):
            known = [(p, r) for p, r in enumerate(timed) if r[col] is not None]
            for p, r in enumerate(timed):
                if r[col] is not None:
                    value = r[col]
                else:
                    before = [k for k in known if k[0] < p]
                    after = [k for k in known if k[0] > p]
                    if not before:
                        value = None
                    elif not after:
                        value = before[-1][1][col]
                    else:
                        (p0, r0), (p1, r1) = before[-1], after[0]
                        v0, v1 = r0[col], r1[col]
                        if by == "position":
                            value = v0 + (v1 - v0) * (p - p0) / (p1 - p0)
                        else:
                            t0, t1, t = r0[2], r1[2], r[2]
                            span = (t1 - t0).total_seconds()
                            value = v0 if span == 0 else v0 + (v1 - v0) * (t - t0).total_seconds() / span
                out[(key, r[1], col)] = value
        for r in rows:
            if r[0] == key and r[2] is None:
                out[(key, r[1], 3)], out[(key, r[1], 4)] = r[3], r[4]
    return out


@pytest.mark.parametrize("by", ["position", "time"])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_interpolation_matches_brute_force(spark, by, seed):
    rows = _series(seed, series=2)
    df = spark.createDataFrame(rows, "key string, n int, t timestamp, v double, w double")
    got = interpolate_linear(
        df, ["v", "w"], time_column="t", tie_breakers=[F.col("n")], by=by,
        partition_by=["key"], bucket_micros=2 * HOUR_MICROS,
    ).collect()
    expected = _fill_expected(rows, by)
    assert len(got) == len(rows)
    for r in got:
        for col, name in ((3, "v"), (4, "w")):
            e = expected[(r["key"], r["n"], col)]
            assert (r[name] is None and e is None) or r[name] == pytest.approx(e, rel=1e-12), (r, name, e)


def test_interpolation_fills_nan_like_null(spark):
    values = [1.0, float("nan"), None, 4.0, float("nan")]
    df = spark.createDataFrame(list(enumerate(values)), "n int, v double").withColumn("t", F.timestamp_seconds("n"))
    got = interpolate_linear(df, ["v"], time_column="t").orderBy("n").collect()
    assert [r.v for r in got] == pytest.approx([1.0, 2.0, 3.0, 4.0, 4.0])


def test_null_runs_match_brute_force(spark):
    rows = _series(7, n=80)
    df = spark.createDataFrame(rows, "key string, n int, t timestamp, v double, w double")
    got = {
        (r.value_column, r.gap_start, r.gap_end, r.run_rows, r.filled)
        for r in null_runs(df, ["v"], time_column="t", tie_breakers=[F.col("n")], names=["v"]).collect()
    }
    timed = sorted([r for r in rows if r[2] is not None], key=lambda r: (r[2], r[1]))
    expected, run = set(), []
    seen_known = False
    for r in timed + [None]:
        if r is not None and r[3] is None:
            run.append(r)
            continue
        if run:
            filled = seen_known and r is not None
            expected.add(("v", run[0][2], run[-1][2], len(run), filled))
            run = []
        seen_known = seen_known or r is not None
    assert got == expected


def _median(values):
    values = sorted(values)
    if not values:
        return None
    m = len(values) // 2
    return float(values[m]) if len(values) % 2 else (values[m - 1] + values[m]) / 2.0


@pytest.mark.parametrize("width_hours", [1, 6, 30])
def test_rolling_median_matches_brute_force(spark, width_hours):
    rng = random.Random(width_hours)
    rows = []
    for key in ("a", "b"):
        for i in range(0, 200, rng.randint(1, 3)):
            t = BASE + timedelta(minutes=30 * i)
            rows.append((key, t, float(rng.randint(-50, 50)) if rng.random() > 0.2 else None))
    df = spark.createDataFrame(rows, "key string, t timestamp, v double")
    width = timedelta(hours=width_hours)
    got = rolling_median(df, "t", ["v"], width, output_columns=["m"], partition_by=["key"], bucket=timedelta(hours=2))
    result = {(r.key, r.t): r.m for r in got.collect()}
    assert len(result) == len(rows)
    for key, t, _ in rows:
        window = [v for k, s, v in rows if k == key and t - width < s <= t and v is not None]
        e = _median(window)
        assert (result[(key, t)] is None and e is None) or result[(key, t)] == pytest.approx(e), (key, t)


def test_rolling_median_approx_stays_within_rank_bound(spark):
    rng = random.Random(5)
    rows = [(BASE + timedelta(minutes=30 * i), float(rng.randint(0, 1000))) for i in range(300)]
    df = spark.createDataFrame(rows, "t timestamp, v double")
    got = rolling_median(df, "t", ["v"], timedelta(hours=6), output_columns=["m"], relative_error=0.001).collect()
    for r in got:
        window = sorted(v for s, v in rows if r.t - timedelta(hours=6) < s <= r.t)
        n = len(window)
        e = -(-n // 100)
        lo, hi = (n + 1) // 2 - e, n // 2 + 1 + e
        ranks = [i + 1 for i, v in enumerate(window) if v == r.m]
        assert ranks and any(lo <= k <= hi for k in ranks)


def test_trailing_median_from_counts(spark):
    """Rows exactly one width apart, ties, repeated rows, gaps and times before 1970."""
    rng = random.Random(4)
    start = datetime(1969, 12, 20)
    rows = [(k, rng.choice(["a", "b", None]), start + timedelta(hours=rng.choice([0, 6, 240, 241, 500]) + rng.randrange(48)), rng.choice([1.5, 2.0, -3.0, 7.0, rng.random()])) for k in range(400)]
    odd_rows = [(400, "a", None, 1.0), (401, "a", start, None), (402, "a", start, float("nan"))]
    df = spark.createDataFrame(rows + odd_rows, "id int, series string, at timestamp, value double")
    for width, parts in ((timedelta(hours=240), 30), (timedelta(hours=6), 1)):
        expected = {}
        for k, series, at, _ in rows:
            frame = [v for _, s, t, v in rows if s == series and at - width < t <= at]
            expected[k] = (len(frame), pytest.approx(median(frame)))
        got = trailing_median(df, "at", "value", width, partition_by=["series"], parts=parts).collect()
        assert {r.id: (r.compared, r.median) for r in got} == expected and len(got) == len(rows)
    assert trailing_median(df.where("false"), "at", "value", timedelta(days=1), parts=24).count() == 0
