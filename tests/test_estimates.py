"""Approximate reports stay within their stated bounds of the exact values,
and the models do better on held-out rows than no model."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gridlake.functions import parsing as P
from gridlake.plans import models as MD
from gridlake.plans import orders as O
from gridlake.sources.order_feed import current_orders, q, record_copies
from gridlake.sources.tables import FORECAST_FEED, ORDER_PAGES, read_table

from .conftest import data_root


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _copies(spark, folder):
    copies = record_copies(read_table(spark, folder, ORDER_PAGES), with_page=False)
    return copies.withColumns(
        {"delivery": P.delivery_time(q("DeliveryStart")), "member": P.member_key(q("MemberName"))}
    )


def test_distinct_members_within_bound(spark, folder):
    got = {r.day: r.members_approx for r in O.daily_distinct_members_approx(spark, folder).collect()}
    exact = (
        _copies(spark, folder).where(F.col("delivery").isNotNull() & F.col("member").isNotNull())
        .groupBy(P.day_key("delivery").alias("day")).agg(F.count_distinct("member").alias("n")).collect()
    )
    assert set(got) == {r.day for r in exact}
    for r in exact:
        bound = 1 if r.n < 20 else 0.05 * r.n
        assert abs(got[r.day] - r.n) <= bound


def test_distinct_orders_within_bound(spark, folder):
    got = {(r.year, r.week): r.orders_approx for r in O.weekly_distinct_orders_approx(spark, folder).collect()}
    exact = (
        _copies(spark, folder).where(F.col("delivery").isNotNull() & q("OrderID").isNotNull())
        .groupBy(P.iso_year("delivery").alias("y"), P.iso_week("delivery").alias("w"))
        .agg(F.count_distinct(q("OrderID")).alias("n")).collect()
    )
    assert set(got) == {(r.y, r.w) for r in exact}
    for r in exact:
        assert abs(got[(r.y, r.w)] - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_heavy_hitters_within_bound(spark, folder):
    got = {r.member: r.share_approx for r in O.top_members_approx(spark, folder).collect()}
    counts = _copies(spark, folder).groupBy("member").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        share = r["count"] / total
        if share >= 0.05:
            assert r.member in got
        if share < 0.04:
            assert r.member not in got
        if r.member in got:
            assert abs(got[r.member] - share) <= 0.005


def test_daily_quantiles_within_rank_bound(spark, folder):
    got = {r.day: r for r in O.daily_volume_quantiles_approx(spark, folder).collect()}
    orders = current_orders(read_table(spark, folder, ORDER_PAGES)).select(
        P.day_key(P.delivery_time(q("DeliveryStart"))).alias("day"),
        F.abs(P.decimal_text(q("ExecutedVolume"))).cast("double").alias("size"),
    ).where(F.col("day").isNotNull() & F.col("size").isNotNull())
    sizes = {}
    for r in orders.collect():
        sizes.setdefault(r.day, []).append(r.size)
    assert set(got) == set(sizes)
    for day, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        e = math.ceil(0.01 * n)
        for q_, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q_ * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[day][name]]
            assert any(abs(k - target) <= e for k in ranks), (day, name)


def test_execution_model_ranks_held_out_orders(spark, sf001):
    scored = MD.execution_probability_model(spark, sf001)
    labels = MD.order_features(current_orders(read_table(spark, sf001, ORDER_PAGES))).select("_id", "label")
    joined = scored.join(labels, "_id")
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_generation_model_beats_the_latest_forecast(spark):
    folder = f"{data_root()}/sf0.1"
    out_turns = MD.generation_features(read_table(spark, folder, FORECAST_FEED)).select("slot", "out_turn")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("out_turn")))
    generation, latest = MD.wind_generation_model(spark, folder).join(out_turns, "slot").agg(error("generation"), error("latest_forecast")).first()
    assert generation < 0.9 * latest


def test_generation_model_uses_no_later_rows(spark, odd, scratch_dir):
    """Out-turns from the cutoff on, and whatever follows a slot, change nothing."""
    feed = read_table(spark, odd, FORECAST_FEED)
    at = P.forecast_time("outTurnPublishingPeriodCommencingTime")
    late, end = at >= F.lit("2024-01-01").cast("timestamp"), F.lit("2024-01-03").cast("timestamp")
    changed = feed.where(at < end).withColumn("fuelTypeGeneration", F.when(late, "1").otherwise(F.col("fuelTypeGeneration")))
    changed.write.parquet(f"{scratch_dir}/all/forecast_feed.parquet")
    feed.where(late).write.parquet(f"{scratch_dir}/untrained/forecast_feed.parquet")
    before = {r.slot: r.generation for r in MD.wind_generation_model(spark, odd).where(F.col("slot") < end).collect()}
    after = {r.slot: r.generation for r in MD.wind_generation_model(spark, f"{scratch_dir}/all").collect()}
    assert after == pytest.approx(before) and None not in before.values() and before
    untrained = MD.wind_generation_model(spark, f"{scratch_dir}/untrained")
    assert untrained.where("generation = latest_forecast").count() == untrained.count() > 0
