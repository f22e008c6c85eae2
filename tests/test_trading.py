"""Trading reports against plain Python over the odd tables: nulls, repeated
rows, restated orders and unreadable values included."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import median

import pytest

from gridlake.plans import trading


def when(text: str | None, pattern: str, form: str) -> datetime | None:
    if text is None or not re.fullmatch(pattern, text):
        return None
    try:
        return datetime.strptime(text.removesuffix("Z").replace(" ", "T") if "T" in form else text, form)
    except ValueError:
        return None


delivery = lambda text: when(text, r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?", "%Y-%m-%dT%H:%M:%S")
entry = lambda text: when(text, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", "%Y-%m-%dT%H:%M:%S.%f")
published = lambda text: when(text, r"\d\d/\d\d/\d{4} \d\d:\d\d", "%d/%m/%Y %H:%M")


def number(text: str | None) -> Decimal | None:
    return Decimal(text.strip()) if text and re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text) else None


@pytest.fixture(scope="module")
def copies(spark, odd):
    """Every record copy as (fetched_at, page_id, position, record), in order."""
    pages = spark.read.parquet(f"{odd}/order_pages.parquet").where("result IS NOT NULL").collect()
    found = [(p.fetched_at, p.page_id, k, r) for p in pages for k, r in enumerate(p.result.records or []) if r is not None]
    return sorted(found, key=lambda c: c[:3])


@pytest.fixture(scope="module")
def current(copies):
    return {record["_id"]: record for *_, record in copies}


def test_forecast_at_entry(spark, odd, current):
    known = defaultdict(list)
    for row in spark.read.parquet(f"{odd}/forecast_feed.parquet").collect():
        for kind in ("initial", "latest"):
            at = published(row[f"{kind}ForecastPublishingPeriodCommencingTime"])
            digits = re.sub("[^0-9]", "", row[f"{kind}ForecastSpnGeneration"] or "")
            if at and digits:
                known[published(row.outTurnPublishingPeriodCommencingTime)].append((at, kind, int(row.Column1), float(digits)))
    expected = {}
    for _id, record in current.items():
        slot, entered = delivery(record["DeliveryStart"]), entry(record["OrderEntryTime"])
        if slot and entered:
            at, kind, _, value = max((p for p in known[slot] if p[0] <= entered), default=(None,) * 4)
            expected[_id] = (slot, entered, kind, at, value)
    rows = trading.order_forecast_at_entry(spark, odd).collect()
    assert {r._id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert {kind for *_, kind, _, _ in expected.values()} >= {"initial", "latest"}


def test_auctions(spark, odd, current):
    auctions = defaultdict(list)
    for record in current.values():
        slot = delivery(record["DeliveryStart"])
        currency = record["SettlementCurrency"]
        for n in "1234":
            price, volume = number(record[f"{n}P"]), number(record[f"{n}V"])
            if slot and price is not None and volume:
                auctions[record["MarketName"], record["BiddingLevelName"], currency and currency.strip(" ").upper(), slot].append((price, volume))
    expected = {}
    for key, offers in auctions.items():
        match = lambda p: min(sum(v for x, v in offers if v > 0 and x >= p), sum(-v for x, v in offers if v < 0 and x <= p))
        volume, below = max((match(p), -p) for p, _ in offers)
        expected[key] = (len(offers), float(-below) if volume else None, float(volume))
    rows = trading.auction_clearing_prices(spark, odd).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == expected and len(rows) == len(expected)
    assert any(price for _, price, _ in expected.values())


def test_auctions_with_equal_prices_and_small_volumes(spark):
    # Made up: (auction's market, price, volume) of one offer each.
    offers = [("A", "50", "10"), ("A", "40", "5"), ("A", "40", "5"), ("A", "40", "-8"), ("A", "40", "-4"), ("A", "60", "-6"),
              ("B", "20", "1"), ("B", "10", "0.000000000001"), ("B", "5", "-2"), ("C", "7", "3")]
    texts = ["MarketName", "BiddingLevelName", "SettlementCurrency", "DeliveryStart", *[f"{n}{side}" for n in range(1, 5) for side in "PV"]]
    records = [(k, market, None, "GBP", "2024-01-01T10:00:00", price, volume, *[None] * 6) for k, (market, price, volume) in enumerate(offers)]
    fields = ", ".join(["_id: bigint", *[f"`{name}`: string" for name in texts]])
    pages = spark.createDataFrame([(1, datetime(2024, 1, 1), (records,))], f"page_id long, fetched_at timestamp, result struct<records: array<struct<{fields}>>>")
    found = trading.clear_auctions(pages)
    assert {r.market: (r.offers, r.clearing_price, r.matched_volume) for r in found.collect()} == {"A": (6, 40, 12), "B": (3, 5, 1.000000000001), "C": (1, None, 0)}
    # Offers pass in order of price; a hash table of all prices would grow with the order book.
    assert "HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_restatements(spark, odd, copies):
    day = lambda record: delivery(record["DeliveryStart"]) and f"{delivery(record['DeliveryStart']):%Y-%m-%d}"
    fetched = defaultdict(list)
    for at, _, _, record in copies:
        fetched[f"{at:%Y-%m-%d}"].append(record)
    expected, known = {}, {}
    for fetch_day in sorted(fetched):
        known |= {record["_id"]: record for record in fetched[fetch_day]}
        totals = defaultdict(list)
        for record in known.values():
            totals[day(record)].append(number(record["ExecutedVolume"]))
        for delivery_day in {day(record) for record in fetched[fetch_day]} - {None}:
            volumes = totals[delivery_day]
            executed = [v for v in volumes if v is not None]
            expected[delivery_day, fetch_day] = (len(volumes), float(sum(executed)) if executed else None)
    rows = trading.delivery_day_restatements(spark, odd).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_settlement(spark, odd, current):
    prices = {tuple(r)[:4]: r.clearing_price for r in trading.auction_clearing_prices(spark, odd).collect()}
    expected = defaultdict(lambda: [0, 0, None, None])
    for record in current.values():
        start, end, volume = delivery(record["DeliveryStart"]), delivery(record["DeliveryEnd"]), number(record["ExecutedVolume"])
        if not start or not volume:
            continue
        member, currency = record["MemberName"], record["SettlementCurrency"]
        currency = currency and currency.strip(" ").upper()
        total = expected[member and member.strip(" ").lower(), f"{start:%Y-%m-%d}", currency]
        price = prices.get((record["MarketName"], record["BiddingLevelName"], currency, start))
        if price is None or end is None or end <= start:
            total[1] += 1
            continue
        energy = volume * int((end - start).total_seconds())
        total[0] += 1
        total[2] = (total[2] or 0) + energy
        total[3] = (total[3] or 0) + energy * Decimal(str(price))
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in trading.member_settlement_job(spark, odd).collect()}
    hours = lambda total: None if total is None else pytest.approx(float(total) / 3600)
    assert rows == {key: (a, b, hours(c), hours(d)) for key, (a, b, c, d) in expected.items()}
    assert {bool(a) for a, *_ in expected.values()} == {True, False}


def test_orders_by_span(spark, odd, current):
    from gridlake.plans.market import wind_forecast_job

    wind = [r for r in wind_forecast_job(spark, odd).collect() if r.outTurnPublishingPeriodCommencingTime]
    expected = []
    for _id, record in current.items():
        start, end = delivery(record["DeliveryStart"]), delivery(record["DeliveryEnd"])
        for r in wind:
            at = r.outTurnPublishingPeriodCommencingTime
            if start and (at == start or end and start < at < end):
                volume = number(record["ExecutedVolume"])
                expected.append((_id, r.Column1, at, r.initialForecastSpnGeneration, r.latestForecastSpnGeneration, None if volume is None else float(volume)))
    order = lambda row: (row[0], row[1])
    assert sorted(map(tuple, trading.delivered_orders_by_span(spark, odd).collect()), key=order) == sorted(expected, key=order)


def test_prices_beside_the_market(spark, odd, current):
    orders = {}
    for _id, record in current.items():
        entered, price, currency = entry(record["OrderEntryTime"]), number(record["1P"]), record["SettlementCurrency"]
        if entered and price is not None:
            orders[_id] = (entered, float(price), currency and currency.strip(" ").upper())
    expected = {}
    for _id, (entered, price, currency) in orders.items():
        others = [p for at, p, c in orders.values() if c == currency and entered - timedelta(days=30) < at <= entered]
        expected[_id] = (entered, price, len(others), pytest.approx(median(others)))
    rows = trading.order_price_vs_market(spark, odd).collect()
    assert {r._id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
