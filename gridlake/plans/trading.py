"""What traders and settlement read off the order book: the forecast known at
order entry, auction prices and settlement, the half hours an order delivers
in, how a day's totals were restated, and prices beside the market's.

Each ``name(spark, folder)`` function runs one report over the feeds in
``folder``; the functions they call take the feeds as DataFrames.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators.trailing_counts import trailing_median
from ..session import cut_lineage, use_utc
from ..sources.order_feed import current_orders, q, record_copies
from ..sources.tables import FORECAST_FEED, ORDER_PAGES, read_table
from .forecast import COLUMN1, INITIAL, LATEST, TIME, clean_forecast


def forecast_publications(forecast_raw: DataFrame) -> DataFrame:
    """Every published value of every slot: slot, published, kind ('initial'
    or 'latest'), line (the feed's row number) and forecast."""
    kinds = [
        F.struct(
            P.forecast_time(f"{kind}ForecastPublishingPeriodCommencingTime").alias("published"),
            F.lit(kind).alias("kind"),
            F.col(COLUMN1).try_cast("decimal(38,0)").alias("line"),
            P.digits_only(f"{kind}ForecastSpnGeneration").alias("forecast"),
        )
        for kind in ("initial", "latest")
    ]
    rows = forecast_raw.select(P.forecast_time(TIME).alias("slot"), F.inline(F.array(*kinds)))
    return rows.dropna(subset=["slot", "published", "forecast"])


def forecast_at_entry(forecast_raw: DataFrame, pages: DataFrame) -> DataFrame:
    """As-of join of current orders to the forecast of their delivery slot: the
    value published last at or before the order's entry.

    A slot has a handful of publications however many orders it gets, so they
    are gathered in one row per slot and each order picks from those.
    """
    orders = current_orders(pages, fields=["DeliveryStart", "OrderEntryTime"]).select(
        "_id", P.delivery_time("DeliveryStart").alias("slot"), P.entry_time("OrderEntryTime").alias("entered")
    )
    # Structs compare field by field: 'latest' sorts after 'initial', then the larger line.
    published = forecast_publications(forecast_raw).groupBy("slot").agg(
        F.collect_set(F.struct("published", "kind", "line", "forecast")).alias("publications")
    )
    known = F.array_max(F.filter("publications", lambda p: p["published"] <= F.col("entered")))
    return (
        orders.dropna(subset=["slot", "entered"]).join(published, "slot", "left").withColumn("known", known)
        .select("_id", "slot", "entered", "known.kind", "known.published", "known.forecast")
    )


def order_forecast_at_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the forecast a trader could know when entering it."""
    use_utc(spark)
    return forecast_at_entry(read_table(spark, folder, FORECAST_FEED), read_table(spark, folder, ORDER_PAGES))


AUCTION = ["market", "level", "currency", "slot"]


def _clearing(pages: DataFrame) -> DataFrame:
    """Per auction: offers, clearing_price and matched_volume, as exact decimals.

    Every curve point of a current order is an offer; positive volume buys,
    negative sells. At a price, buyers who offer as much or more meet sellers
    who ask as much or less. Each auction's offers are sorted by price once and
    summed as they pass, so no table of all prices is held in memory.
    """
    sides = [f"{n}{side}" for n in range(1, 5) for side in "PV"]
    orders = current_orders(pages, fields=["MarketName", "BiddingLevelName", "SettlementCurrency", "DeliveryStart", *sides])
    points = F.array(*[F.struct(P.decimal_text(q(f"{n}P")).alias("price"), P.decimal_text(q(f"{n}V")).alias("volume")) for n in range(1, 5)])
    offers = orders.select(
        F.col("MarketName").alias("market"), F.col("BiddingLevelName").alias("level"),
        F.upper(F.trim("SettlementCurrency")).alias("currency"), P.delivery_time("DeliveryStart").alias("slot"), F.inline(points),
    ).where("slot IS NOT NULL AND price IS NOT NULL AND volume <> 0")
    # Sellers come before buyers at a price. So the price's first buyer, or else its last seller, has the whole
    # match there; its other rows have no more than that, which changes neither the best match nor its lowest price.
    by_price = Window.partitionBy(*AUCTION).orderBy("price", F.col("volume") > 0)
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    none = F.lit(0).cast(P.EXACT_DECIMAL)
    bought, sold = (F.sum(F.greatest(volume, none)) for volume in (F.col("volume"), -F.col("volume")))
    # With 38 digits, a difference would lose the last decimal.
    exact = lambda total: F.coalesce(total, none).cast("decimal(37,12)")
    demand = exact(bought.over(by_price.rowsBetween(first, last))) - exact(bought.over(by_price.rowsBetween(first, -1)))
    match = offers.withColumn("match", F.least(demand, sold.over(by_price.rowsBetween(first, 0))))
    best = match.groupBy(*AUCTION).agg(
        F.count("*").alias("offers"), F.max(F.struct(F.col("match"), (-F.col("price")).alias("below"))).alias("best")
    )
    return best.select(
        *AUCTION, "offers",
        F.when(F.col("best.match") > 0, -F.col("best.below")).alias("clearing_price"), F.col("best.match").alias("matched_volume"),
    )


def clear_auctions(pages: DataFrame) -> DataFrame:
    """Clear each auction: the price at which most volume finds a match."""
    return _clearing(pages).withColumns({c: F.col(c).cast("double") for c in ("clearing_price", "matched_volume")})


def auction_clearing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Clearing price and matched volume of every auction in the order book."""
    use_utc(spark)
    return clear_auctions(read_table(spark, folder, ORDER_PAGES))


def settle(pages: DataFrame) -> DataFrame:
    """Energy and money that each member bought (positive) or sold (negative)
    per delivery day and currency, at the auctions' clearing prices.

    Amounts are summed exactly in MW seconds, with six decimals of volume and
    price, and divided last. An order without a price or without a delivery
    end after its start counts as unsettled.
    """
    fields = ["MarketName", "BiddingLevelName", "SettlementCurrency", "DeliveryStart", "DeliveryEnd", "MemberName", "ExecutedVolume"]
    orders = current_orders(pages, fields=fields).select(
        F.col("MarketName").alias("market"), F.col("BiddingLevelName").alias("level"), F.upper(F.trim("SettlementCurrency")).alias("currency"),
        P.delivery_time("DeliveryStart").alias("slot"), P.delivery_time("DeliveryEnd").alias("end"), P.member_key("MemberName").alias("member"),
        P.decimal_text("ExecutedVolume").cast("decimal(16,6)").alias("volume"),
    ).where("slot IS NOT NULL AND volume <> 0")
    prices = _clearing(pages).select(*[F.col(c).alias(f"at_{c}") for c in AUCTION], F.col("clearing_price").cast("decimal(13,6)").alias("price"))
    same_auction = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in AUCTION]
    seconds = F.unix_timestamp("end") - F.unix_timestamp("slot")
    priced = orders.join(prices, same_auction, "left").withColumn("energy", F.when((seconds > 0) & F.col("price").isNotNull(), F.col("volume") * seconds.cast("decimal(7,0)")))
    hours = lambda total: (F.sum(total).cast("double") / 3600)
    return priced.groupBy("member", P.day_key("slot").alias("day"), "currency").agg(
        F.count("energy").alias("settled"), F.count_if(F.col("energy").isNull()).alias("unsettled"),
        hours(F.col("energy")).alias("energy"), hours(F.col("energy") * F.col("price")).alias("cost"),
    )


def member_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each member bought and sold per delivery day, in energy and money."""
    use_utc(spark)
    return settle(read_table(spark, folder, ORDER_PAGES))


HALF_HOUR = 1_800


def orders_by_span(wind: DataFrame, pages: DataFrame) -> DataFrame:
    """Interval join of current orders to the cleaned forecast rows whose time
    lies in their delivery period, the start included and the end not.

    Both sides are dealt to half hours: an order is copied to each that its
    period touches, and a forecast row stands in one, so the join is on equal
    half hours. An order without an end after its start meets its start only.
    """
    orders = current_orders(pages, fields=["DeliveryStart", "DeliveryEnd", "ExecutedVolume"]).select(
        "_id", F.unix_micros(P.delivery_time("DeliveryStart")).alias("start"), F.unix_micros(P.delivery_time("DeliveryEnd")).alias("end"),
        P.decimal_text("ExecutedVolume").cast("double").alias("executed_volume"),
    ).where("start IS NOT NULL")
    half_hour = lambda micros: F.floor(micros / (HALF_HOUR * 1_000_000))
    last = F.greatest(F.col("start"), F.coalesce("end", "start") - 1)
    orders = orders.withColumn("half_hour", F.explode(F.sequence(half_hour(F.col("start")), half_hour(last))))
    at = F.unix_micros(TIME)
    slots = wind.where(F.col(TIME).isNotNull()).select(
        COLUMN1, F.col(TIME).alias("slot"), at.alias("at"), half_hour(at).alias("half_hour"),
        F.col(INITIAL).alias("initial_forecast"), F.col(LATEST).alias("latest_forecast"),
    )
    within = (F.col("at") == F.col("start")) | ((F.col("at") > F.col("start")) & (F.col("at") < F.col("end")))
    return orders.join(slots, "half_hour").where(within).select("_id", COLUMN1, "slot", "initial_forecast", "latest_forecast", "executed_volume")


def delivered_orders_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the forecast of every half hour it delivers in."""
    use_utc(spark)
    wind = cut_lineage(spark, clean_forecast(read_table(spark, folder, FORECAST_FEED)))
    return orders_by_span(wind, read_table(spark, folder, ORDER_PAGES))


def restatements(pages: DataFrame) -> DataFrame:
    """Totals of each delivery day as known at the end of each day on which
    pages with its orders were fetched.

    Each fetch day changes an order at most once: its new version is added to
    its delivery day and the version before it taken from the day that had it.
    Summing these changes over the fetch days gives all states in one pass,
    without recomputing any.
    """
    copies = record_copies(pages, fields=["_id", "DeliveryStart", "ExecutedVolume"]).select(
        "_id", P.day_key("fetched_at").alias("fetch_day"), F.struct("fetched_at", "page_id", "pos").alias("at"),
        P.day_key(P.delivery_time("DeliveryStart")).alias("delivery_day"), P.decimal_text("ExecutedVolume").alias("volume"),
    )
    last = F.max(F.struct("at", "delivery_day", "volume")).alias("last")
    versions = copies.groupBy("_id", "fetch_day").agg(last).select("_id", "fetch_day", "last.delivery_day", "last.volume")
    before = Window.partitionBy("_id").orderBy("fetch_day")
    was = lambda name: F.lag(name).over(before)
    change = lambda day, sign, volume: F.struct(day.alias("delivery_day"), F.lit(sign).alias("orders"), (sign * volume).alias("volume"), F.when(volume.isNotNull(), sign).alias("executed"))
    changes = versions.withColumns({"day_before": was("delivery_day"), "volume_before": was("volume")}).select(
        "fetch_day", F.inline(F.array(change(F.col("delivery_day"), 1, F.col("volume")), change(F.col("day_before"), -1, F.col("volume_before"))))
    )
    seen = copies.select("fetch_day", "delivery_day").distinct().withColumn("seen", F.lit(True))
    daily = changes.unionByName(seen, allowMissingColumns=True).where("delivery_day IS NOT NULL").groupBy("delivery_day", "fetch_day").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("orders", "volume", "executed")], F.max("seen").alias("seen")
    )
    so_far = Window.partitionBy("delivery_day").orderBy("fetch_day")
    total = lambda name: F.sum(name).over(so_far)
    return daily.select(
        "delivery_day", "fetch_day", total("orders").alias("orders"), F.when(total("executed") > 0, total("volume")).cast("double").alias("volume"), "seen"
    ).where("seen").drop("seen")


def delivery_day_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each delivery day's order count and volume changed as pages arrived."""
    use_utc(spark)
    return restatements(read_table(spark, folder, ORDER_PAGES))


def prices_beside_market(orders: DataFrame, width: timedelta = timedelta(days=30)) -> DataFrame:
    """Each order's price and the median price of the orders in its currency
    entered in the ``width`` of time up to it. ``orders`` has _id, entered,
    price and currency."""
    found = trailing_median(orders, "entered", "price", width, partition_by=["currency"])
    return found.select("_id", "entered", "price", "compared", F.col("median").alias("median_price"))


def order_price_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's price beside the month's median, to find mistyped bids."""
    use_utc(spark)
    orders = current_orders(read_table(spark, folder, ORDER_PAGES), fields=["OrderEntryTime", "1P", "SettlementCurrency"]).select(
        "_id", P.entry_time("OrderEntryTime").alias("entered"), P.decimal_text(q("1P")).cast("double").alias("price"),
        F.upper(F.trim("SettlementCurrency")).alias("currency"),
    )
    return prices_beside_market(cut_lineage(spark, orders.dropna(subset=["entered", "price"])))
