"""Reports over the order book feed.

Most reports read the *current* version of each order: the record copy
fetched last (ties to the larger page, then the later position). Others read
every record copy, or the pages themselves, to assess the feed's quality.
Each ``name(spark, folder)`` function runs one report over the feed in
``folder``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators.rolling import rolling_median
from ..session import use_utc
from ..sources.order_feed import RECORD_FIELDS, current_orders, fingerprint, q, record_copies
from ..sources.store import FolderStore
from ..sources.tables import ORDER_PAGES, read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, ORDER_PAGES)


# Record fields every delivered-order report reads.
_BASE = ["DeliveryStart", "ExecutedVolume", "MemberName"]


def _current(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Current orders with only the base fields and ``extra`` read."""
    return current_orders(_pages(spark, folder), fields=[*_BASE, *extra])


def _delivered(orders: DataFrame) -> DataFrame:
    """Orders with a readable delivery time, plus parsed volume and keys."""
    return (
        orders.withColumns(
            {
                "delivery": P.delivery_time(q("DeliveryStart")),
                "volume": P.decimal_text(q("ExecutedVolume")),
                "member": P.member_key(q("MemberName")),
            }
        )
        .where(F.col("delivery").isNotNull())
        .withColumn("day", P.day_key("delivery"))
    )


def _double_sum(c: str | Column) -> Column:
    return F.sum(c).cast("double")


# -- current version of each order ------------------------------------------


def linear_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pages into the stored table of current orders and return it:
    one row per _id with its 24 fields and the winning page."""
    latest_first = [F.col(c).desc() for c in ("fetched_at", "page_id", "pos")]
    merged = FolderStore.of_input(spark, folder).merge("current_orders", current_orders(_pages(spark, folder)), "_id", latest_first)
    return merged.select(*[q(f) for f in RECORD_FIELDS], "page_id", "fetched_at")


def member_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, executed orders and signed volume per member and delivery day."""
    orders = _delivered(_current(spark, folder))
    return orders.groupBy("member", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("volume").alias("executed"),
        _double_sum("volume").alias("volume"),
    )


def member_rolling_volume_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and delivery slot: volume and its trailing six-hour median."""
    orders = _delivered(_current(spark, folder))
    slots = orders.groupBy("member", F.col("delivery").alias("slot")).agg(_double_sum("volume").alias("volume"))
    return rolling_median(
        slots, "slot", ["volume"], timedelta(hours=6), output_columns=["median_6h"], partition_by=["member"]
    ).select("member", "slot", "volume", "median_6h")


def top_slots_by_orders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` delivery slots with the most orders, ties to the earlier slot."""
    orders = _delivered(_current(spark, folder))
    slots = orders.groupBy(F.col("delivery").alias("slot")).agg(
        F.count(F.lit(1)).alias("orders"), _double_sum("volume").alias("volume")
    )
    top = slots.orderBy(F.col("orders").desc(), F.col("slot").asc()).limit(k)
    # The window runs over the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("slot").asc())))
    return ranked.select(F.col("rank").cast("int"), "slot", "orders", "volume")


def weekly_top_members(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per ISO year and week, the ``k`` members with the largest traded volume."""
    orders = _delivered(_current(spark, folder)).where(F.col("volume").isNotNull())
    traded = orders.groupBy(
        P.iso_year("delivery").alias("year"), P.iso_week("delivery").alias("week"), "member"
    ).agg(_double_sum(F.abs("volume")).alias("traded"))
    w = Window.partitionBy("year", "week").orderBy(F.col("traded").desc(), F.col("member").asc_nulls_last())
    return (
        traded.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "week", F.col("rank").cast("int"), "member", "traded")
    )


def order_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order and bid-curve point n (1-4) with both price and volume."""
    orders = current_orders(_pages(spark, folder), fields=[f"{n}{k}" for n in range(1, 5) for k in "PV"])
    points = F.array(
        *[
            F.struct(
                F.lit(n).alias("point"),
                P.decimal_text(q(f"{n}P")).cast("double").alias("price"),
                P.decimal_text(q(f"{n}V")).cast("double").alias("volume"),
            )
            for n in range(1, 5)
        ]
    )
    return (
        orders.select("_id", F.inline(points))
        .where(F.col("price").isNotNull() & F.col("volume").isNotNull())
        .select("_id", "point", "price", "volume")
    )


def currency_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and signed volume per settlement currency and delivery day."""
    orders = _delivered(_current(spark, folder, "SettlementCurrency"))
    return orders.groupBy(F.upper(F.trim(q("SettlementCurrency"))).alias("currency"), "day").agg(
        F.count(F.lit(1)).alias("orders"), _double_sum("volume").alias("volume")
    )


def member_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's share of the day's traded (absolute) volume."""
    orders = _delivered(_current(spark, folder)).where(F.col("volume").isNotNull())
    traded = orders.groupBy("day", "member").agg(F.sum(F.abs("volume")).alias("traded")).where(F.col("traded") > 0)
    day_total = F.sum("traded").over(Window.partitionBy("day"))
    return traded.select(
        "day",
        "member",
        F.col("traded").cast("double").alias("traded"),
        (F.col("traded").cast("double") / day_total.cast("double")).alias("share"),
    )


def efa_week_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Signed volume per ISO week, one column per EFA block of delivery."""
    orders = _delivered(_current(spark, folder)).withColumn("efa", P.efa_block("delivery"))
    pivoted = (
        orders.groupBy(P.iso_year("delivery").alias("year"), P.iso_week("delivery").alias("week"))
        .pivot("efa", list(range(1, 7)))
        .agg(_double_sum("volume"))
    )
    return pivoted.select("year", "week", *[F.col(str(n)).alias(f"efa_{n}") for n in range(1, 7)])


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and volume rolled up from ISO year to week to day, plus a total."""
    orders = _delivered(_current(spark, folder)).withColumns(
        {"year": P.iso_year("delivery"), "week": P.iso_week("delivery")}
    )
    rolled = orders.rollup("year", "week", "day").agg(
        F.count(F.lit(1)).alias("orders"), _double_sum("volume").alias("volume"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "week").when(F.col("_g") == 3, "year").otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "week", "day", "orders", "volume")


def hourly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery hour: first-point price spread over executed orders."""
    orders = (
        _delivered(_current(spark, folder, "1P"))
        .withColumn("price", P.decimal_text(q("1P")))
        .where(F.col("volume").isNotNull() & (F.col("volume") != 0) & F.col("price").isNotNull())
    )
    return orders.groupBy(F.hour("delivery").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("price").cast("double").alias("min_price"),
        F.avg("price").cast("double").alias("avg_price"),
        F.max("price").cast("double").alias("max_price"),
    )


def late_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery day: orders entered after delivery start, and orders whose
    first copy was fetched after delivery ended.

    One aggregation per _id finds both the current copy and the earliest
    fetch, so the copies are shuffled once.
    """
    copies = record_copies(_pages(spark, folder), fields=["_id", "DeliveryStart", "DeliveryEnd", "OrderEntryTime"])
    version = F.struct("fetched_at", "page_id", "pos")
    fields = F.struct(*[q(f) for f in ("DeliveryStart", "DeliveryEnd", "OrderEntryTime")])
    per_order = copies.groupBy("_id").agg(
        F.max_by(fields, version).alias("cur"), F.min("fetched_at").alias("first_fetch")
    )
    orders = per_order.select(
        P.delivery_time(F.col("cur.DeliveryStart")).alias("delivery"),
        P.delivery_time(F.col("cur.DeliveryEnd")).alias("delivery_end"),
        P.entry_time(F.col("cur.OrderEntryTime")).alias("entered"),
        "first_fetch",
    ).where(F.col("delivery").isNotNull())
    return orders.groupBy(P.day_key("delivery").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("entered") > F.col("delivery"), True)).alias("entered_late"),
        F.count(F.when(F.col("first_fetch") > F.col("delivery_end"), True)).alias("fetched_late"),
    )


def daily_volume_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per delivery day: order count and approximate size percentiles.

    Each percentile is a value of the day whose rank is within n/accuracy of
    the exact rank; the sketch per day has bounded size.
    """
    orders = _delivered(_current(spark, folder)).where(F.col("volume").isNotNull())
    size = F.abs(F.col("volume")).cast("double")
    q3 = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q3.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# -- every record copy --------------------------------------------------------


def _copies(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return record_copies(_pages(spark, folder), with_page=False, fields=[*_BASE, *extra])


def daily_distinct_members_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery day, an estimate of the distinct members (HyperLogLog++)."""
    copies = _delivered(_copies(spark, folder)).where(F.col("member").isNotNull())
    return copies.groupBy("day").agg(F.approx_count_distinct("member", rsd=0.01).alias("members_approx"))


def weekly_distinct_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO delivery week, an estimate of the distinct order references."""
    copies = _delivered(_copies(spark, folder, "OrderID")).where(q("OrderID").isNotNull())
    return copies.groupBy(P.iso_year("delivery").alias("year"), P.iso_week("delivery").alias("week")).agg(
        F.approx_count_distinct(q("OrderID"), rsd=0.01).alias("orders_approx")
    )


def top_members_approx(spark: SparkSession, folder: str, report_share: float = 0.045) -> DataFrame:
    """Members holding at least ``report_share`` of all record copies.

    Counting per member is cheap at any size: partial aggregation folds the
    copies of a member on the map side, so only one row per member and
    partition is shuffled, and the shares are exact.
    """
    copies = _copies(spark, folder).select(P.member_key(q("MemberName")).alias("member"))
    counts = copies.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    total = copies.count()
    share = F.col("n") / F.lit(total)
    return counts.select("member", share.cast("double").alias("share_approx")).where(
        F.col("share_approx") >= report_share
    )


def member_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """How each member's name is spelled: copies per spelling and its share."""
    copies = _copies(spark, folder).where(q("MemberName").isNotNull())
    counts = copies.groupBy(P.member_key(q("MemberName")).alias("member"), q("MemberName").alias("spelling")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    total = F.sum("copies").over(Window.partitionBy("member"))
    return counts.select("member", "spelling", "copies", (F.col("copies") / total).cast("double").alias("share"))


# -- pages ---------------------------------------------------------------------


def page_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested member: pages, copies, distinct records, repeats, amendments."""
    pages = _pages(spark, folder).where(F.col("result").isNotNull())
    requested = F.col("result.filters.MemberName")
    per_pages = pages.groupBy(requested.alias("requested_member")).agg(F.count(F.lit(1)).alias("pages"))
    copies = pages.select(requested.alias("requested_member"), F.explode("result.records").alias("rec")).select(
        "requested_member", *[F.col(f"rec.`{f}`").alias(f) for f in RECORD_FIELDS]
    )
    per_record = copies.groupBy("requested_member", "_id", fingerprint().alias("version_key")).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_record.groupBy("requested_member", "_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("n")
    )
    per_member = per_id.groupBy("requested_member").agg(
        F.sum("n").alias("copies"),
        F.sum("versions").alias("distinct_records"),
        F.count(F.when(F.col("versions") > 1, True)).alias("amended"),
    )
    joined = per_pages.join(
        per_member, per_pages["requested_member"].eqNullSafe(per_member["requested_member"]), "left"
    )
    return joined.select(
        per_pages["requested_member"],
        "pages",
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        F.coalesce("distinct_records", F.lit(0)).cast("long").alias("distinct_records"),
        (F.coalesce("copies", F.lit(0)) - F.coalesce("distinct_records", F.lit(0))).cast("long").alias("repeated"),
        F.coalesce("amended", F.lit(0)).cast("long").alias("amended"),
    )


def page_fetch_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: pages, failed and empty pages, record copies, distinct ids."""
    pages = _pages(spark, folder).withColumn("day", P.day_key("fetched_at"))
    n_records = F.coalesce(F.size("result.records._id"), F.lit(0))
    n_records = F.when(n_records < 0, 0).otherwise(n_records)
    per_day = pages.groupBy("day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("success"), True)).alias("failed"),
        F.count(F.when(F.col("result").isNotNull() & (n_records == 0), True)).alias("empty"),
        F.sum(F.when(F.col("result").isNotNull(), n_records).otherwise(0)).cast("long").alias("copies"),
    )
    ids = (
        pages.where(F.col("result").isNotNull())
        .select("day", F.explode("result.records._id").alias("_id"))
        .groupBy("day")
        .agg(F.count_distinct("_id").alias("distinct_ids"))
    )
    return per_day.join(ids, "day", "left").select(
        "day", "pages", "failed", "empty", "copies", F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids")
    )


def order_versions_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order with its validity interval.

    A version is a distinct set of the 24 fields under one _id, first seen in
    the earliest page holding it (ties: smaller page, earlier position). The
    pages' versions are merged into the stored ones; a new version closes the
    one before it.
    """
    store = FolderStore.of_input(spark, folder)
    seen = record_copies(_pages(spark, folder)).select(
        "_id", fingerprint().alias("version_key"), q("ExecutedVolume"), q("TradeID"), F.struct("fetched_at", "page_id", "pos").alias("first")
    )
    stored = store.read("order_versions")
    seen = seen if stored is None else seen.unionByName(stored.select(*[q(c) for c in seen.columns]))
    versions = seen.groupBy("_id", "version_key").agg(
        F.any_value("ExecutedVolume").alias("ExecutedVolume"), F.any_value("TradeID").alias("TradeID"), F.min("first").alias("first")
    )
    w = Window.partitionBy("_id").orderBy("first")
    history = store.replace("order_versions", versions.withColumns({
        "version": F.row_number().over(w).cast("int"),
        "valid_from": F.col("first.fetched_at"),
        "valid_to": F.lead("first.fetched_at").over(w),
        "is_current": F.lead("first").over(w).isNull(),
    }))
    return history.select("_id", "version", "ExecutedVolume", "TradeID", "valid_from", "valid_to", "is_current")


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fail a check, one row per _id and reason, written to the
    quarantine table and returned from there."""
    checked = ["_id", "DeliveryStart", "ExecutedVolume", "SettlementCurrency", "MemberName", "EFA", "OrderEntryTime"]
    records = record_copies(_pages(spark, folder), with_page=False, fields=checked)
    delivery = P.delivery_time(q("DeliveryStart"))
    volume_text = q("ExecutedVolume")
    member = q("MemberName")
    efa = F.trim(q("EFA"))
    efa_value = F.when(efa.rlike("^[0-9]+$"), efa.try_cast("int"))
    entered = P.entry_time(q("OrderEntryTime"))
    checks = {
        "bad_delivery_start": delivery.isNull(),
        "bad_volume": volume_text.isNotNull() & P.decimal_text(volume_text).isNull(),
        "bad_currency": ~F.coalesce(q("SettlementCurrency").isin("GBP", "EUR"), F.lit(False)),
        "bad_member": member.isNull() | (member != F.trim(member)),
        "bad_efa": delivery.isNotNull() & ~F.coalesce(efa_value == P.efa_block(delivery), F.lit(False)),
        "late_entry": delivery.isNotNull() & entered.isNotNull() & (entered > delivery),
    }
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    failed = records.select("_id", F.explode(reasons).alias("reason")).where(F.col("reason").isNotNull())
    return FolderStore.of_input(spark, folder).replace("order_quarantine", failed.distinct())


# Reference SQL (DuckDB dialect) for the reports whose result SQL can state;
# the tests compare each Spark plan with it over whole tables.
_RECORD_COPIES_SQL = """
c0 AS (SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, unnest(result.records) AS r,
              unnest(range(1, len(result.records) + 1)) AS pos
       FROM order_pages WHERE result IS NOT NULL),
c AS (SELECT page_id, fetched_at, pos, unnest(r) FROM c0)
"""
_CURRENT_SQL = _RECORD_COPIES_SQL + """,
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn FROM c)
        WHERE rn = 1)
"""
_DELIVERY_SQL = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}Z?') "
    r"THEN try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S') END"
)
_DECIMAL_SQL = (
    r"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
    r"THEN TRY_CAST(trim({c}) AS DECIMAL(38,12)) END"
)
_DELIVERED_SQL = _CURRENT_SQL + f""",
d AS (SELECT *, delivery_ AS delivery, strftime(delivery_, '%Y-%m-%d') AS day FROM (
        SELECT *, {_DELIVERY_SQL.format(c='DeliveryStart')} AS delivery_,
               {_DECIMAL_SQL.format(c='ExecutedVolume')} AS vol,
               lower(trim(MemberName)) AS member
        FROM cur) WHERE delivery_ IS NOT NULL)
"""
_FIELDS_SQL = ", ".join(f'"{f}"' for f in RECORD_FIELDS)

DISTINCT_RECORDS_SQL = (
    "SELECT DISTINCT * FROM (SELECT unnest(result.records, recursive := true) FROM order_pages WHERE result IS NOT NULL)"
)
CURRENT_ORDERS_SQL = "WITH " + _CURRENT_SQL + f"SELECT {_FIELDS_SQL}, page_id, fetched_at FROM cur"
MEMBER_DAILY_VOLUME_SQL = "WITH " + _DELIVERED_SQL + """
SELECT member, day, count(*) AS orders, count(vol) AS executed, CAST(sum(vol) AS DOUBLE) AS volume
FROM d GROUP BY ALL"""
CURRENCY_DAILY_VOLUME_SQL = "WITH " + _DELIVERED_SQL + """
SELECT upper(trim(SettlementCurrency)) AS currency, day, count(*) AS orders, CAST(sum(vol) AS DOUBLE) AS volume
FROM d GROUP BY ALL"""
ORDER_CURVE_POINTS_SQL = "WITH " + _CURRENT_SQL + ", pts AS (" + " UNION ALL ".join(
    f"""SELECT _id, {n} AS point, CAST({_DECIMAL_SQL.format(c=f'"{n}P"')} AS DOUBLE) AS price,
        CAST({_DECIMAL_SQL.format(c=f'"{n}V"')} AS DOUBLE) AS volume FROM cur"""
    for n in range(1, 5)
) + ") SELECT * FROM pts WHERE price IS NOT NULL AND volume IS NOT NULL"
HOURLY_PRICE_STATS_SQL = "WITH " + _DELIVERED_SQL + f""",
p AS (SELECT delivery, {_DECIMAL_SQL.format(c='"1P"')} AS price FROM d WHERE vol IS NOT NULL AND vol <> 0)
SELECT CAST(hour(delivery) AS INTEGER) AS hour, count(*) AS orders, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(avg(price) AS DOUBLE) AS avg_price, CAST(max(price) AS DOUBLE) AS max_price
FROM p WHERE price IS NOT NULL GROUP BY ALL"""
EFA_WEEK_PIVOT_SQL = "WITH " + _DELIVERED_SQL + """,
e AS (SELECT CAST(isoyear(delivery) AS INTEGER) AS year, CAST(weekofyear(delivery) AS INTEGER) AS week,
             CAST(floor(((hour(delivery) + 1) % 24) / 4) + 1 AS INTEGER) AS efa, vol FROM d)
SELECT year, week,""" + ", ".join(
    f"CAST(sum(vol) FILTER (WHERE efa = {n}) AS DOUBLE) AS efa_{n}" for n in range(1, 7)
) + " FROM e GROUP BY ALL"
VOLUME_ROLLUP_SQL = "WITH " + _DELIVERED_SQL + """,
k AS (SELECT CAST(isoyear(delivery) AS INTEGER) AS year, CAST(weekofyear(delivery) AS INTEGER) AS week, day, vol FROM d)
SELECT CASE grouping(year, week, day) WHEN 0 THEN 'day' WHEN 1 THEN 'week' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, week, day, count(*) AS orders, CAST(sum(vol) AS DOUBLE) AS volume
FROM k GROUP BY ROLLUP (year, week, day)"""
MEMBER_NAME_VARIANTS_SQL = """
WITH c AS (SELECT unnest(result.records, recursive := true) FROM order_pages WHERE result IS NOT NULL),
n AS (SELECT lower(trim(MemberName)) AS member, MemberName AS spelling, count(*) AS copies
      FROM c WHERE MemberName IS NOT NULL GROUP BY ALL)
SELECT member, spelling, copies, copies / sum(copies) OVER (PARTITION BY member) AS share FROM n"""
PAGE_FETCH_DAILY_SQL = """
WITH p AS (SELECT strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS day, * FROM order_pages),
a AS (SELECT day, count(*) AS pages, count(*) FILTER (WHERE NOT success) AS failed,
             count(*) FILTER (WHERE result IS NOT NULL AND coalesce(len(result.records), 0) = 0) AS empty,
             CAST(coalesce(sum(len(result.records)) FILTER (WHERE result IS NOT NULL), 0) AS BIGINT) AS copies
      FROM p GROUP BY day),
i AS (SELECT day, count(DISTINCT r._id) AS distinct_ids
      FROM (SELECT day, unnest(result.records) AS r FROM p WHERE result IS NOT NULL) GROUP BY day)
SELECT a.day, pages, failed, empty, copies, CAST(coalesce(distinct_ids, 0) AS BIGINT) AS distinct_ids
FROM a LEFT JOIN i USING (day)"""
LATE_ORDERS_SQL = "WITH " + _RECORD_COPIES_SQL + f""",
ff AS (SELECT _id, min(fetched_at) AS first_fetch FROM c GROUP BY _id),
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn FROM c)
        WHERE rn = 1),
o AS (SELECT {_DELIVERY_SQL.format(c='DeliveryStart')} AS delivery, {_DELIVERY_SQL.format(c='DeliveryEnd')} AS dend,
             CASE WHEN regexp_full_match(OrderEntryTime, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z?')
                  THEN try_strptime(substr(OrderEntryTime, 1, 10) || ' ' || substr(OrderEntryTime, 12, 12), '%Y-%m-%d %H:%M:%S.%g') END AS entered,
             first_fetch
      FROM cur JOIN ff USING (_id))
SELECT strftime(delivery, '%Y-%m-%d') AS day, count(*) AS orders,
       count(*) FILTER (WHERE entered > delivery) AS entered_late,
       count(*) FILTER (WHERE first_fetch > dend) AS fetched_late
FROM o WHERE delivery IS NOT NULL GROUP BY ALL"""
