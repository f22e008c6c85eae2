"""The forecast joined to the order book on delivery time, and its summaries.

Every joined row pairs one cleaned forecast row W with one record copy whose
DeliveryStart equals W's out-turn time. Spark plans the row-level join
(``delivered_orders``) by the stored forecast's size: it broadcasts a small
one, and otherwise shuffles and splits skewed slots.

All summaries of the join are grouped by functions of the slot time, so they
never build the joined rows: both sides are first reduced to one row per slot
(partial aggregation on the map side, so a hot slot costs nothing extra) and
the per-slot products give the same sums. For a slot t with n_w forecast rows
and c record copies, the joined rows hold each forecast value c times and
each volume n_w times.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators.rolling import rolling_median
from ..sources.order_feed import RECORD_FIELDS, q, record_copies
from .forecast import FORECAST_COLUMNS, INITIAL, TIME

ORDER_COLUMNS = [f for f in RECORD_FIELDS if f != "EFA"]
# The record fields the per-slot summaries read.
SLOT_FIELDS = ["DeliveryStart", "ExecutedVolume"]


def delivered_orders(wind: DataFrame, pages: DataFrame, *, orders: DataFrame | None = None) -> DataFrame:
    """The ``delivered_orders`` table: each W row with each matching copy.

    ``orders`` defaults to every record copy of ``pages``; pass distinct
    records to count each record once. Columns: the twelve W columns, then
    the 23 record fields other than EFA.
    """
    if orders is None:
        orders = record_copies(pages, with_page=False, fields=ORDER_COLUMNS)
    right = orders.select(*[q(c) for c in ORDER_COLUMNS]).withColumn("_delivery", P.delivery_time(q("DeliveryStart")))
    left = wind.where(F.col(TIME).isNotNull())
    joined = left.join(right, left[TIME] == right["_delivery"], "inner")
    return joined.select(*[F.col(c) for c in FORECAST_COLUMNS], *[q(c) for c in ORDER_COLUMNS])


def order_slot_totals(orders: DataFrame) -> DataFrame:
    """Per parsed delivery time (NULL for unreadable ones): copies and volumes.

    ``vol`` is the exact decimal sum of ExecutedVolume, ``vol_trunc`` the sum
    of the volumes truncated toward zero row by row; both NULL when every
    volume of the slot is NULL.
    """
    volume = P.decimal_text(q("ExecutedVolume"))
    return (
        orders.select(P.delivery_time(q("DeliveryStart")).alias("slot"), volume.alias("_v"))
        .groupBy("slot")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("_v").alias("vol"),
            F.sum(P.truncate_to_long(F.col("_v"))).alias("vol_trunc"),
        )
    )


def forecast_slot_totals(wind: DataFrame) -> DataFrame:
    """Per out-turn time: forecast rows and the sum of their initial forecast."""
    return (
        wind.where(F.col(TIME).isNotNull())
        .groupBy(F.col(TIME).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n_w"), F.sum(INITIAL).alias("init"))
    )


def joined_slot_totals(wind: DataFrame, pages: DataFrame, *, orders: DataFrame | None = None) -> DataFrame:
    """One row per slot present in the join, with the join's sums.

    ``initial``: sum of W's initial over the slot's joined rows (each forecast
    row once per copy); ``initial_once``: each forecast row once;
    ``volume``: exact sum of volumes over joined rows; ``volume_trunc``: the
    same with each volume truncated toward zero; ``rows``: joined rows.
    """
    if orders is None:
        orders = record_copies(pages, with_page=False, fields=SLOT_FIELDS)
    o = order_slot_totals(orders).where(F.col("slot").isNotNull())
    w = forecast_slot_totals(wind)
    return w.join(o, "slot", "inner").select(
        "slot",
        (F.col("init") * F.col("copies")).alias("initial"),
        F.col("init").alias("initial_once"),
        (F.col("vol").cast("decimal(27,12)") * F.col("n_w").cast("decimal(10,0)")).alias("volume"),
        (F.col("vol_trunc") * F.col("n_w")).alias("volume_trunc"),
        (F.col("copies") * F.col("n_w")).alias("rows"),
    )


def slot_totals(joined_slots: DataFrame, *, forecast_once: bool = False) -> DataFrame:
    """Per slot: the forecast total and the truncated volume total."""
    initial = "initial_once" if forecast_once else "initial"
    return joined_slots.select(
        F.col("slot"),
        F.col(initial).cast("double").alias("initial"),
        F.col("volume_trunc").cast("long").alias("volume"),
    )


def rolling_median_table(
    joined_slots: DataFrame, *, width: timedelta = timedelta(hours=6), forecast_once: bool = False
) -> DataFrame:
    """The ``rolling_median`` table: slot totals and their trailing medians."""
    totals = slot_totals(joined_slots, forecast_once=forecast_once).select(
        F.col("slot").alias(TIME),
        F.col("initial").alias(INITIAL),
        F.col("volume").alias("ExecutedVolume"),
    )
    return rolling_median(totals, TIME, [INITIAL, "ExecutedVolume"], width)


def period_totals(joined_slots: DataFrame, keys: dict, *, forecast_once: bool = False, names=None) -> DataFrame:
    """Sum the join's forecast and (untruncated) volume per period of the slot."""
    initial = "initial_once" if forecast_once else "initial"
    init_name, vol_name = names or ("sum_initialForecastSpnGeneration", "sum_ExecutedVolume")
    return joined_slots.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(
        F.sum(initial).cast("double").alias(init_name),
        F.sum("volume").cast("double").alias(vol_name),
    )


def daily_totals(joined_slots: DataFrame, *, forecast_once: bool = False) -> DataFrame:
    """The ``daily_agg`` table: per UTC day of delivery, the two sums."""
    return period_totals(joined_slots, {"day": P.day_key("slot")}, forecast_once=forecast_once)


def weekly_totals(joined_slots: DataFrame, *, forecast_once: bool = False, with_year: bool = False) -> DataFrame:
    """The ``weekly_agg`` table: per ISO week number (years merged by default)."""
    keys = {"week": P.iso_week("slot")}
    if with_year:
        keys = {"year": P.iso_year("slot"), "week": P.iso_week("slot")}
    return period_totals(joined_slots, keys, forecast_once=forecast_once)


def efa_block_daily_totals(joined_slots: DataFrame) -> DataFrame:
    """Per UTC day and EFA block of the delivery hour: forecast and volume sums.

    23:00 belongs to block 1 of the same calendar day.
    """
    return period_totals(
        joined_slots,
        {"day": P.day_key("slot"), "efa": P.efa_block("slot")},
        names=("sum_initial", "sum_volume"),
    )


def unmatched_orders(wind: DataFrame, pages: DataFrame) -> DataFrame:
    """Per delivery day, the copies the join loses, and their volume.

    A copy is lost when its delivery time is unreadable (day NULL) or no
    forecast row has it as out-turn time.
    """
    o = order_slot_totals(record_copies(pages, with_page=False, fields=SLOT_FIELDS))
    slots = wind.where(F.col(TIME).isNotNull()).select(F.col(TIME).alias("slot")).distinct()
    lost = o.join(slots, "slot", "left_anti")
    return lost.groupBy(P.day_key("slot").alias("day")).agg(
        F.sum("copies").cast("long").alias("copies"), F.sum("vol").cast("double").alias("volume")
    )


# Reference SQL (DuckDB dialect) for the joined tables, built on the cleaning
# SQL; the tests compare each Spark plan with it over whole tables.
def _with_join(cleaned_sql: str, orders_sql: str | None = None) -> str:
    orders_sql = orders_sql or ORDER_COPIES_SQL
    return f"""
WITH w AS ({cleaned_sql}),
o AS (SELECT *, {DELIVERY_TIME_SQL.format(c='DeliveryStart')} AS delivery,
             {DECIMAL_TEXT_SQL.format(c='ExecutedVolume')} AS vol
      FROM ({orders_sql})),
j AS (SELECT w.*, o.* EXCLUDE (EFA) FROM w JOIN o ON w.outTurnPublishingPeriodCommencingTime = o.delivery)
"""


ORDER_COPIES_SQL = "SELECT unnest(result.records, recursive := true) FROM order_pages WHERE result IS NOT NULL"
DELIVERY_TIME_SQL = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}Z?') "
    r"THEN try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S') END"
)
DECIMAL_TEXT_SQL = (
    r"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
    r"THEN TRY_CAST(trim({c}) AS DECIMAL(38,12)) END"
)
_ORDER_OUT = ", ".join(f'"{c}"' for c in ORDER_COLUMNS)
_W_OUT = ", ".join(FORECAST_COLUMNS)


def _delivered_sql(orders_sql: str | None = None) -> str:
    from .forecast import CLEANED_FORECAST_SQL

    return _with_join(CLEANED_FORECAST_SQL, orders_sql) + f"SELECT {_W_OUT}, {_ORDER_OUT} FROM j"


def _slot_sql(once: bool = False) -> str:
    from .forecast import CLEANED_FORECAST_SQL

    base = _with_join(CLEANED_FORECAST_SQL)
    initial, src = "sum(initialForecastSpnGeneration)", "j"
    if once:
        base += f", k AS (SELECT *{_ONCE_ROWS} FROM j)"
        initial, src = _ONCE, "k"
    return base + f""",
s AS (SELECT outTurnPublishingPeriodCommencingTime AS t, {initial} AS ini,
             sum(CAST(trunc(vol) AS BIGINT)) AS v
      FROM {src} GROUP BY 1)
"""


def _rolling_sql(width_us: int, once: bool = False) -> str:
    return _slot_sql(once) + f"""
SELECT t AS outTurnPublishingPeriodCommencingTime, ini AS initialForecastSpnGeneration, v AS ExecutedVolume,
  quantile_cont(ini, 0.5) OVER r AS rolling_median_initialForecastSpnGeneration,
  quantile_cont(v, 0.5) OVER r AS rolling_median_ExecutedVolume
FROM s WINDOW r AS (ORDER BY epoch_us(t) RANGE BETWEEN {width_us - 1} PRECEDING AND CURRENT ROW)
"""


# Forecast counted once per distinct forecast row joined in the group.
_ONCE = "sum(initialForecastSpnGeneration) FILTER (WHERE first_copy)"
_ONCE_ROWS = ", row_number() OVER (PARTITION BY Column1 ORDER BY delivery) = 1 AS first_copy"


def _period_sql(keys: str, once: bool = False, names=("sum_initialForecastSpnGeneration", "sum_ExecutedVolume")) -> str:
    from .forecast import CLEANED_FORECAST_SQL

    base = _with_join(CLEANED_FORECAST_SQL)
    if once:
        # In each group a forecast row joins only copies of its own slot, so
        # marking one copy per forecast row counts it once per group.
        base += f", k AS (SELECT *{_ONCE_ROWS} FROM j)"
        initial = _ONCE
        src = "k"
    else:
        initial = "sum(initialForecastSpnGeneration)"
        src = "j"
    return base + f"""
SELECT {keys}, CAST({initial} AS DOUBLE) AS {names[0]}, CAST(sum(vol) AS DOUBLE) AS {names[1]}
FROM {src} GROUP BY ALL
"""


DELIVERED_ORDERS_SQL = _delivered_sql()
DELIVERED_DISTINCT_ORDERS_SQL = _delivered_sql(f"SELECT DISTINCT * FROM ({ORDER_COPIES_SQL})")
ROLLING_MEDIAN_SQL = _rolling_sql(6 * 3600 * 1_000_000)
ROLLING_MEDIAN_24H_SQL = _rolling_sql(24 * 3600 * 1_000_000)
ROLLING_MEDIAN_FORECAST_ONCE_SQL = _rolling_sql(6 * 3600 * 1_000_000, once=True)
DAILY_TOTALS_SQL = _period_sql("strftime(delivery, '%Y-%m-%d') AS day")
DAILY_TOTALS_FORECAST_ONCE_SQL = _period_sql("strftime(delivery, '%Y-%m-%d') AS day", once=True)
WEEKLY_TOTALS_SQL = _period_sql("CAST(weekofyear(delivery) AS INTEGER) AS week")
WEEKLY_TOTALS_FORECAST_ONCE_SQL = _period_sql("CAST(weekofyear(delivery) AS INTEGER) AS week", once=True)
WEEKLY_TOTALS_WITH_YEAR_SQL = _period_sql(
    "CAST(isoyear(delivery) AS INTEGER) AS year, CAST(weekofyear(delivery) AS INTEGER) AS week"
)
EFA_BLOCK_DAILY_TOTALS_SQL = _period_sql(
    "strftime(delivery, '%Y-%m-%d') AS day, CAST(floor(((hour(delivery) + 1) % 24) / 4) + 1 AS INTEGER) AS efa",
    names=("sum_initial", "sum_volume"),
)
SLOT_TOTALS_SQL = _slot_sql() + "SELECT t AS slot, ini AS initial, v AS volume FROM s ORDER BY t"


def _complete_slots(joined_slots: DataFrame) -> DataFrame:
    totals = slot_totals(joined_slots)
    return totals.where(F.col("initial").isNotNull() & F.col("volume").isNotNull()).withColumn(
        "volume", F.col("volume").cast("double")
    )


def slot_forecast_volume_correlation(joined_slots: DataFrame) -> DataFrame:
    """Per ISO week of the slot, Pearson correlation of forecast and volume.

    NULL with fewer than two slots or when either side has zero variance.
    """
    slots = _complete_slots(joined_slots)
    stats = slots.groupBy(P.iso_year("slot").alias("year"), P.iso_week("slot").alias("week")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.corr("initial", "volume").alias("_r"),
        F.var_pop("initial").alias("_vx"),
        F.var_pop("volume").alias("_vy"),
    )
    ok = (F.col("slots") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("year", "week", "slots", F.when(ok, F.col("_r")).alias("correlation"))


def slot_volume_regression(joined_slots: DataFrame) -> DataFrame:
    """Least-squares line volume = intercept + slope * initial over the slots."""
    slots = _complete_slots(joined_slots)
    stats = slots.agg(
        F.count(F.lit(1)).alias("slots"),
        F.regr_slope("volume", "initial").alias("_slope"),
        F.regr_intercept("volume", "initial").alias("_intercept"),
        F.regr_r2("volume", "initial").alias("_r2"),
        F.var_pop("initial").alias("_vx"),
        F.var_pop("volume").alias("_vy"),
    )
    fit = (F.col("slots") >= 2) & (F.col("_vx") > 0)
    return stats.select(
        "slots",
        F.when(fit, F.col("_slope")).alias("slope"),
        F.when(fit, F.col("_intercept")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    )
_UNMATCHED_ORDERS_TEMPLATE = f"""
WITH w AS (SELECT DISTINCT outTurnPublishingPeriodCommencingTime AS slot FROM ({{cleaned}}) WHERE slot IS NOT NULL),
o AS (SELECT {DELIVERY_TIME_SQL.format(c='DeliveryStart')} AS slot, {DECIMAL_TEXT_SQL.format(c='ExecutedVolume')} AS vol
      FROM ({ORDER_COPIES_SQL}))
SELECT strftime(slot, '%Y-%m-%d') AS day, count(*) AS copies, CAST(sum(vol) AS DOUBLE) AS volume
FROM o WHERE slot IS NULL OR slot NOT IN (SELECT slot FROM w) GROUP BY ALL
"""


def _unmatched_sql() -> str:
    from .forecast import CLEANED_FORECAST_SQL

    return _UNMATCHED_ORDERS_TEMPLATE.replace("{cleaned}", CLEANED_FORECAST_SQL)


UNMATCHED_ORDERS_SQL = _unmatched_sql()
