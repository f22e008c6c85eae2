"""Reports over the wind forecast feed: quality, coverage and accuracy.

Each ``name(spark, folder)`` function runs one report on the feed in
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators.interpolate import null_runs
from ..session import use_utc
from ..sources.store import FolderStore
from ..sources.tables import FORECAST_FEED, read_table
from .forecast import (
    COLUMN1, EFA, FUEL, INITIAL, LATEST, LATEST_PUBLISHED, SETTLEMENT_PERIOD, TIME,
    clean_forecast, coerce_forecast, row_order,
)

HALF_HOUR_MICROS = 30 * 60 * 1_000_000


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, FORECAST_FEED)


def forecast_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw forecast rows failing a check: one row per Column1 and reason,
    written to the quarantine table and returned from there.

    Rows that share Column1 are copies, so each check is applied once per
    Column1 on any of its copies; 'duplicate' flags Column1 seen twice.
    """
    raw = _raw(spark, folder)
    per_row = raw.groupBy(COLUMN1).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.any_value(c).alias(c) for c in (TIME, INITIAL, LATEST, FUEL, SETTLEMENT_PERIOD)],
    )
    t, period = F.col(TIME), F.col(SETTLEMENT_PERIOD)

    def bad_digits(c: str):
        return F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike("^[0-9]+$")

    checks = {
        "missing_time": t.isNull(),
        "bad_time": t.isNotNull() & P.forecast_time(t).isNull(),
        "bad_initial": bad_digits(INITIAL),
        "bad_latest": bad_digits(LATEST),
        "bad_fuel": F.col(FUEL).isNotNull() & ~F.col(FUEL).rlike(r"^[0-9]+(\.[0-9]+)?$"),
        "bad_period": ~F.coalesce(period.rlike("^[0-9]+$") & period.try_cast("int").between(1, 48), F.lit(False)),
        "duplicate": F.col("_copies") > 1,
    }
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    failed = per_row.select(COLUMN1, F.explode(reasons).alias("reason")).where(F.col("reason").isNotNull())
    return FolderStore.of_input(spark, folder).replace("forecast_quarantine", failed)


def forecast_slot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the lines into the stored table of slots and return it: per
    parsed slot the line published last (then larger Column1).

    The rank filter keeps one candidate per slot and partition before the
    shuffle, so re-published and repeated lines never pile up.
    """
    raw = _raw(spark, folder)
    rows = raw.select(
        P.forecast_time(TIME).alias("slot"),
        COLUMN1,
        P.forecast_time(LATEST_PUBLISHED).alias("published"),
        P.digits_only(LATEST).alias("latest_forecast"),
        row_order()[0].alias("_c1"),
    ).where(F.col("slot").isNotNull())
    latest_first = [F.col("published").desc_nulls_last(), F.col("_c1").desc()]
    merged = FolderStore.of_input(spark, folder).merge("forecast_slots", rows, "slot", latest_first)
    return merged.select("slot", COLUMN1, "published", "latest_forecast")


def forecast_gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missing values before filling, per value column."""
    typed = coerce_forecast(_raw(spark, folder))
    return null_runs(
        typed, [INITIAL, LATEST, FUEL], time_column=TIME, tie_breakers=row_order(),
        names=["initial", "latest", "fuel"],
    )


def forecast_revision_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the mean (absolute) revision from initial to latest forecast."""
    typed = coerce_forecast(_raw(spark, folder)).where(
        F.col(TIME).isNotNull() & F.col(INITIAL).isNotNull() & F.col(LATEST).isNotNull()
    )
    revision = F.col(LATEST) - F.col(INITIAL)
    return typed.groupBy(P.day_key(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg(revision).alias("mean_revision"),
        F.avg(F.abs(revision)).alias("mean_abs_revision"),
    )


def forecast_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the mean filled initial, latest and out-turn generation."""
    wind = clean_forecast(_raw(spark, folder)).where(F.col(TIME).isNotNull())
    return wind.groupBy(P.day_key(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(INITIAL).alias("avg_initial"),
        F.avg(LATEST).alias("avg_latest"),
        F.avg(FUEL).alias("avg_fuel"),
    )


def forecast_accuracy_by_efa(spark: SparkSession, folder: str) -> DataFrame:
    """Per EFA block, mean absolute error of both forecasts against out-turn."""
    wind = clean_forecast(_raw(spark, folder)).where(
        F.col(TIME).isNotNull() & F.col(EFA).isNotNull()
        & F.col(INITIAL).isNotNull() & F.col(LATEST).isNotNull() & F.col(FUEL).isNotNull()
    )
    return wind.groupBy(F.col(EFA).alias("efa")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.abs(F.col(INITIAL) - F.col(FUEL))).alias("mae_initial"),
        F.avg(F.abs(F.col(LATEST) - F.col(FUEL))).alias("mae_latest"),
    )


def forecast_missing_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hour slots between the first and last parsed time with no row.

    The grid is generated one day per row, then each day is expanded to its
    48 slots, so no single row or task holds the whole span.
    """
    times = _raw(spark, folder).select(P.forecast_time(TIME).alias("slot")).where(F.col("slot").isNotNull())
    bounds = times.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    days = bounds.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    grid = days.select(
        "lo",
        "hi",
        F.explode(
            F.sequence(
                F.to_timestamp(F.col("day")),
                F.to_timestamp(F.col("day")) + F.expr("INTERVAL 23 HOURS 30 MINUTES"),
                F.expr("INTERVAL 30 MINUTES"),
            )
        ).alias("slot"),
    ).where(F.col("slot").between(F.col("lo"), F.col("hi")))
    return grid.select("slot").join(times.distinct(), "slot", "left_anti")


# Reference SQL (DuckDB dialect) for the reports whose result SQL can state.
FORECAST_REVISION_DAILY_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM forecast_feed WHERE outTurnPublishingPeriodCommencingTime IS NOT NULL),
t AS (SELECT CASE WHEN regexp_full_match(outTurnPublishingPeriodCommencingTime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                  THEN try_strptime(outTurnPublishingPeriodCommencingTime, '%d/%m/%Y %H:%M') END AS t,
             TRY_CAST(NULLIF(regexp_replace(initialForecastSpnGeneration, '[^0-9]', '', 'g'), '') AS DOUBLE) AS ini,
             TRY_CAST(NULLIF(regexp_replace(latestForecastSpnGeneration, '[^0-9]', '', 'g'), '') AS DOUBLE) AS lat
      FROM raw)
SELECT strftime(t, '%Y-%m-%d') AS day, count(*) AS slots, avg(lat - ini) AS mean_revision,
       avg(abs(lat - ini)) AS mean_abs_revision
FROM t WHERE t IS NOT NULL AND ini IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
"""
FORECAST_QUARANTINE_SQL = r"""
WITH r AS (SELECT Column1, count(*) AS n, any_value(outTurnPublishingPeriodCommencingTime) AS t,
                  any_value(initialForecastSpnGeneration) AS ini, any_value(latestForecastSpnGeneration) AS lat,
                  any_value(fuelTypeGeneration) AS fuel, any_value(settlementPeriod) AS sp
           FROM forecast_feed GROUP BY Column1)
SELECT Column1, 'missing_time' AS reason FROM r WHERE t IS NULL
UNION ALL SELECT Column1, 'bad_time' FROM r WHERE t IS NOT NULL AND NOT coalesce(
  regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL, false)
UNION ALL SELECT Column1, 'bad_initial' FROM r WHERE ini IS NOT NULL AND NOT regexp_full_match(trim(ini), '[0-9]+')
UNION ALL SELECT Column1, 'bad_latest' FROM r WHERE lat IS NOT NULL AND NOT regexp_full_match(trim(lat), '[0-9]+')
UNION ALL SELECT Column1, 'bad_fuel' FROM r WHERE fuel IS NOT NULL AND NOT regexp_full_match(fuel, '[0-9]+(\.[0-9]+)?')
UNION ALL SELECT Column1, 'bad_period' FROM r WHERE NOT coalesce(
  regexp_full_match(sp, '[0-9]+') AND TRY_CAST(sp AS INTEGER) BETWEEN 1 AND 48, false)
UNION ALL SELECT Column1, 'duplicate' FROM r WHERE n > 1
"""
FORECAST_MISSING_SLOTS_SQL = r"""
WITH t AS (SELECT DISTINCT CASE WHEN regexp_full_match(outTurnPublishingPeriodCommencingTime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                  THEN try_strptime(outTurnPublishingPeriodCommencingTime, '%d/%m/%Y %H:%M') END AS slot
           FROM forecast_feed),
b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM t),
g AS (SELECT unnest(generate_series(date_trunc('day', lo), hi, INTERVAL 30 MINUTE)) AS slot, lo, hi FROM b)
SELECT slot FROM g WHERE slot BETWEEN lo AND hi AND slot NOT IN (SELECT slot FROM t WHERE slot IS NOT NULL)
"""
