"""Cleaning the half-hourly wind forecast feed into the ``wind_forecast`` table.

The raw feed has twelve text columns. Cleaning keeps rows whose out-turn time
is present, drops exact duplicate rows, reads the two forecasts as digits
only, truncates the out-turn generation, parses the out-turn time, recomputes
the EFA block from it and fills gaps in the three values linearly, in time
order. Options cover the named departures from that default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators.interpolate import interpolate_linear

COLUMN1 = "Column1"
TIME = "outTurnPublishingPeriodCommencingTime"
INITIAL = "initialForecastSpnGeneration"
LATEST = "latestForecastSpnGeneration"
FUEL = "fuelTypeGeneration"
EFA = "EFA"
LATEST_PUBLISHED = "latestForecastPublishingPeriodCommencingTime"
SETTLEMENT_PERIOD = "settlementPeriod"

# The forecast feed's twelve columns, in file order.
FORECAST_COLUMNS = [
    "Column1", "recordType", "startTimeOfHalfHrPeriod", "settlementPeriod",
    "initialForecastPublishingPeriodCommencingTime", "initialForecastSpnGeneration",
    "latestForecastPublishingPeriodCommencingTime", "latestForecastSpnGeneration",
    "outTurnPublishingPeriodCommencingTime", "fuelTypeGeneration", "activeFlag", "EFA",
]
VALUE_COLUMNS = [INITIAL, LATEST, FUEL]


def row_order() -> list:
    """Tie-break after the time: the publisher's row number as an integer."""
    return [F.col(COLUMN1).try_cast("decimal(38,0)")]


def coerce_forecast(
    raw: DataFrame,
    *,
    keep_sign_and_point: bool = False,
    efa_only_missing: bool = False,
) -> DataFrame:
    """Filter, dedupe and type the feed, before any gap filling.

    Rows with a NULL raw out-turn time go; junk times pass and become NULL.
    Exact duplicate rows (all twelve columns, NULLs equal) collapse to one.
    """
    read_forecast = P.signed_number if keep_sign_and_point else P.digits_only
    df = raw.select(*FORECAST_COLUMNS).where(F.col(TIME).isNotNull()).dropDuplicates()
    df = df.withColumns(
        {
            INITIAL: read_forecast(INITIAL),
            LATEST: read_forecast(LATEST),
            TIME: P.forecast_time(TIME),
            FUEL: P.truncated_number(FUEL),
        }
    )
    computed = P.efa_block(TIME)
    if efa_only_missing:
        published = F.trim(F.col(EFA))
        usable = published.rlike("^[0-9]+$") & published.try_cast("int").between(1, 6)
        df = df.withColumn(EFA, F.when(usable, published.try_cast("int")).otherwise(computed))
    else:
        df = df.withColumn(EFA, computed)
    return df


def clean_forecast(
    raw: DataFrame,
    *,
    keep_sign_and_point: bool = False,
    efa_only_missing: bool = False,
    fill_by: str = "position",
) -> DataFrame:
    """The ``wind_forecast`` table: coerced rows with gaps filled.

    Gaps in initial, latest and fuel are filled each on its own, over rows
    with a time ordered by time then Column1 as an integer: linearly by row
    position (``fill_by="position"``) or by time (``fill_by="time"``).
    """
    typed = coerce_forecast(raw, keep_sign_and_point=keep_sign_and_point, efa_only_missing=efa_only_missing)
    filled = interpolate_linear(
        typed, VALUE_COLUMNS, time_column=TIME, tie_breakers=row_order(), by=fill_by
    )
    return filled.select(*FORECAST_COLUMNS)


# Reference SQL (DuckDB dialect) stating what the cleaning computes, used by
# the tests to check the Spark plan over whole tables. ``{read_forecast}``,
# ``{efa}`` and ``{step}`` take the option-specific expressions.
_CLEANED_FORECAST_TEMPLATE = r"""
WITH raw AS (
  SELECT DISTINCT * FROM forecast_feed WHERE outTurnPublishingPeriodCommencingTime IS NOT NULL
), typed AS (
  SELECT Column1, recordType, startTimeOfHalfHrPeriod, settlementPeriod,
    initialForecastPublishingPeriodCommencingTime,
    {read_initial} AS ini,
    latestForecastPublishingPeriodCommencingTime,
    {read_latest} AS lat,
    CASE WHEN regexp_full_match(outTurnPublishingPeriodCommencingTime, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}')
         THEN try_strptime(outTurnPublishingPeriodCommencingTime, '%d/%m/%Y %H:%M') END AS t,
    CAST(trunc(CASE WHEN regexp_full_match(trim(fuelTypeGeneration), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN TRY_CAST(trim(fuelTypeGeneration) AS DOUBLE) END) AS DOUBLE) AS fuel,
    activeFlag, EFA AS efa_raw
  FROM raw
), timed AS (
  SELECT *, row_number() OVER (ORDER BY t, TRY_CAST(Column1 AS DECIMAL(38,0))) AS p, epoch_us(t) AS tu
  FROM typed WHERE t IS NOT NULL
), nb AS (
  SELECT *,
    last_value(CASE WHEN ini IS NOT NULL THEN {pos} END IGNORE NULLS) OVER prv AS i0, last_value(ini IGNORE NULLS) OVER prv AS iv0,
    first_value(CASE WHEN ini IS NOT NULL THEN {pos} END IGNORE NULLS) OVER nxt AS i1, first_value(ini IGNORE NULLS) OVER nxt AS iv1,
    last_value(CASE WHEN lat IS NOT NULL THEN {pos} END IGNORE NULLS) OVER prv AS l0, last_value(lat IGNORE NULLS) OVER prv AS lv0,
    first_value(CASE WHEN lat IS NOT NULL THEN {pos} END IGNORE NULLS) OVER nxt AS l1, first_value(lat IGNORE NULLS) OVER nxt AS lv1,
    last_value(CASE WHEN fuel IS NOT NULL THEN {pos} END IGNORE NULLS) OVER prv AS f0, last_value(fuel IGNORE NULLS) OVER prv AS fv0,
    first_value(CASE WHEN fuel IS NOT NULL THEN {pos} END IGNORE NULLS) OVER nxt AS f1, first_value(fuel IGNORE NULLS) OVER nxt AS fv1
  FROM timed
  WINDOW prv AS (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         nxt AS (ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT Column1, recordType, startTimeOfHalfHrPeriod, settlementPeriod, initialForecastPublishingPeriodCommencingTime,
  CASE WHEN ini IS NOT NULL THEN ini WHEN i0 IS NULL THEN NULL WHEN i1 IS NULL THEN iv0 ELSE iv0 + {step_i} END AS initialForecastSpnGeneration,
  latestForecastPublishingPeriodCommencingTime,
  CASE WHEN lat IS NOT NULL THEN lat WHEN l0 IS NULL THEN NULL WHEN l1 IS NULL THEN lv0 ELSE lv0 + {step_l} END AS latestForecastSpnGeneration,
  t AS outTurnPublishingPeriodCommencingTime,
  CASE WHEN fuel IS NOT NULL THEN fuel WHEN f0 IS NULL THEN NULL WHEN f1 IS NULL THEN fv0 ELSE fv0 + {step_f} END AS fuelTypeGeneration,
  activeFlag, {efa} AS EFA
FROM nb
UNION ALL
SELECT Column1, recordType, startTimeOfHalfHrPeriod, settlementPeriod, initialForecastPublishingPeriodCommencingTime, ini,
  latestForecastPublishingPeriodCommencingTime, lat, t, fuel, activeFlag, {efa} AS EFA
FROM typed WHERE t IS NULL
"""

_DIGITS_ONLY = "TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS DOUBLE)"
_SIGNED = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9.\\-]', '', 'g'), '-?(\\d+\\.?\\d*|\\.\\d+)') "
    "THEN TRY_CAST(regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS DOUBLE) END"
)
_EFA_FROM_HOUR = "CAST(floor(((hour(t) + 1) % 24) / 4) + 1 AS INTEGER)"
_EFA_KEEP_PUBLISHED = (
    "CASE WHEN regexp_full_match(trim(efa_raw), '[0-9]+') AND TRY_CAST(trim(efa_raw) AS INTEGER) BETWEEN 1 AND 6 "
    "THEN TRY_CAST(trim(efa_raw) AS INTEGER) ELSE " + _EFA_FROM_HOUR + " END"
)


def _forecast_sql(read: str = _DIGITS_ONLY, efa: str = _EFA_FROM_HOUR, by: str = "position") -> str:
    if by == "position":
        pos = "p"
        steps = {k: f"({k}v1 - {k}v0) * (p - {k}0) / ({k}1 - {k}0)" for k in "ilf"}
    else:
        pos = "tu"
        steps = {k: f"CASE WHEN {k}1 = {k}0 THEN 0 ELSE ({k}v1 - {k}v0) * (tu - {k}0) / ({k}1 - {k}0) END" for k in "ilf"}
    return _CLEANED_FORECAST_TEMPLATE.format(
        read_initial=read.format(c="initialForecastSpnGeneration"),
        read_latest=read.format(c="latestForecastSpnGeneration"),
        efa=efa,
        pos=pos,
        step_i=steps["i"],
        step_l=steps["l"],
        step_f=steps["f"],
    )


CLEANED_FORECAST_SQL = _forecast_sql()
CLEANED_FORECAST_SIGNED_SQL = _forecast_sql(read=_SIGNED)
CLEANED_FORECAST_PUBLISHED_EFA_SQL = _forecast_sql(efa=_EFA_KEEP_PUBLISHED)
CLEANED_FORECAST_TIME_FILL_SQL = _forecast_sql(by="time")
