"""The batch tables on a small fixture whose expected values were worked out
by hand: leading and trailing gaps, junk values, a duplicate line, a missing
and an unreadable time, a slot fanning out to several orders, truncation,
a slot exactly six hours after another, and week 1 of another year."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import types as T

from gridlake.plans import delivery as D
from gridlake.plans import market as M
from gridlake.plans.forecast import FORECAST_COLUMNS, clean_forecast
from gridlake.sources.files import write_csv
from gridlake.sources.order_feed import RECORD_FIELDS, RECORD_SCHEMA, distinct_records
from gridlake.sources.store import FolderStore

# (Column1, out-turn time, initial, latest, fuel); other columns are constants.
FORECAST = [
    ("0", "31/12/2023 22:30", None, "90", "80"),
    ("1", "31/12/2023 23:00", "100", None, "82.7"),
    ("2", "31/12/2023 23:30", "n/a", "110MW", "84MW"),
    ("3", "01/01/2024 03:00", None, "-12.5", "90"),
    ("3", "01/01/2024 03:00", None, "-12.5", "90"),
    ("4", None, "999", "999", "999"),
    ("5", "01/01/2024 05:00", "1,300", "130", None),
    ("6", "pending", "7", None, "7"),
    ("7", "30/12/2024 07:00", None, "150", "100"),
]

# (_id, DeliveryStart, ExecutedVolume); _id 4 is delivered twice.
ORDERS = [
    (1, "2023-12-31T22:30:00", "5.0"),
    (2, "2023-12-31T23:00:00", "10.6"),
    (3, "2023-12-31T23:00:00", "20.6"),
    (4, "2024-01-01T03:00:00", "4.0"),
    (4, "2024-01-01T03:00:00", "4.0"),
    (5, "2024-01-01T05:00:00", None),
    (6, "2024-01-01T12:00:00", "50.0"),
    (7, "2024-12-30T07:00:00", "1.9"),
]


@pytest.fixture(scope="module")
def raw_feeds(spark):
    forecast_rows = []
    for c1, t, ini, lat, fuel in FORECAST:
        row = dict.fromkeys(FORECAST_COLUMNS, "x")
        row.update(
            Column1=c1, outTurnPublishingPeriodCommencingTime=t, initialForecastSpnGeneration=ini,
            latestForecastSpnGeneration=lat, fuelTypeGeneration=fuel, EFA="9",
        )
        forecast_rows.append(tuple(row[c] for c in FORECAST_COLUMNS))
    forecast = spark.createDataFrame(forecast_rows, ", ".join(f"{c} string" for c in FORECAST_COLUMNS))
    records = []
    for _id, start, volume in ORDERS:
        rec = dict.fromkeys(RECORD_FIELDS, "x")
        rec.update(_id=_id, DeliveryStart=start, ExecutedVolume=volume, EFA="0")
        records.append(tuple(rec[f] for f in RECORD_FIELDS))
    page_schema = T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("success", T.BooleanType()),
            T.StructField("result", T.StructType([T.StructField("records", T.ArrayType(RECORD_SCHEMA))])),
        ]
    )
    pages = spark.createDataFrame(
        [(1, datetime(2024, 1, 2), True, (records[:4],)), (2, datetime(2024, 1, 3), True, (records[4:],)),
         (3, datetime(2024, 1, 4), False, None)],
        page_schema,
    )
    return forecast, pages


@pytest.fixture(scope="module")
def feeds(raw_feeds):
    forecast, pages = raw_feeds
    wind = clean_forecast(forecast)
    return wind, pages, D.joined_slot_totals(wind, pages)


def test_wind_forecast(feeds):
    wind, _, _ = feeds
    got = {
        r.Column1: (r.initialForecastSpnGeneration, r.latestForecastSpnGeneration, r.fuelTypeGeneration, r.EFA)
        for r in wind.collect()
    }
    assert got == {
        "0": (None, 90.0, 80.0, 6),
        "1": (100.0, 100.0, 82.0, 1),
        "2": (500.0, 110.0, 86.0, 1),
        "3": (900.0, 125.0, 90.0, 2),
        "5": (1300.0, 130.0, 95.0, 2),
        "6": (7.0, None, 7.0, None),
        "7": (1300.0, 150.0, 100.0, 3),
    }


def test_orders_and_join(feeds):
    wind, pages, _ = feeds
    assert sorted(r._id for r in distinct_records(pages).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(r._id for r in D.delivered_orders(wind, pages).collect()) == [1, 2, 3, 4, 4, 5, 7]


def test_rolling_median(feeds):
    _, _, slots = feeds
    got = {r[0]: tuple(r[1:]) for r in D.rolling_median_table(slots).collect()}
    assert got == {
        datetime(2023, 12, 31, 22, 30): (None, 5, None, 5.0),
        datetime(2023, 12, 31, 23, 0): (200.0, 30, 200.0, 17.5),
        datetime(2024, 1, 1, 3, 0): (1800.0, 8, 1000.0, 8.0),
        datetime(2024, 1, 1, 5, 0): (1300.0, None, 1550.0, 8.0),
        datetime(2024, 12, 30, 7, 0): (1300.0, 1, 1300.0, 1.0),
    }


def test_daily_and_weekly(feeds):
    _, _, slots = feeds
    daily = {r.day: (r.sum_initialForecastSpnGeneration, r.sum_ExecutedVolume) for r in D.daily_totals(slots).collect()}
    assert daily == {"2023-12-31": (200.0, 36.2), "2024-01-01": (3100.0, 8.0), "2024-12-30": (1300.0, 1.9)}
    weekly = {r.week: (r.sum_initialForecastSpnGeneration, r.sum_ExecutedVolume) for r in D.weekly_totals(slots).collect()}
    assert weekly == {52: (200.0, 36.2), 1: (4400.0, 9.9)}
    with_year = {(r.year, r.week) for r in D.weekly_totals(slots, with_year=True).collect()}
    assert with_year == {(2023, 52), (2024, 1), (2025, 1)}


# Rows, summed forecast and summed volume per table.
CONTROL_TOTALS = {
    "wind_forecast": (7, 4107.0, None),
    "linear_orders": (7, None, 92.1),
    "delivered_orders": (7, 4600.0, 46.1),
    "rolling_median": (5, 4600.0, 44.0),
    "daily_agg": (3, 4600.0, 46.1),
    "weekly_agg": (2, 4600.0, 46.1),
}


@pytest.fixture
def folder(raw_feeds, scratch_dir):
    for name, feed in zip(("forecast_feed", "order_pages"), raw_feeds):
        feed.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_market_job(spark, folder):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in M.market_job(spark, folder).collect()}
        assert counts == {name: rows for name, (rows, *_) in CONTROL_TOTALS.items()}
    daily = FolderStore.of_input(spark, folder).read("daily_agg")
    assert {r.day: r.sum_ExecutedVolume for r in daily.collect()} == {"2023-12-31": 36.2, "2024-01-01": 8.0, "2024-12-30": 1.9}


def test_job_from_files(spark, raw_feeds, scratch_dir):
    """One document per file, spread over lines, with unknown fields and another order of fields."""
    forecast, pages = raw_feeds
    write_csv(forecast, f"{scratch_dir}/forecast")
    orders = Path(scratch_dir, "orders")
    orders.mkdir()
    for page in pages.where("success").collect():
        records = [dict(reversed(r.asDict().items())) for r in page.result.records]
        document = {"result": {"limit": 5, "records": records}, "success": True, "help": "x"}
        (orders / f"{page.page_id}.json").write_text(json.dumps(document, indent=1))
    store = FolderStore(spark, f"{scratch_dir}/tables")
    for _ in range(2):
        rows = M.run_files_job(spark, f"{scratch_dir}/forecast", str(orders), store).collect()
        assert {r.table_name: tuple(r)[1:] for r in rows} == CONTROL_TOTALS
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        M.run_files_job(spark, f"{scratch_dir}/absent", str(orders), store)


def test_declared_tables(spark, folder):
    reports = [sorted(map(tuple, M.declared_tables_job(spark, folder).collect())) for _ in range(2)]
    assert reports[0] == reports[1] and len(reports[0]) == 82
    found = {(table, column): rest for table, column, *rest in reports[0]}
    assert found["weekly_agg", "week"] == ["decimal(28,6)", 2, 2]
    assert found["daily_agg", "day"] == ["date", 3, 3]
    assert found["rolling_median", "outTurnPublishingPeriodCommencingTime"] == ["timestamp", 5, 5]
    assert found["linear_orders", "ExecutedVolume"] == ["decimal(28,6)", 7, 6]
    assert found["delivered_orders", "DeliveryStart"] == ["timestamp", 7, 7]
    assert found["delivered_orders", "EFA"] == ["int", 7, 7] and found["linear_orders", "EFA"] == ["decimal(28,6)", 7, 7]
    assert found["delivered_orders", "1P"] == ["decimal(28,6)", 7, 0] and found["linear_orders", "_id"] == ["bigint", 7, 7]
    assert found["wind_forecast", "initialForecastSpnGeneration"] == ["float", 7, 6]
