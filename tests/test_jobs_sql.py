"""The batch tables match their reference SQL over whole test tables."""

from __future__ import annotations

import pytest

from gridlake.plans import delivery as D
from gridlake.plans import forecast as FC
from gridlake.plans import market as M

from .frames import assert_matches_sql

CASES = {
    "wind_forecast": (M.wind_forecast_job, FC.CLEANED_FORECAST_SQL),
    "keep_sign": (M.forecast_keep_sign_and_point, FC.CLEANED_FORECAST_SIGNED_SQL),
    "published_efa": (M.forecast_efa_only_missing, FC.CLEANED_FORECAST_PUBLISHED_EFA_SQL),
    "fill_by_time": (M.forecast_interpolate_by_time, FC.CLEANED_FORECAST_TIME_FILL_SQL),
    "delivered_orders": (M.delivered_orders_job, D.DELIVERED_ORDERS_SQL),
    "delivered_distinct": (M.delivered_orders_dedupe_first, D.DELIVERED_DISTINCT_ORDERS_SQL),
    "rolling_median": (M.rolling_median_job, D.ROLLING_MEDIAN_SQL),
    "rolling_median_24h": (M.rolling_median_24h, D.ROLLING_MEDIAN_24H_SQL),
    "rolling_median_once": (M.rolling_median_forecast_once, D.ROLLING_MEDIAN_FORECAST_ONCE_SQL),
    "daily": (M.daily_agg_job, D.DAILY_TOTALS_SQL),
    "daily_once": (M.daily_agg_forecast_once, D.DAILY_TOTALS_FORECAST_ONCE_SQL),
    "weekly": (M.weekly_agg_job, D.WEEKLY_TOTALS_SQL),
    "weekly_once": (M.weekly_agg_forecast_once, D.WEEKLY_TOTALS_FORECAST_ONCE_SQL),
    "weekly_with_year": (M.weekly_agg_with_year, D.WEEKLY_TOTALS_WITH_YEAR_SQL),
    "efa_daily": (M.efa_block_daily_totals, D.EFA_BLOCK_DAILY_TOTALS_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, case, which):
    folder = request.getfixturevalue(which)
    query, sql = CASES[case]
    assert_matches_sql(query(spark, folder), folder, sql)


def test_slot_totals_are_time_ordered(spark, sf001):
    assert_matches_sql(M.slot_totals_by_time(spark, sf001), sf001, D.SLOT_TOTALS_SQL, ordered=True)
