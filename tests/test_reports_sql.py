"""Order and forecast reports match their reference SQL over whole tables."""

from __future__ import annotations

import pytest

from gridlake.plans import delivery as D
from gridlake.plans import forecast_reports as FR
from gridlake.plans import market as M
from gridlake.plans import orders as O

from .frames import assert_matches_sql

CASES = {
    "linear_orders": (M.linear_orders_job, O.DISTINCT_RECORDS_SQL),
    "current_orders": (O.linear_orders_upsert, O.CURRENT_ORDERS_SQL),
    "member_daily_volume": (O.member_daily_volume, O.MEMBER_DAILY_VOLUME_SQL),
    "currency_daily_volume": (O.currency_daily_volume, O.CURRENCY_DAILY_VOLUME_SQL),
    "order_curve_points": (O.order_curve_points, O.ORDER_CURVE_POINTS_SQL),
    "hourly_price_stats": (O.hourly_price_stats, O.HOURLY_PRICE_STATS_SQL),
    "efa_week_pivot": (O.efa_week_pivot, O.EFA_WEEK_PIVOT_SQL),
    "volume_rollup": (O.volume_rollup, O.VOLUME_ROLLUP_SQL),
    "member_name_variants": (O.member_name_variants, O.MEMBER_NAME_VARIANTS_SQL),
    "page_fetch_daily": (O.page_fetch_daily, O.PAGE_FETCH_DAILY_SQL),
    "late_orders": (O.late_orders_report, O.LATE_ORDERS_SQL),
    "forecast_revision_daily": (FR.forecast_revision_daily, FR.FORECAST_REVISION_DAILY_SQL),
    "forecast_quarantine": (FR.forecast_quarantine, FR.FORECAST_QUARANTINE_SQL),
    "forecast_missing_slots": (FR.forecast_missing_slots, FR.FORECAST_MISSING_SLOTS_SQL),
    "unmatched_orders": (M.unmatched_orders, D.UNMATCHED_ORDERS_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, case, which):
    folder = request.getfixturevalue(which)
    query, sql = CASES[case]
    assert_matches_sql(query(spark, folder), folder, sql)
