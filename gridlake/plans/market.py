"""The batch job: both feeds in, six tables out.

``build_tables`` returns the six tables as DataFrames; ``run_market_job``
replaces them in a store. The cleaned forecast feeds five of the six tables,
so it is checkpointed once to the shared folder and read from there; the
per-slot join totals (one row per slot) are likewise materialised once for
the three tables built from them.

Each ``*_job(spark, folder)`` function runs one table on the tables in
``folder`` and returns its rows.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..session import cut_lineage, shared_root, use_utc
from ..sources.declared import declared_columns, load_declared
from ..sources.files import read_feed
from ..sources.order_feed import ENVELOPE, distinct_records
from ..sources.store import FolderStore
from ..sources.tables import FORECAST_FEED, ORDER_PAGES, read_table
from . import delivery as D
from .forecast import clean_forecast

TABLE_NAMES = ["wind_forecast", "linear_orders", "delivered_orders", "rolling_median", "daily_agg", "weekly_agg"]


def build_tables(spark: SparkSession, forecast_raw: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """The six output tables, with the cleaned forecast materialised once."""
    wind = cut_lineage(spark, clean_forecast(forecast_raw))
    # One row per joined slot, shared by three tables: computed once.
    slots = cut_lineage(spark, D.joined_slot_totals(wind, pages))
    return {
        "wind_forecast": wind,
        "linear_orders": distinct_records(pages),
        "delivered_orders": D.delivered_orders(wind, pages),
        "rolling_median": D.rolling_median_table(slots),
        "daily_agg": D.daily_totals(slots),
        "weekly_agg": D.weekly_totals(slots),
    }


def run_market_job(spark: SparkSession, forecast_raw: DataFrame, pages: DataFrame, store) -> DataFrame:
    """Replace the six tables in ``store``; one row count per stored table."""
    stored = replace_tables(build_tables(spark, forecast_raw, pages), store)
    counts = [(name, table.count()) for name, table in stored.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def replace_tables(tables: dict[str, DataFrame], store) -> dict[str, DataFrame]:
    """Replace each table whole in ``store``; the stored tables."""
    return {name: store.replace(name, tables[name]) for name in TABLE_NAMES}


def control_totals(name: str, table: DataFrame) -> DataFrame:
    """One row: table_name, row_count, and the sums of forecast generation and
    executed volume, exact whatever the row order; NULL without such a column."""

    def total(column: str) -> Column:
        found = next((c for c in (column, f"sum_{column}") if c in table.columns), None)
        if found is None:
            return F.lit(None).cast("double")
        is_text = dict(table.dtypes)[found] == "string"
        return F.sum(P.decimal_text(found) if is_text else F.col(found).cast(P.EXACT_DECIMAL)).cast("double")

    totals = table.agg(F.count("*").alias("row_count"), total("initialForecastSpnGeneration").alias("sum_initial"), total("ExecutedVolume").alias("sum_volume"))
    return totals.select(F.lit(name).alias("table_name"), "*")


def run_files_job(spark: SparkSession, forecast_path: str, orders_path: str, store, *, one_per_line: bool = False) -> DataFrame:
    """Run the whole job from the feeds' delivered files: the forecast as CSV,
    the orders as JSON documents ``{"help", "success", "result"}``, one per
    file or one per line. Replaces the six tables in ``store`` and returns
    their control totals."""
    use_utc(spark)
    forecast_raw = read_feed(spark, forecast_path, "csv")
    pages = read_feed(spark, orders_path, "json", multiline=not one_per_line, schema=ENVELOPE)
    stored = replace_tables(build_tables(spark, forecast_raw, pages), store)
    return reduce(DataFrame.unionByName, (control_totals(name, table) for name, table in stored.items()))


def declared_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six tables into catalog tables with declared column types and
    report each stored column: its type and how many rows fill it."""
    reports = []
    for name, table in build_tables(spark, *_inputs(spark, folder)).items():
        typed = declared_columns(name, table)
        target = f"gridlake_{name}"
        stored = load_declared(spark, typed, target, typed.schema, location=f"{shared_root(spark)}/gridlake/catalog/{target}")
        columns = [
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                     F.count("*").alias("row_count"), F.count(F.col(f"`{f.name}`")).alias("filled"))
            for f in stored.schema
        ]
        reports.append(stored.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


def _inputs(spark: SparkSession, folder: str):
    use_utc(spark)
    return read_table(spark, folder, FORECAST_FEED), read_table(spark, folder, ORDER_PAGES)


def _stored(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Replace the folder's table ``name`` and return the stored rows."""
    return FolderStore.of_input(spark, folder).replace(name, df)


def market_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job on ``folder``'s feeds into the shared table store."""
    forecast_raw, pages = _inputs(spark, folder)
    return run_market_job(spark, forecast_raw, pages, FolderStore.of_input(spark, folder))


def wind_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, _ = _inputs(spark, folder)
    return _stored(spark, folder, "wind_forecast", clean_forecast(forecast_raw))


def linear_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    _, pages = _inputs(spark, folder)
    return _stored(spark, folder, "linear_orders", distinct_records(pages))


def _wind(spark: SparkSession, forecast_raw: DataFrame) -> DataFrame:
    return cut_lineage(spark, clean_forecast(forecast_raw))


def delivered_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, pages = _inputs(spark, folder)
    return _stored(spark, folder, "delivered_orders", D.delivered_orders(_wind(spark, forecast_raw), pages))


def delivered_orders_dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """Join distinct records instead of every copy, so re-sent copies count once."""
    forecast_raw, pages = _inputs(spark, folder)
    return D.delivered_orders(_wind(spark, forecast_raw), pages, orders=distinct_records(pages))


def _slots(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, pages = _inputs(spark, folder)
    return D.joined_slot_totals(clean_forecast(forecast_raw), pages)


def rolling_medians(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the rolling_median table, without storing them."""
    return D.rolling_median_table(_slots(spark, folder))


def rolling_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "rolling_median", rolling_medians(spark, folder))


def rolling_median_forecast_once(spark: SparkSession, folder: str) -> DataFrame:
    return D.rolling_median_table(_slots(spark, folder), forecast_once=True)


def rolling_median_24h(spark: SparkSession, folder: str) -> DataFrame:
    return D.rolling_median_table(_slots(spark, folder), width=timedelta(hours=24))


def daily_agg_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "daily_agg", D.daily_totals(_slots(spark, folder)))


def daily_agg_forecast_once(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_totals(_slots(spark, folder), forecast_once=True)


def weekly_agg_job(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "weekly_agg", D.weekly_totals(_slots(spark, folder)))


def weekly_agg_forecast_once(spark: SparkSession, folder: str) -> DataFrame:
    return D.weekly_totals(_slots(spark, folder), forecast_once=True)


def weekly_agg_with_year(spark: SparkSession, folder: str) -> DataFrame:
    return D.weekly_totals(_slots(spark, folder), with_year=True)


def efa_block_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return D.efa_block_daily_totals(_slots(spark, folder))


def slot_totals_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Slot totals sorted by time; the order is part of the result."""
    return D.slot_totals(_slots(spark, folder)).orderBy("slot")


def unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, pages = _inputs(spark, folder)
    return D.unmatched_orders(clean_forecast(forecast_raw), pages)


def forecast_keep_sign_and_point(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, _ = _inputs(spark, folder)
    return _stored(spark, folder, "wind_forecast", clean_forecast(forecast_raw, keep_sign_and_point=True))


def forecast_efa_only_missing(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, _ = _inputs(spark, folder)
    return clean_forecast(forecast_raw, efa_only_missing=True)


def forecast_interpolate_by_time(spark: SparkSession, folder: str) -> DataFrame:
    forecast_raw, _ = _inputs(spark, folder)
    return clean_forecast(forecast_raw, fill_by="time")


def rolling_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact slot totals with approximate trailing medians (1% rank error)."""
    from ..operators.rolling import rolling_median

    totals = D.slot_totals(_slots(spark, folder))
    return rolling_median(
        totals,
        "slot",
        ["initial", "volume"],
        timedelta(hours=6),
        output_columns=["approx_median_initial", "approx_median_volume"],
        relative_error=0.001,
    ).select("slot", "initial", "volume", "approx_median_initial", "approx_median_volume")


def slot_forecast_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return D.slot_forecast_volume_correlation(_slots(spark, folder))


def slot_volume_regression(spark: SparkSession, folder: str) -> DataFrame:
    return D.slot_volume_regression(_slots(spark, folder))
