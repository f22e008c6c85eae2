"""Models trained on the feeds with Spark ML (distributed fitting on the JVM).

``execution_probability_model`` learns from past orders how likely an order
is to execute; ``slot_volume_forecast_model`` forecasts the next slot's
executed volume from the rolling-median features of the joined feeds;
``wind_generation_model`` corrects the published wind forecasts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..session import cut_lineage, use_utc
from ..sources.order_feed import current_orders, q
from ..sources.tables import FORECAST_FEED, read_table
from . import market as M
from .forecast import FUEL, INITIAL, LATEST, LATEST_PUBLISHED, TIME, row_order
from .orders import _pages

# Orders delivering before this instant train the model; later ones are scored.
TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)

_CATEGORIES = ["MarketName", "BiddingLevelName", "SettlementCurrency"]
# Record fields the model reads (ExecutedVolume only for the label).
MODEL_FIELDS = [
    "DeliveryStart", "DeliveryEnd", "OrderEntryTime", "ExecutedVolume",
    "1P", "1V", "2V", "3V", "4V", *_CATEGORIES,
]
_NUMBERS = [
    "price1", "volume1", "abs_volume1", "points", "lead_hours", "hour", "efa", "weekday", "span_minutes",
    "slot_price", "price_gap", "signed_gap",
]


def order_features(orders: DataFrame) -> DataFrame:
    """Usable orders (valid delivery, numeric first point) with model inputs.

    Inputs never use ExecutedVolume or TradeID, which reveal the outcome.
    """
    delivery = P.delivery_time(q("DeliveryStart"))
    df = orders.select(
        "_id",
        delivery.alias("delivery"),
        P.delivery_time(q("DeliveryEnd")).alias("delivery_end"),
        P.entry_time(q("OrderEntryTime")).alias("entered"),
        P.decimal_text(q("1P")).cast("double").alias("price1"),
        P.decimal_text(q("1V")).cast("double").alias("volume1"),
        *[F.coalesce(F.upper(F.trim(q(c))), F.lit("?")).alias(c) for c in _CATEGORIES],
        sum(P.decimal_text(q(f"{n}V")).isNotNull().cast("int") for n in range(1, 5)).alias("points"),
        P.decimal_text(q("ExecutedVolume")).alias("_executed"),
    ).where(F.col("delivery").isNotNull() & F.col("price1").isNotNull() & F.col("volume1").isNotNull())
    lead = (F.unix_seconds("delivery") - F.unix_seconds("entered")) / 3600.0
    span = (F.unix_seconds("delivery_end") - F.unix_seconds("delivery")) / 60.0
    # How far the bid sits from the slot's average first-point price, signed
    # so that a buy above or a sell below the slot's level is positive. The
    # per-slot averages are a small aggregate joined back on the slot.
    slot_prices = df.groupBy("delivery").agg(F.avg("price1").alias("slot_price"))
    df = df.join(slot_prices, "delivery", "left")
    return df.withColumns(
        {
            "price_gap": F.col("price1") - F.col("slot_price"),
            "signed_gap": F.signum("volume1") * (F.col("price1") - F.col("slot_price")),
            "abs_volume1": F.abs("volume1"),
            "lead_hours": F.coalesce(lead, F.lit(0.0)),
            "span_minutes": F.coalesce(span, F.lit(30.0)),
            "hour": F.hour("delivery").cast("double"),
            "efa": P.efa_block("delivery").cast("double"),
            "weekday": F.dayofweek("delivery").cast("double"),
            "label": F.when(F.col("_executed").isNotNull() & (F.col("_executed") != 0), 1.0).otherwise(0.0),
        }
    )


def execution_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=_CATEGORIES, outputCols=[f"{c}_idx" for c in _CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in _CATEGORIES], outputCols=[f"{c}_vec" for c in _CATEGORIES])
    assembler = VectorAssembler(inputCols=_NUMBERS, outputCol="numbers")
    scaler = StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True)
    features = VectorAssembler(inputCols=["scaled"] + [f"{c}_vec" for c in _CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, features, model])


def execution_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each order delivering from the cutoff on executes."""
    # Every fitting step reads the features again: stored once, computed once.
    features = cut_lineage(spark, order_features(current_orders(_pages(spark, folder), fields=MODEL_FIELDS)))
    cutoff = F.lit(TRAINING_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    train = features.where(F.col("delivery") < cutoff)
    score = features.where(F.col("delivery") >= cutoff)
    fitted = execution_pipeline().fit(train)
    scored = fitted.transform(score)
    return scored.select("_id", vector_to_array("probability")[1].alias("probability"))


def slot_volume_forecast_model(spark: SparkSession, folder: str, holdout: float = 0.2) -> DataFrame:
    """Forecast next-slot truncated volume from the current slot's features.

    Features: the slot's forecast and volume totals, their trailing six-hour
    medians, and the hour of day. The label is the volume of the slot 30
    minutes later, found by an equi-join on the shifted time (no global
    ordering). The latest ``holdout`` share of slots is held out; one row
    per held-out slot with its actual and forecast next-slot volume.
    """
    table = M.rolling_medians(spark, folder).withColumnRenamed(M.D.TIME, "slot")
    nxt = table.select(
        (F.col("slot") - F.expr("INTERVAL 30 MINUTES")).alias("slot"), F.col("ExecutedVolume").alias("next_volume")
    )
    rows = table.join(nxt, "slot", "inner").where(F.col("next_volume").isNotNull())
    inputs = [
        "initialForecastSpnGeneration", "ExecutedVolume",
        "rolling_median_initialForecastSpnGeneration", "rolling_median_ExecutedVolume",
    ]
    rows = rows.withColumn("hour", F.hour("slot").cast("double")).na.drop(subset=inputs)
    rows = cut_lineage(spark, rows)
    (split,) = rows.select(F.unix_micros("slot").alias("t")).approxQuantile("t", [1.0 - holdout], 0.001)
    assembler = VectorAssembler(inputCols=[*inputs, "hour"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="next_volume", regParam=0.01)
    data = assembler.transform(rows.withColumn("next_volume", F.col("next_volume").cast("double")))
    fitted = model.fit(data.where(F.unix_micros("slot") <= split))
    test = fitted.transform(data.where(F.unix_micros("slot") > split))
    return test.select(
        "slot",
        (F.col("slot") + F.expr("INTERVAL 30 MINUTES")).alias("next_slot"),
        F.col("next_volume").alias("actual_volume"),
        F.col("prediction").alias("forecast_volume"),
    )


SLOT_SECONDS = 1_800
EARLIER_SLOTS = 2


def generation_features(forecast_raw: DataFrame) -> DataFrame:
    """Per slot the line published last: slot, latest_forecast, out_turn, and
    how its initial forecast and the latest ones of the slots just before it
    differ from its latest forecast (0 where one is missing).

    Generation changes little in half an hour, so neighbouring forecasts tell
    of each other's errors. Each slot's forecasts are copied to the slots that
    look back on it and meet there in one grouping.
    """
    line = F.struct(P.digits_only(LATEST).alias("latest"), P.digits_only(INITIAL).alias("initial"), P.decimal_text(FUEL).cast("double").alias("out_turn"))
    slots = (
        forecast_raw.select(P.forecast_time(TIME).alias("slot"), line.alias("line"), F.struct(P.forecast_time(LATEST_PUBLISHED), row_order()[0]).alias("rank"))
        .where("slot IS NOT NULL").groupBy("slot").agg(F.max_by("line", "rank").alias("line")).select("slot", "line.*")
    )
    copies = slots.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(EARLIER_SLOTS)))).withColumn(
        "slot", F.timestamp_seconds(F.unix_timestamp("slot") + F.col("back") * SLOT_SECONDS)
    )
    seen = lambda name, back: F.max(F.when(F.col("back") == back, F.col(name)))
    forecasts = copies.groupBy("slot").agg(
        seen("latest", 0).alias("latest_forecast"), seen("out_turn", 0).alias("out_turn"), seen("initial", 0).alias("initial"),
        *[seen("latest", back).alias(f"latest_{back}") for back in range(1, EARLIER_SLOTS + 1)],
    )
    inputs = ["initial", *(f"latest_{back}" for back in range(1, EARLIER_SLOTS + 1))]
    usable = forecasts.where("latest_forecast IS NOT NULL")
    return usable.withColumns({c: F.coalesce(F.col(c) - F.col("latest_forecast"), F.lit(0.0)) for c in inputs})


def wind_generation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted generation of each slot from the cutoff on.

    A linear model learns from earlier out-turns how far the latest forecast
    misses. Without any to learn from, the latest forecast stands.
    """
    use_utc(spark)
    features = cut_lineage(spark, generation_features(read_table(spark, folder, FORECAST_FEED)))
    inputs = [c for c in features.columns if c not in ("slot", "latest_forecast", "out_turn")]
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(features.withColumn("miss", F.col("out_turn") - F.col("latest_forecast")))
    cutoff = F.lit(TRAINING_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    train, later = data.where((F.col("slot") < cutoff) & F.col("miss").isNotNull()), data.where(F.col("slot") >= cutoff)
    if train.isEmpty():
        return later.select("slot", "latest_forecast", F.col("latest_forecast").alias("generation"))
    # No constant: where all forecasts agree there is nothing to correct.
    model = LinearRegression(featuresCol="features", labelCol="miss", fitIntercept=False, regParam=0.01)
    scored = model.fit(train).transform(later)
    return scored.select("slot", "latest_forecast", (F.col("latest_forecast") + F.col("prediction")).alias("generation"))
