"""The order book API feed: pages of nested order records.

A page row carries ``page_id``, ``fetched_at``, ``success`` and a ``result``
struct whose ``records`` list holds the orders. These helpers unnest the
records without ever gathering a page or a member's pages in one place: each
page is exploded where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parsing as P

# The 24 fields of an order record, in the feed's order; all text except _id.
RECORD_FIELDS = [
    "OrderEntryTime", "1V", "3P", "3V", "DeliveryEnd", "OrderEntryUser",
    "OrderPeriodID", "BiddingLevelName", "OrderID", "2V", "2P", "ExecutedVolume",
    "4V", "MemberName", "4P", "DeliveryStart", "SettlementCurrency", "MarketName",
    "EFA", "TradeID", "_full_text", "Portfolio", "_id", "1P",
]

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType() if f == "_id" else T.StringType()) for f in RECORD_FIELDS]
)

# A page as a JSON document; other fields of it are ignored.
ENVELOPE = T.StructType(
    [
        T.StructField("help", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("result", T.StructType([T.StructField("records", T.ArrayType(RECORD_SCHEMA))])),
    ]
)


def q(name: str) -> Column:
    """A column by name; quoted, since names such as '1V' start with a digit."""
    return F.col(f"`{name}`")


def record_columns(prefix: str | None = None) -> list[Column]:
    """The 24 record fields as top-level columns, in feed order."""
    if prefix is None:
        return [q(f) for f in RECORD_FIELDS]
    return [F.col(f"{prefix}.`{f}`").alias(f) for f in RECORD_FIELDS]


def record_copies(pages: DataFrame, *, with_page: bool = True, fields: list[str] | None = None) -> DataFrame:
    """One row per record copy of every page that has a result.

    Failed pages (result NULL) and empty or NULL record lists add nothing.
    ``fields`` names the record fields to keep (all 24 by default); only
    those are read from storage, since each is taken from the page as its
    own array and the arrays are zipped before exploding. With
    ``with_page`` the copy keeps ``page_id``, ``fetched_at`` and its
    position ``pos`` in the page, which order versions of the same record.
    """
    fields = list(fields or RECORD_FIELDS)
    keep = [F.col("page_id"), F.col("fetched_at")] if with_page else []
    zipped = F.arrays_zip(*[F.col(f"result.records.`{f}`").alias(f) for f in fields])
    exploded = pages.select(*keep, F.posexplode(zipped).alias("pos", "rec"))
    cols = [F.col(f"rec.`{f}`").alias(f) for f in fields]
    if with_page:
        cols = cols + [F.col("page_id"), F.col("fetched_at"), F.col("pos")]
    return exploded.select(*cols)


def fingerprint() -> Column:
    """A SHA-256 over all 24 fields: equal for copies, different for versions.
    Grouping and state then hold no long texts."""
    return F.sha2(F.to_json(F.struct(*record_columns()), {"ignoreNullFields": "false"}), 256)


def distinct_records(pages: DataFrame) -> DataFrame:
    """Distinct records over all 24 raw fields; NULLs compare equal.

    Copies from re-sent pages and pagination drift collapse; an amended
    version (same _id, other values) stays. Partial aggregation removes
    copies on the map side, so a record sent many times costs one row in the
    shuffle per input partition.
    """
    return record_copies(pages, with_page=False).dropDuplicates()


def current_orders(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The current version of each order: the copy fetched last.

    Ties on ``fetched_at`` go to the larger ``page_id``, then to the later
    position in the page. The rank filter is applied per partition before
    the shuffle on ``_id`` (window group limit), so only one candidate per
    _id and input partition crosses the network. ``fields`` limits the
    record fields read (``_id`` is always kept).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("_id").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc()
    )
    if fields is not None and "_id" not in fields:
        fields = ["_id", *fields]
    return (
        record_copies(pages, fields=fields)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_delivery(df: DataFrame) -> DataFrame:
    """Add ``delivery``: DeliveryStart read as a UTC time, else NULL."""
    return df.withColumn("delivery", P.delivery_time(q("DeliveryStart")))


def with_volume(df: DataFrame, name: str = "volume") -> DataFrame:
    """Add ExecutedVolume read as an exact decimal (spaces allowed, else NULL)."""
    return df.withColumn(name, P.decimal_text(q("ExecutedVolume")))
