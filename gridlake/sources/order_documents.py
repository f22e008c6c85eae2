"""Order documents re-sent as raw JSON text (``file_name``, ``received_at``, ``body``).

A usable document is one JSON object whose ``result.records`` is a list.
Bodies are checked and normalised by a small Python step: the standard JSON
parser keeps every bare number exactly as written (Spark's own JSON reader
would turn ``12.50`` into ``12.5``), and the result is re-emitted
with every scalar as a JSON string. Spark then parses that text with a fixed
all-string schema and explodes the records, so all row-level work runs in
Spark tasks, one document at a time.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import document_json
from .document_json import NO_ENVELOPE, NO_RECORDS, NOT_JSON
from .order_feed import RECORD_FIELDS

# Ship the checker with the job rather than requiring it on every executor.
cloudpickle.register_pickle_by_value(document_json)

__all__ = ["NOT_JSON", "NO_ENVELOPE", "NO_RECORDS", "check_documents", "checked_documents",
           "document_issues", "document_records"]

_TEXT_RECORDS = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS]))


_CHECKED = T.StructType([T.StructField("reason", T.StringType()), T.StructField("records", T.StringType())])


# Not in Arrow batches: those hold thousands of rows, so whole documents would
# fill a worker's memory. Plain rows reach it a hundred at a time.
check_documents = F.udf(document_json.check, _CHECKED, useArrow=False)


def checked_documents(files: DataFrame) -> DataFrame:
    """Each document with ``reason`` (NULL when usable) and normalised records."""
    return files.withColumn("_doc", check_documents(F.col("body"))).select(
        "file_name", "received_at", F.col("_doc.reason").alias("reason"), F.col("_doc.records").alias("records")
    )


def document_issues(files: DataFrame) -> DataFrame:
    """Unusable documents: ``file_name`` and the first reason that applies."""
    return checked_documents(files).where(F.col("reason").isNotNull()).select("file_name", "reason")


def document_records(files: DataFrame, *, with_position: bool = False) -> DataFrame:
    """One row per record of each usable document: ``file_name`` + 24 fields.

    ``_id`` is bigint; every other field is text as sent, bare numbers as
    written, absent or null fields NULL. With ``with_position`` the rows also
    carry ``received_at`` and ``pos``, the record's place in its document.
    """
    usable = checked_documents(files).where(F.col("reason").isNull())
    exploded = usable.select(
        "file_name", "received_at", F.posexplode(F.from_json("records", _TEXT_RECORDS)).alias("pos", "rec")
    )
    fields = [
        (F.col(f"rec.`{f}`").try_cast("bigint") if f == "_id" else F.col(f"rec.`{f}`")).alias(f) for f in RECORD_FIELDS
    ]
    extra = [F.col("received_at"), F.col("pos")] if with_position else []
    return exploded.select("file_name", *fields, *extra)
