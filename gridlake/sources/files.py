"""Reading the feeds as delivered text files, and writing them back.

``read_feed`` accepts the two formats the feeds arrive in: CSV with a header
(every column a string) and JSON documents. Any other format is rejected
before Spark is asked; a missing path is reported by Spark itself, so globs,
folders and remote URIs all work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("csv", "json")


def read_feed(
    spark: SparkSession,
    path: str,
    file_format: str,
    *,
    header: bool = True,
    multiline: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a CSV or JSON feed.

    CSV: fields by header name, all strings, empty fields NULL, quoted fields
    (quotes doubled inside) may span lines. JSON: each file is one document
    when ``multiline`` (a file then cannot be split, so large feeds should
    arrive as many files), else one document per line. ``header`` has no
    effect on JSON.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unsupported feed format {file_format!r}; expected one of {FORMATS}")
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    if file_format == "csv":
        return (
            reader.option("header", str(header).lower())
            .option("inferSchema", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    return reader.json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header: fields holding a comma, quote or
    line break are quoted (quotes doubled) and NULL is an empty field.
    Surrounding spaces are kept, since they are part of the raw values."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
