"""A content-addressed archive of web records in WARC form.

Two tables make an archive. ``payloads`` holds the bytes of every distinct
payload once, under their SHA-256 digest. ``headers`` holds one row per
record: its exact header block and the digest of its payload. A join of the
two gives back whole WARC records, and reading checks the bytes against
their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages
from ..sources.tables import read_table
from .skew import look_up

LINE = "\r\n"
SMALLEST_REVISIT = 1_000


def _record_uri(id_: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), id_.cast("string"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def write_archive(pages: DataFrame, path: str, *, captured_at: str, smallest_revisit: int = SMALLEST_REVISIT) -> None:
    """Archive the rows of ``pages`` (page_id, url, html; more columns are ignored).

    Of rows whose payloads are equal and have ``smallest_revisit`` bytes or
    more, the one with the largest page_id is a ``response`` and the others
    are ``revisit`` records that refer to it; smaller payloads are always
    responses. A null html has an empty payload, a null url no target line;
    line breaks in a url are escaped. Rows that repeat the largest page_id of
    their payload are all responses.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    keyed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    with Stages(pages.sparkSession, "archive") as stages:
        rows = stages.store(keyed.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1")))
        holders = rows.where(F.col("bytes") >= smallest_revisit).groupBy("digest").agg(F.max("page_id").alias("holder"))
        rows = look_up(rows, holders, "digest", spread_by="page_id", how="left")
        _with_headers(rows, captured_at).write.parquet(f"{path}/headers")


def _with_headers(rows: DataFrame, captured_at: str) -> DataFrame:
    """The header block of each record: page_id, digest, header. ``rows`` has
    page_id, url, digest, bytes, sha1 and the holder of the payload, if any."""
    rows = rows.withColumn("revisit", F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False)))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        _header("Content-Length", F.col("bytes").cast("string")), F.lit(LINE),
    )
    length = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_uri(F.col("page_id"))),
        _header("WARC-Date", F.lit(captured_at)),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _header("WARC-Refers-To", F.when(F.col("revisit"), _record_uri(F.col("holder")))),
        _header("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        _header("Content-Length", length.cast("string")),
        F.lit(LINE), http,
    )
    return rows.select("page_id", "digest", header.alias("header"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The archive's payloads by digest; fails on bytes that don't match theirs."""
    stored = spark.read.parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Whole WARC records: page_id, record (binary), in the form of a .warc file.

    A revisit carries its headers only; its payload is that of the record it
    refers to.
    """
    headers = spark.read.parquet(f"{path}/headers")
    header, end = F.encode("header", "UTF-8"), F.encode(F.lit(LINE * 2), "UTF-8")
    revisit = F.col("header").contains(f"{LINE}WARC-Type: revisit{LINE}")
    return look_up(headers, read_payloads(spark, path), "digest", spread_by="page_id").select(
        "page_id", F.when(revisit, F.concat(header, end)).otherwise(F.concat(header, "payload", end)).alias("record")
    )


def describe_records(spark: SparkSession, path: str) -> DataFrame:
    """Per archived record, from what the archive holds: page_id,
    payload_bytes, payload_digest (SHA-1), record_type, refers_to."""
    facts = read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    return look_up(spark.read.parquet(f"{path}/headers"), facts, "digest", spread_by="page_id").select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        field("WARC-Type", r"(\w+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", r"<urn:page:(-?\d+)>"), F.lit("")).cast("long").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive the folder's ``pages`` and describe the records read back.

    The pages carry no capture time, so ``captured_at`` stands for all.
    """
    with Stages(spark, "archive") as stages:
        path = stages.new_folder(keep=True)
    write_archive(read_table(spark, folder, "pages"), path, captured_at=captured_at)
    return describe_records(spark, path)


# The same descriptions without writing an archive (DuckDB).
ARCHIVED_PAGES_SQL = """
WITH p AS (
  SELECT page_id, coalesce(html, '') AS html, strlen(coalesce(html, '')) AS payload_bytes FROM pages
), h AS (
  SELECT *, max(page_id) OVER (PARTITION BY html) AS holder FROM p
)
SELECT page_id, payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id <> holder THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> holder THEN holder END AS refers_to
FROM h
"""
