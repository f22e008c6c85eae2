"""Exact copies of texts, found by comparing recipes of content-defined chunks.

White space is removed from a text and the rest cut into chunks that end at
sentence ends, so the cuts depend on content, not on position. A chunk is
known by its SHA-256 digest, and a text by the ordered list of its chunks'
digests: its recipe. Only recipes are compared and moved, about 3% of the
text, and equal chunks of different texts share one identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages
from ..sources.tables import read_table
from .skew import look_up

BLANKS = r"[\x20\x09-\x0D]+"
# A chunk ends at the first sentence end after 1,024 characters, or after 16,384.
CHUNK = r"(?s).{1024,16384}?[.!?。…]|.{1,16384}"


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; empty for a null text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def recipes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_chars of the original
    text, text_sha256 of the text without blanks, and its recipe, a list of
    (digest, length, checksum) per chunk; an empty or null text has none."""
    chunk = lambda c: F.struct(
        F.unhex(F.sha2(c, 256)).alias("digest"), F.length(c).alias("length"), F.xxhash64(c).alias("checksum")
    )
    return docs.select("doc_id", F.length("text").alias("n_chars"), without_blanks(F.col("text")).alias("body")).select(
        "doc_id",
        F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
        F.sha2("body", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)), chunk).alias("recipe"),
    )


def chunk_dictionary(recipes: DataFrame) -> DataFrame:
    """The distinct chunks: digest, length and copies.

    Fails if two different chunks ever share a digest: their lengths or
    independent checksums would differ.
    """
    seen = recipes.select(F.explode("recipe").alias("chunk")).select("chunk.*")
    same = (F.min("length") == F.max("length")) & (F.min("checksum") == F.max("checksum"))
    return (
        seen.groupBy("digest")
        .agg(F.min("length").alias("length"), F.count("*").alias("copies"), same.alias("same"))
        .select(
            "digest",
            F.when(F.col("same"), F.col("length")).otherwise(
                F.raise_error(F.lit("two different chunks share a digest")).cast("int")
            ).alias("length"),
            "copies",
        )
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text; more columns are ignored)
    whose texts are equal but for white space.

    One row per input row: doc_id, keep_id (the row with the longest original
    text, then the smallest doc_id), group_size, kept, text_sha256. Null and
    empty texts form one group. Rows that repeat a doc_id all count; they
    share one keep_id only if their texts are equal.
    """
    with Stages(docs.sparkSession, "exact-copies") as stages:
        found = stages.keep(recipes(docs))
        chunk_dictionary(found).agg(F.sum("length")).collect()  # one row; verifies every identifier
    lists = found.withColumn("recipe", F.col("recipe.digest"))
    groups = lists.groupBy("recipe").agg(
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id"))).alias("best"), F.count("*").alias("group_size")
    )
    return look_up(lists, groups, "recipe", spread_by="doc_id").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """``exact_copies`` of the folder's ``documents`` table."""
    return exact_copies(read_table(spark, folder, "documents"))


# The same groups by comparing whole texts (DuckDB).
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents
), g AS (
  SELECT body, count(*) AS group_size, arg_min(doc_id, (-n, doc_id)) AS keep_id FROM d GROUP BY body
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM d JOIN g USING (body)
"""
