"""Prepare a folder's ``documents`` for training: from raw texts to token ids.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with all their columns; the last returns their token ids. ``run`` stores what
a stage returns before the next one reads it. Rows that share a doc_id stay
or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm.byte_pairs import encode
from gridlake.llm.exact_copies import exact_copies
from gridlake.llm.near_copies import near_copies
from gridlake.llm.phrase_index import leaked_passages
from gridlake.llm.quality import good_documents
from gridlake.session import Stages
from gridlake.sources.tables import read_table


def keep_good(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Drop texts of poor quality."""
    return good_documents(docs)


def drop_exact_copies(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for white space."""
    return docs.join(exact_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Keep one document of each group whose five-word runs are 80 percent alike."""
    return docs.join(near_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    leaks = leaked_passages(docs, read_table(spark, folder, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenize(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Token ids of every document: doc_id, ids."""
    return encode(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    with Stages(spark, "corpus") as stages:
        for number, (_name, stage) in enumerate(STAGES, 1):
            docs = stages.store(stage(spark, docs, folder), keep=number == len(STAGES))
    return docs
