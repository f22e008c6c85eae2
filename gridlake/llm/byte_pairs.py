"""Byte-level BPE encoding and decoding of whole texts by a rank file.

Pieces are located without regular expressions (``pieces``), and each
piece is merged once and remembered. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .pieces import PieceEncoder


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by byte sequence, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class BytePairs:
    """Encodes and decodes with the ranks of one file."""

    def __init__(self, lines: bytes):
        # The pattern takes a piece whole: pieces are cut before they come here.
        self._merger = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=read_ranks(lines), special_tokens={})
        self._encoder = PieceEncoder(self._merge_all)

    def _merge_all(self, pieces: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in map(self._merger.encode_ordinary, pieces)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for ids in self._encoder.encode(texts):
            yield np.frombuffer(ids, np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        return self._merger.decode_bytes(ids)


@lru_cache(maxsize=1)
def _byte_pairs(lines: bytes) -> BytePairs:
    return BytePairs(lines)


def _rank_file(spark: SparkSession, rank_file: str | None):
    """The file's lines for the tasks; it is a vocabulary of fixed size.

    ``rank_file`` defaults to byte_bpe_multi_50k.tiktoken in the folder that
    TOKENIZER_DIR names.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The ids of every row of ``docs`` (doc_id, text; more columns are
    ignored): doc_id, ids. A null or empty text has no ids."""
    lines = _rank_file(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(lines.value)
        for batch in batches:
            ids = [found.astype(np.int32) for found in pairs.encode([t or "" for t in batch["text"].to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The bytes of every row of ``encoded`` (doc_id, ids): doc_id, bytes.
    Null ids count as none."""
    lines = _rank_file(encoded.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(lines.value)
        for batch in batches:
            found = [pairs.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")


def round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every text in one pass and keep digests of both:
    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes)."""
    lines = _rank_file(docs.sparkSession, rank_file)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(lines.value)
        for batch in batches:
            counts, ids_digests, decoded_digests = [], [], []
            for found in pairs.encode([t or "" for t in batch["text"].to_pylist()]):
                ids = found.tolist()
                counts.append(len(ids))
                ids_digests.append(digest(",".join(map(str, ids)).encode()))
                decoded_digests.append(digest(pairs.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(decoded_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``round_trip`` of the folder's ``documents``."""
    return round_trip(read_table(spark, folder, "documents"))
