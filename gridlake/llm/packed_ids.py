"""Token ids of a corpus in a packed binary format.

Every id takes the fewest bits that the vocabulary needs. The ids of each
document start on a byte, and whole documents are gathered into blocks of
about a megabyte, which record where each document starts. So numpy unpacks
any range of ids without reading those before it, and Parquet's statistics
find the block of a document.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ..session import Stages
from ..sources.tables import read_table
from .pieces import PieceEncoder, split_texts

END_OF_DOCUMENT = 0
BLOCK_BYTES = 1 << 20
UNPACK_AT_ONCE = 1 << 16


def bits_needed(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` each, highest bit first, padded to whole bytes."""
    parts = []
    for at in range(0, len(ids), UNPACK_AT_ONCE):  # a multiple of 8 ids fills whole bytes
        spread = np.unpackbits(ids[at : at + UNPACK_AT_ONCE].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
        parts.append(np.packbits(spread[:, 32 - bits :]).tobytes())
    return b"".join(parts)


def unpack(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of what ``pack`` made."""
    out = np.empty(count, np.uint32)
    raw = np.frombuffer(data, np.uint8)
    for at in range(0, count, UNPACK_AT_ONCE):
        n = min(UNPACK_AT_ONCE, count - at)
        first, skip = divmod((start + at) * bits, 8)
        spread = np.unpackbits(raw[first : first + (skip + n * bits + 7) // 8])[skip : skip + n * bits]
        whole = np.zeros((n, 32), np.uint8)
        whole[:, 32 - bits :] = spread.reshape(n, bits)
        out[at : at + n] = np.packbits(whole, axis=1).view(">u4").ravel()
    return out


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their spellings in a text are ordinary text
    return tokenizer


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies spell each byte: visible
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(0x100 + k) for k, byte in enumerate(others)}


class _PieceIds(dict):
    """The ids of pieces of text, as bytes; a new piece is merged when first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._merge, self._letters = tokenizer.model.tokenize, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        tokens = self._merge(piece.encode().decode("latin-1").translate(self._letters))
        self[piece] = ids = array("I", [token.id for token in tokens]).tobytes()
        return ids


class _Encoder(PieceEncoder):
    """Encodes texts by looking up each of their pieces; for byte-level
    tokenizers, whose pieces don't influence each other."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(list)
        self._known = _PieceIds(tokenizer)

    def _look_up(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > self._remembered:
            self._known.clear()
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split_texts(texts)] if texts else []


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(_tokenizer(definition))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode the rows of ``docs`` (doc_id, text; more columns are ignored)
    with a byte-level tokenizer of the tokenizers library.

    Returns doc_id, n_tokens and the packed ids. Every document ends with
    the end id; a null text counts as empty and has only that.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary file of fixed size
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    bits = bits_needed(_tokenizer(definition.value).get_vocab_size())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            counts, packed = [], []
            for ids in encoder.encode([text or "" for text in batch["text"].to_pylist()]):
                ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(END_OF_DOCUMENT))
                counts.append(len(ids))
                packed.append(pack(ids, bits))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "packed"])

    return docs.select("doc_id", "text").mapInArrow(encode_batches, "doc_id long, n_tokens long, packed binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather packed documents, already in order, into blocks."""
    part, written = TaskContext.get().partitionId(), 0
    ids, counts, packed, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        row = {"part": part, "ids_before": written, "n_ids": sum(counts), "first_doc_id": ids[0], "last_doc_id": ids[-1],
               "doc_ids": list(ids), "counts": list(counts), "packed": b"".join(packed)}
        return pa.RecordBatch.from_pylist([row], _BLOCK)

    for batch in batches:
        for doc_id, count, data in zip(*(column.to_pylist() for column in batch.columns)):
            ids.append(doc_id)
            counts.append(count)
            packed.append(data)
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block()
                written += sum(counts)
                ids, counts, packed, size = [], [], [], 0
    if ids:
        yield block()


_BLOCK = pa.schema([
    ("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("first_doc_id", pa.int64()),
    ("last_doc_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("packed", pa.binary()),
])
_BLOCK_DDL = (
    "part int, ids_before long, n_ids long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, counts array<long>, packed binary"
)


def write_ids(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode ``docs`` and write the ids as block files under ``path``, in ascending doc_id order.

    Each file holds a range of ids; ``part`` numbers the files in order. The
    texts are ordered first, so each is encoded once, where it is written.
    """
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode(in_order, tokenizer_file).mapInArrow(_blocks, _BLOCK_DDL).write.parquet(path)


def _read_parts(spark: SparkSession, path: str, bits: int) -> DataFrame:
    """Documents with their start within their file."""
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["counts"], np.int64)
                at = np.concatenate([[0], np.cumsum((counts * bits + 7) // 8)])
                ids = [unpack(block["packed"][a:b], bits, 0, n).astype("<u4").tobytes() for a, b, n in zip(at, at[1:], counts)]
                starts = block["ids_before"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(ids), pa.int32()), pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )

    return blocks.select("part", "ids_before", "doc_ids", "counts", "packed").mapInArrow(
        documents, "part int, doc_id long, start_in_part long, n_tokens long, ids binary"
    )


def _with_start(found: DataFrame, path: str) -> DataFrame:
    """Turn starts within files into starts within the corpus."""
    blocks = found.sparkSession.read.schema(_BLOCK_DDL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    files = files.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return found.join(files, "part").select("doc_id", start, *[c for c in found.columns if c not in ("part", "doc_id", "start_in_part")])


def read_ids(spark: SparkSession, path: str, bits: int) -> DataFrame:
    """Read block files back: doc_id, start (ids of all documents before it),
    n_tokens and ids, as little-endian unsigned 32-bit integers."""
    return _with_start(_read_parts(spark, path, bits), path)


def read_document(spark: SparkSession, path: str, bits: int, doc_id: int) -> np.ndarray:
    """The ids of one document, from its block alone: the files' statistics
    find the block, and only the document's own bytes are unpacked."""
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path).where((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id))
    block = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).select("doc_ids", "counts", "packed").first()
    if block is None:
        raise KeyError(doc_id)
    place = block.doc_ids.index(doc_id)
    start = sum((count * bits + 7) // 8 for count in block.counts[:place])
    return unpack(memoryview(block.packed)[start:], bits, 0, block.counts[place])


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the folder's ``documents``, write them packed and describe what is read back.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        bits = bits_needed(_tokenizer(file.read()).get_vocab_size())
    with Stages(spark, "packed-ids") as stages:
        path = stages.new_folder(keep=True)
        write_ids(read_table(spark, folder, "documents"), tokenizer_file, path)
    # Digests are taken where the ids are unpacked, so only they are moved.
    read = _read_parts(spark, path, bits).select("part", "doc_id", "start_in_part", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return _with_start(read, path)
