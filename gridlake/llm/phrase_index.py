"""A positional inverted index of a corpus, and phrase search in it.

The index is a table of shards. A shard holds some documents: their distinct
words in order and, for each word, the ascending list of positions at which
it occurs. To find phrases, each shard starts from the rarest word of every
phrase, shifts its list by the word's place in the phrase, and intersects it
with the shifted lists of the other words, rarest first. The texts are not
read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import Stages
from ..sources.tables import read_table
from .shingles import hashed

SHARD_WORDS = 1 << 18
PHRASES_AT_ONCE = 100_000
# Words are made of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_INDEX_DDL = "doc_ids array<long>, word_counts array<long>, words binary, list_ends binary, positions binary"
_INDEX = pa.schema([("doc_ids", pa.list_(pa.int64())), ("word_counts", pa.list_(pa.int64())), ("words", pa.binary()), ("list_ends", pa.binary()), ("positions", pa.binary())])


def word_hashes(text: str | None) -> np.ndarray:
    return hashed(text.encode().translate(_SPACED).split() if text else [])


def _shard(doc_ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    """Index some documents. One position stays free after each document, so
    no phrase runs from one into the next."""
    counts = np.array([len(t) for t in texts])
    free = np.repeat(np.arange(len(texts)), counts)
    words, which = np.unique(np.concatenate(texts), return_inverse=True)
    order = np.argsort(which, kind="stable")
    positions = (np.arange(len(which)) + free)[order].astype(np.uint32)
    ends = np.cumsum(np.bincount(which, minlength=len(words))).astype(np.uint32)
    row = {"doc_ids": doc_ids, "word_counts": counts.tolist(), "words": words.tobytes(), "list_ends": ends.tobytes(), "positions": positions.tobytes()}
    return pa.RecordBatch.from_pylist([row], _INDEX)


def build_index(docs: DataFrame) -> DataFrame:
    """Index the rows of ``docs`` (doc_id, text; more columns are ignored).
    Null texts and texts without words are listed with no positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(word_hashes(text.as_py()))
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield _shard(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield _shard(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(run, _INDEX_DDL)


def phrases_of(items: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words of ``items`` (item_id, text): item_id,
    words (hashes). A shorter item is one phrase; one without words has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, phrases = [], []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = word_hashes(text).view(np.int64)
                for at in range(max(1, len(words) - length + 1) if len(words) else 0):
                    ids.append(item_id)
                    phrases.append(words[at : at + length])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(phrases, pa.list_(pa.int64()))], ["item_id", "words"])

    return items.select("item_id", "text").mapInArrow(run, "item_id long, words array<long>").distinct()


class _Lists:
    """The posting lists of one shard, as its index row holds them."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.ends = np.frombuffer(row["list_ends"], np.uint32).astype(np.int64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.doc_ids = np.array(row["doc_ids"], np.int64)
        self.doc_starts = np.cumsum([0, *(n + 1 for n in row["word_counts"])])[:-1]
        self.sizes = np.diff(self.ends, prepend=0)
        # List and position in one ascending number, to find a position in a list by bisection.
        self.keys = (np.repeat(np.arange(len(self.words)), self.sizes) << 32) | self.positions

    def ranked(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases whose words all occur here: their numbers, the lists of
        their words from the rarest on, and the places of those words."""
        if not len(self.words):
            return np.empty(0, np.int64), np.empty((0, phrases.shape[1]), np.int64), np.empty((0, phrases.shape[1]), np.int64)
        lists = np.minimum(np.searchsorted(self.words, phrases), len(self.words) - 1)
        unused = np.arange(phrases.shape[1]) >= lengths[:, None]
        numbers = np.flatnonzero(((self.words[lists] == phrases) | unused).all(axis=1))
        sizes = np.where(unused, np.iinfo(np.int64).max, self.sizes[lists])[numbers]
        places = np.argsort(sizes, axis=1, kind="stable")
        return numbers, np.take_along_axis(lists[numbers], places, axis=1), places

    def occurrences(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the given lists, and which list each is from."""
        sizes = self.sizes[lists]
        which = np.repeat(np.arange(len(lists)), sizes)
        first = np.repeat(self.ends[lists] - sizes - np.cumsum(sizes) + sizes, sizes)
        return which, self.positions[first + np.arange(len(which))]

    def holds(self, lists: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each list has a position from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, (lists << 32) | np.maximum(low, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= ((lists << 32) | np.maximum(high, 0))) & (high >= 0)

    def matches(self, phrases: np.ndarray, lengths: np.ndarray, reach: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches as phrase number, first and last position."""
        numbers, lists, places = self.ranked(phrases, lengths)
        which, at = self.occurrences(lists[:, 0])
        if reach is None:
            at = at - places[which, 0]
            low = high = at
        else:
            doc = np.searchsorted(self.doc_starts, at, side="right") - 1
            low = np.maximum(at - reach, self.doc_starts[doc])
            high = np.minimum(at + reach, np.append(self.doc_starts[1:], np.iinfo(np.uint32).max)[doc] - 2)
        for k in range(1, phrases.shape[1]):
            place = places[which, k] if reach is None else 0
            kept = (k >= lengths[numbers[which]]) | self.holds(lists[which, k], low + place, high + place)
            which, at, low, high = which[kept], at[kept], low[kept], high[kept]
        return numbers[which], at, at + (lengths[numbers[which]] - 1 if reach is None else 0)


def search(index: DataFrame, phrases: DataFrame, *, reach: int | None = None) -> DataFrame:
    """Find ``phrases`` (item_id, words) in a stored index.

    Returns doc_id, item_id and the first and last word of every stretch that
    the item's matches cover, counted from 0. By default a match has the
    phrase's words in order and side by side. With ``reach``, it is an
    occurrence of the phrase's rarest word that has all the others within
    that many words. Phrases go to the shards in blocks of about
    ``PHRASES_AT_ONCE``, whatever their number.
    """
    blocks = -(-phrases.count() // PHRASES_AT_ONCE)
    found = [_search_block(index, phrases.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k), reach) for k in range(blocks)]
    if not found:
        return index.sparkSession.createDataFrame([], _HITS_DDL)
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


_HITS_DDL = "doc_id long, item_id long, first long, last long"


def _search_block(index: DataFrame, phrases: DataFrame, reach: int | None) -> DataFrame:
    rows = phrases.collect()  # one block, of bounded size
    lengths = np.array([len(r.words) for r in rows], np.int64)
    table = np.zeros((len(rows), max(lengths, default=1)), np.int64)
    for k, row in enumerate(rows):
        table[k, : len(row.words)] = row.words
    items = np.array([-1 if r.item_id is None else r.item_id for r in rows], np.int64)
    unnamed = np.array([r.item_id is None for r in rows], bool)
    sent = index.sparkSession.sparkContext.broadcast((table.view(np.uint64), lengths, items, unnamed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lengths, items, unnamed = sent.value
        for batch in batches:
            for k in range(batch.num_rows if len(items) else 0):
                shard = _Lists(batch.slice(k, 1).to_pylist()[0])
                number, first, last = shard.matches(table, lengths, reach)
                order = np.lexsort((first, items[number], unnamed[number]))
                number, first, last = number[order], first[order], last[order]
                doc = np.searchsorted(shard.doc_starts, first, side="right") - 1
                # Matches of one item that follow each other word by word make one stretch.
                new = np.ones(len(first), bool)
                new[1:] = (np.diff(first) > 1) | (np.diff(items[number]) != 0) | (np.diff(unnamed[number].astype(int)) != 0) | (np.diff(doc) != 0)
                starts = np.flatnonzero(new)
                last = np.maximum.reduceat(last, starts) if len(starts) else last
                doc, number, first = doc[starts], number[starts], first[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids[doc]), pa.array(items[number], mask=unnamed[number]),
                     pa.array(first - shard.doc_starts[doc]), pa.array(last - shard.doc_starts[doc])],
                    ["doc_id", "item_id", "first", "last"],
                )

    return index.mapInArrow(run, _HITS_DDL)


def leaked_passages(docs: DataFrame, items: DataFrame, *, length: int = 10) -> DataFrame:
    """How much of each document are passages of test items.

    ``docs`` has doc_id and text, ``items`` item_id and text; more columns
    are ignored. Every run of ``length`` words of an item is searched.
    Returns per document: doc_id, n_words, n_hit (words inside a match),
    n_items and items_sha256 (of the sorted item_ids, joined by commas) and
    contaminated. Null texts have no words. Items without an id count for
    n_hit only; documents that repeat a doc_id share their hits.
    """
    with Stages(docs.sparkSession, "phrase-index") as stages:
        index = stages.store(build_index(docs))
        hits = stages.keep(search(index, phrases_of(items, length)))
        words = stages.keep(index.select(F.explode(F.arrays_zip("doc_ids", "word_counts")).alias("d")).select(
            F.col("d.doc_ids").alias("doc_id"), F.col("d.word_counts").alias("n_words")))
    before = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.coalesce(F.max("last").over(before) + 1, F.lit(0))) + 1)
    spoilt = (
        hits.distinct().withColumn("fresh", fresh).groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return words.join(spoilt, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the folder's ``benchmark`` items in its ``documents``."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
