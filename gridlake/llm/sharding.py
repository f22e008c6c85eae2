"""Even shards of a corpus that never part equal texts.

Texts are hashed into a fixed number of atomic groups, so equal texts fall
into the same one and the list of group sizes stays small however large the
corpus is. The groups are cut, in order, into contiguous shards such that the
largest shard is as small as possible: the smallest capacity that fits is
found by binary search, with a greedy fill as the test.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import Stages
from ..sources.tables import read_table

ATOMIC_GROUPS = 65_536
CELLS = 4_096


def shards_needed(ends: list[int], capacity: int, start: int = 0) -> int:
    """Shards of at most ``capacity`` that a greedy fill takes for the groups
    after ``start``; ``ends`` holds the running total after each group."""
    filled, shards = ends[start - 1] if start else 0, 0
    while filled < ends[-1]:
        reach = bisect_right(ends, filled + capacity)
        if not reach or ends[reach - 1] == filled:
            return len(ends) + 1  # the next group alone is larger
        filled, shards = ends[reach - 1], shards + 1
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous shards hold all groups."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def fair_share(sizes: list[int], shards: int) -> float:
    """The mean size of a shard once groups larger than that have their own."""
    large = sorted(sizes, reverse=True)
    rest, left = sum(sizes), shards
    for size in large:
        if left <= 1 or size <= rest / left:
            break
        rest, left = rest - size, left - 1
    return rest / left


def cuts(sizes: list[int], shards: int) -> list[int]:
    """The first group of every shard but the first.

    No shard exceeds the smallest capacity. Within it, each shard is filled
    to the fair share rather than to the brim, as far as the shards left can
    still hold the rest.
    """
    ends = list(accumulate(sizes))
    capacity, aim = smallest_capacity(sizes, shards), fair_share(sizes, shards)
    found, at = [], 0
    for left in range(shards - 1, 0, -1):
        filled = ends[at - 1] if at else 0
        last = bisect_right(ends, filled + capacity)
        stop = min(bisect_right(ends, filled + aim), last)
        if stop < last and ends[stop] - filled - aim < filled + aim - (ends[stop - 1] if stop else 0):
            stop += 1  # one group more comes closer to the fair share
        while stop < last and shards_needed(ends, capacity, stop) > left:
            stop += 1
        at = max(at, stop)
        found.append(at)
    return found


def even_shards(docs: DataFrame, shards: int, *, atomic_groups: int = ATOMIC_GROUPS) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text; more columns are ignored)
    to a shard, equal texts to the same one.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard (0 to
    ``shards`` - 1) and slot, the row's place in its shard, counted from 0
    without gaps. A null text counts as empty. Shards are as even as whole
    groups allow: a text that repeats through more than a fair share of the
    corpus fills a shard of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(atomic_groups)).cast("int").alias("atom"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
    )
    with Stages(docs.sparkSession, "shards") as stages:
        rows = stages.keep(rows)
    sizes = [0] * atomic_groups
    for atom, size in rows.groupBy("atom").agg(F.sum("size")).collect():  # at most one row per atomic group
        sizes[atom] = size
    placed = rows.withColumn("shard", _shard_of(F.col("atom"), cuts(sizes, shards)))
    # Rows are numbered inside small cells, dealt by id so that no text is too frequent for one.
    cells = placed.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return placed.join(offsets, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(inside) - 1).alias("slot")
    )


def _shard_of(atom: Column, starts: list[int]) -> Column:
    bounds = F.array(*[F.lit(s) for s in starts]) if starts else F.array().cast("array<int>")
    return F.size(F.filter(bounds, lambda s: s <= atom))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` as one folder per shard under ``path``."""
    placed = docs.join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The folder's ``documents`` in shards of nearly equal bytes."""
    placed = even_shards(read_table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
