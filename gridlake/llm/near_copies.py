"""Near copies of texts, found through an inverted index of MinHash signatures.

A text is the set of its runs of ``width`` words. Its signature has one
minimum per hash function (coordinate), and it is posted under every
coordinate and value. Similar texts collide in most coordinates, so:

* values that no other text has are dropped, and with them most texts;
* of a text's remaining values only the rarest are posted, as many as are
  needed for texts that collide often enough to meet in at least one list;
  the long lists are skipped;
* each list compares its texts only with its most typical one, whose values
  are the most frequent. Two others can only be linked without its help if
  they differ from it in the same runs, so they meet through those;
* such pairs are kept if their signatures collide often enough.

Every link is confirmed on the full sets. No step pairs all texts of a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages
from ..sources.tables import read_table
from .components import connected_components
from .shingles import run_set, set_key
from .skew import look_up
from .token_groups import Threshold, compare, pairs_in_groups, token_sets

COORDINATES = 32
MISSED = 1e-6
_RANDOM = np.random.default_rng(20_240_101)
_FACTORS = _RANDOM.integers(1, 2**63, (COORDINATES, 1), np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, (COORDINATES, 1), np.uint64)
_NAMES = np.arange(COORDINATES, dtype=np.int64) << 32


def least_matches(similarity: float) -> int:
    """Collisions that a pair of this similarity reaches but for a chance of ``MISSED``."""
    chance = 0.0
    for matches in range(COORDINATES + 1):
        chance += comb(COORDINATES, matches) * similarity**matches * (1 - similarity) ** (COORDINATES - matches)
        if chance > MISSED:
            return max(1, matches)
    return COORDINATES


def signature(runs: np.ndarray) -> np.ndarray:
    """One number per coordinate: its name in the high half, its minimum in the low one."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 1 << 14):
        least = np.minimum(least, (runs[at : at + (1 << 14)] * _FACTORS + _OFFSETS).min(axis=1))
    return (least >> np.uint64(32)).astype(np.int64) | _NAMES


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_runs, set_key (equal for equal sets) and signature;
    the last two are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [run_set(text.as_py(), width) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_runs", "set_key", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_runs long, set_key binary, signature array<long>")


def posting_lists(signatures: DataFrame, least: int, stages: Stages) -> DataFrame:
    """The lists in which texts with ``least`` collisions or more meet: value,
    class_id and how typical the text is, the summed frequency of its values."""
    posted = signatures.select("class_id", F.explode("signature").alias("value"))
    shared = stages.store(posted.groupBy("value").count().where("count > 1"))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "value")))
    return (
        posted.join(shared, "value")
        .groupBy("class_id")
        .agg(by_rarity.alias("values"))
        .where(F.size("values") >= least)
        .withColumn("typical", F.aggregate("values", F.lit(0).cast("long"), lambda total, v: total + v["count"]))
        .select("class_id", "typical", F.explode(F.slice("values", 1, F.size("values") - least + 1)).alias("rare"))
        .select("rare.value", "class_id", "typical")
    )


def colliding(pairs: DataFrame, signatures: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) whose signatures collide in ``least`` coordinates or more."""
    side = lambda name: signatures.select(F.col("class_id").alias(name), F.col("signature").alias(f"signature_{name}"))
    collisions = F.size(F.array_intersect("signature_a", "signature_b"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(collisions >= least).select("a", "b")


def open_texts(compared: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs (a, b) of a typical text and one that may be linked to others of
    its list: of their runs, enough are in the typical text or occur again."""
    adds = compared.select("a", "b", F.explode("adds").alias("run"))
    again = adds.groupBy("a", "run").count().where("count > 1").select("a", "run")
    more = adds.join(again, ["a", "run"]).groupBy("a", "b").agg(F.count("*").alias("more"))
    shared = F.col("both") + F.coalesce("more", F.lit(0))
    return compared.join(more, ["a", "b"], "left").where(100 * shared >= threshold.percent * F.col("size_b")).select("a", "b")


def near_copies(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text; more columns are ignored)
    whose sets of ``width``-word runs are similar.

    Words are split at white space and A-Z lower-cased; a text of fewer
    words is one run. Two texts are linked if their intersection has at least
    ``percent`` percent of their union. Returns per row: doc_id, n_runs,
    component_id (the smallest doc_id that links lead to) and kept, true for
    the row that names its component. Null texts and texts without words are
    linked with nothing. Rows that repeat a doc_id are compared by their own
    texts.
    """
    threshold, least = Threshold(percent), least_matches(percent / 100)
    linked = threshold.linked(F.col("both"), F.col("size_a"), F.col("size_b"))
    with Stages(docs.sparkSession, "near-copies") as stages:
        found = stages.keep(profiles(docs, width))
        classes = found.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_doc"), F.first("signature").alias("signature"))
        classes = stages.store(classes.withColumn("class_id", F.monotonically_increasing_id()))
        lists = stages.store(posting_lists(classes, least, stages))
        firsts = lists.groupBy("value").agg(F.min(F.struct(-F.col("typical"), F.col("class_id"))).alias("first"))
        firsts = stages.store(firsts.select("value", F.col("first.class_id").alias("a")))
        pairs = stages.store(lists.join(firsts, "value").where("class_id <> a").select("a", F.col("class_id").alias("b")).distinct())

        listed = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()
        listed = stages.store(classes.drop("signature").join(listed, "class_id"))
        # Merging moves the texts once, whatever the number of texts listed.
        texts = docs.join(listed.select(F.col("first_doc").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
        sets = stages.store(token_sets(texts, width).dropDuplicates(["set_key"]).join(listed.drop("first_doc"), "set_key").drop("set_key"))

        compared = stages.store(compare(pairs, sets).drop("lacks"))
        components = connected_components(compared.where(linked).select("a", "b"), stages)
        members = stages.store(compare(stages.store(open_texts(compared, threshold)), sets).withColumn("linked", linked))
        late = pairs_in_groups(members, members.where("false"), components, threshold, stages)
        late = compare(stages.store(colliding(late, classes, least)), sets).where(linked).select("a", "b")
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late)
        components = connected_components(links, stages).withColumnRenamed("node", "class_id")

        named = stages.store(
            classes.select("class_id", "set_key", "first_doc").join(components, "class_id", "left")
            .withColumn("component", F.coalesce("component", "class_id"))
        )
        names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
        named = stages.keep(look_up(named, names, "component", spread_by="class_id").select("set_key", "component_id"))
    component = F.coalesce("component_id", "doc_id")
    return look_up(found.drop("signature"), named, "set_key", spread_by="doc_id", how="left").select(
        "doc_id", "n_runs", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the folder's ``documents``: runs of three words, 85 percent."""
    return near_copies(read_table(spark, folder, "documents"), width=3, percent=85).withColumnRenamed("n_runs", "n_shingles")
