"""Similarity join of texts by their runs of words, through groups of texts.

A text is the set of its runs of ``width`` words, its tokens. Two texts are
linked if their intersection has at least ``percent`` percent of their union.
A link leaves few tokens of either text without a match, so:

* only texts whose smallest tokens mostly occur in other texts take part;
* similar texts are gathered in groups, each around a typical text, and only
  compared with that centre. A crowd of near copies becomes one group with one
  comparison each;
* the token-group matrix tells which groups hold a token. A text looks up its
  rarest tokens there, as many as a link could leave unmatched and one more.
  For each group found, the centre and the union of what the members add to
  it bound what the text can share with any member;
* only groups that pass the bound are opened. Texts that the centre doesn't
  join can only be linked if they differ from it in the same tokens, so they
  meet through those, again the rarest first.

Every link is confirmed on the full sets, and none is lost: each step only
drops pairs that can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages
from ..sources.tables import read_table
from .components import connected_components
from .shingles import run_set, set_key
from .skew import look_up

# Rounds in which texts look for a centre, and lists in which each looks.
# They only save comparisons: texts without a centre are groups of their own.
ROUNDS, LISTS = 3, 4


@dataclass(frozen=True)
class Threshold:
    """What a link of ``percent`` percent asks of two sets, in whole numbers."""

    percent: int

    def linked(self, both: Column, a: Column, b: Column) -> Column:
        return 100 * both >= self.percent * (a + b - both)

    def unmatched(self, size: Column | int) -> Column | int:
        """Tokens of a set of this size that a linked set may lack."""
        return _floor(size * (100 - self.percent), 100)

    def unmatched_by_larger(self, size: Column) -> Column:
        """The same, if the linked set is at least as large."""
        return _floor(size * (100 - self.percent), 100 + self.percent)

    def smallest(self, size: Column) -> Column:
        """The size of the smallest set that can be linked."""
        return size - self.unmatched(size)


def _floor(value: Column | int, by: int) -> Column | int:
    return F.floor(value / by) if isinstance(value, Column) else value // by


def profiles(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets) and posted,
    the smallest tokens: of a linked text's, more than half occur there too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [run_set(text.as_py(), width) for text in batch["text"]]
            posted = [tokens[: 2 * threshold.unmatched(len(tokens)) + 1].view(np.int64) for tokens in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.binary()), pa.array(posted, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "posted"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, posted array<long>")


def token_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set_key and all tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [run_set(text.as_py(), width) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_key, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_key", "tokens"]
            )

    return docs.select("text").mapInArrow(run, "set_key binary, tokens array<long>")


def takes_part(classes: DataFrame, threshold: Threshold, stages: Stages) -> DataFrame:
    """The classes of equal sets that may have links: class_id, typical (how
    frequent their posted tokens are) and lists, a few tokens they share."""
    posted = classes.select("class_id", "size", F.explode("posted").alias("token"))
    shared = stages.store(posted.groupBy("token").count().where("count > 1"))
    needed = threshold.unmatched(threshold.smallest(F.col("size"))) + 1
    return (
        posted.join(shared, "token").groupBy("class_id", "size")
        .agg(F.count("*").alias("found"), F.sum("count").alias("typical"), F.slice(F.sort_array(F.collect_list("token")), 1, LISTS).alias("lists"))
        .where(F.col("found") >= needed)
        .drop("size", "found")
    )


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to pairs (a, b) of classes the sizes of their sets, how many tokens
    ``both`` have, and those that b ``adds`` to a or ``lacks``."""
    side = lambda name: sets.select(F.col("class_id").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", F.size("tokens_a").alias("size_a"), F.size("tokens_b").alias("size_b"),
        F.array_except("tokens_b", "tokens_a").alias("adds"), F.array_except("tokens_a", "tokens_b").alias("lacks"),
    ).withColumn("both", F.col("size_b") - F.size("adds"))


def gather(sets: DataFrame, threshold: Threshold, stages: Stages) -> DataFrame:
    """The groups: texts (b) with the centre of their group (a), as from
    ``compare``, and whether they are ``linked`` to it.

    Of the texts that share a listed token, the most typical is a centre. Each
    text is compared with the most typical centre of its lists. Those without
    a link try again among themselves, and at last join a centre that is no
    further than two links away. The others are groups of their own.
    """
    left, groups = sets.select("class_id", "typical", "lists"), None
    for turn in range(ROUNDS + 1):
        lists = left.select("class_id", "typical", F.explode("lists").alias("token"))
        centres = lists.groupBy("token").agg(F.min(F.struct(-F.col("typical"), F.col("class_id"))).alias("centre"))
        chosen = lists.join(stages.store(centres), "token").groupBy("class_id").agg(F.min("centre").alias("centre"))
        pairs = chosen.select(F.col("centre.class_id").alias("a"), F.col("class_id").alias("b")).where("a <> b")
        compared = compare(stages.store(pairs), sets).withColumn("linked", threshold.linked(F.col("both"), F.col("size_a"), F.col("size_b")))
        near = Threshold(2 * threshold.percent - 100).linked(F.col("both"), F.col("size_a"), F.col("size_b"))
        found = stages.store(compared.where("linked" if turn < ROUNDS else near))
        groups = found if groups is None else groups.union(found)
        grouped = found.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()
        left = stages.store(left.join(grouped, "class_id", "left_anti"))
    return groups


def groups_to_bound(sets: DataFrame, groups: DataFrame, threshold: Threshold, stages: Stages) -> DataFrame:
    """Pairs of a group's centre (a) and a text of another group (b) that
    shares one of its rarest tokens with the group's row in the matrix."""
    members = stages.store(
        sets.select("class_id", F.size("tokens").cast("long").alias("size"), "tokens")
        .join(groups.select(F.col("a").alias("centre"), F.col("b").alias("class_id")), "class_id", "left")
        .withColumn("centre", F.coalesce("centre", "class_id"))
    )
    cells = members.select("class_id", "centre", F.explode("tokens").alias("token"))
    # Tokens of one group only can't lead to another.
    spread = cells.groupBy("token").agg(F.count("*").alias("texts"), (F.min("centre") < F.max("centre")).alias("spread"))
    rare_first = F.sort_array(F.collect_list(F.struct("texts", "token")))
    found = cells.join(stages.store(spread.where("spread").drop("spread")), "token").groupBy("class_id").agg(rare_first.alias("found"))
    missed = F.col("size") - F.size("found")
    first = lambda unmatched: F.slice("found", F.lit(1), F.greatest(F.lit(0), unmatched - missed + 1).cast("int"))
    found = stages.store(
        members.drop("tokens").join(found, "class_id").where(missed <= threshold.unmatched(F.col("size")))
        .withColumns({"looked_up": first(threshold.unmatched(F.col("size"))), "entered": first(threshold.unmatched_by_larger(F.col("size")))})
        .drop("found")
    )
    matrix = found.select("centre", "size", F.explode("entered.token").alias("token")).groupBy("token", "centre").agg(F.min("size").alias("smallest"))
    looked_up = found.select("class_id", "size", F.col("centre").alias("own"), F.explode("looked_up.token").alias("token"))
    return (
        looked_up.join(stages.store(matrix), "token").where("centre <> own AND smallest <= size")
        .select(F.col("centre").alias("a"), F.col("class_id").alias("b")).distinct()
    )


def within_bound(compared: DataFrame, groups: DataFrame, threshold: Threshold) -> DataFrame:
    """The rows of ``compared`` whose text (b) has enough tokens in the union
    of the group of a, that is in its centre or in what members add to it.
    A group of one text has no more to open."""
    compared = compared.join(groups.select("a").distinct(), "a", "left_semi")
    union = groups.select("a", F.explode("adds").alias("token")).distinct()
    more = compared.select("a", "b", F.explode("adds").alias("token")).join(union, ["a", "token"]).groupBy("a", "b").agg(F.count("*").alias("more"))
    bound = F.col("both") + F.coalesce("more", F.lit(0))
    return compared.join(more, ["a", "b"], "left").where(100 * bound >= threshold.percent * F.col("size_b")).drop("more")


def pairs_in_groups(members: DataFrame, visitors: DataFrame, components: DataFrame, threshold: Threshold, stages: Stages) -> DataFrame:
    """Open the groups: pairs (a, b) of a member and another member or visitor
    that may be linked though no link to the centre joins them.

    Let d be the number of tokens in which a text differs from the centre, and
    e = d - size * (100 - percent) / (100 + percent). Two texts are linked if
    they share at least half the sum of their e among those tokens. If that
    sum isn't positive, both are linked to the centre. Otherwise they meet in
    a shared token, which can't stand far back in the rarest-first order of
    either; the text of smaller e enters few tokens.
    """
    parts = 100 + threshold.percent
    texts = members.withColumn("member", F.lit(True)).union(visitors.withColumn("member", F.lit(False)))
    texts = texts.select("a", "b", "size_b", "linked", "member", F.concat("adds", "lacks").alias("tokens")).where(F.size("tokens") > 0)
    tokens = texts.select("a", "b", F.explode("tokens").alias("token"))
    counted = tokens.join(stages.store(tokens.groupBy("a", "token").count()), ["a", "token"])
    rare_first = counted.groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("found"))
    excess = parts * F.size("tokens") - (100 - threshold.percent) * F.col("size_b")
    texts = (
        texts.withColumns({"d": F.size("tokens"), "e": excess}).drop("tokens").join(rare_first, ["a", "b"])
        .join(components.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
        .select("*", F.posexplode("found").alias("before", "entry")).where("entry.count > 1")
        .select("a", F.col("entry.token").alias("token"), F.struct("e", "b", "d", "before", "component", "linked", "member").alias("text"))
    )
    texts = stages.store(texts)
    entered = texts.where(F.col("text.before") <= F.floor((parts * F.col("text.d") - F.col("text.e")) / parts)).withColumnRenamed("text", "x")
    shared = F.ceil((F.col("x.e") + F.col("y.e")) / (2 * parts))
    may_link = (
        (F.struct("x.e", "x.b") < F.struct("y.e", "y.b")) & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.member") | F.col("y.member")) & ~(F.col("x.linked") & F.col("y.linked"))
        & (F.col("x.before") <= F.col("x.d") - shared) & (F.col("y.before") <= F.col("y.d") - shared)
    )
    met = entered.join(texts.withColumnRenamed("text", "y"), ["a", "token"]).where(may_link)
    return met.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def linked_texts(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Find the texts of ``docs`` (doc_id, text; more columns are ignored) that
    links join, directly or through others.

    Words are split at white space and A-Z lower-cased; a text of fewer than
    ``width`` words is one run. Returns per row: doc_id, n_shingles (its number
    of distinct runs) and component_id, the smallest doc_id that links lead to.
    Null texts and texts without words are linked with nothing. Rows that
    repeat a doc_id are compared by their own texts.
    """
    threshold = Threshold(percent)
    linked = threshold.linked(F.col("both"), F.col("size_a"), F.col("size_b"))
    with Stages(docs.sparkSession, "token-groups") as stages:
        found = stages.store(profiles(docs, width, threshold))
        classes = found.where("set_key IS NOT NULL").groupBy("set_key").agg(
            F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size"), F.first("posted").alias("posted")
        )
        classes = stages.store(classes.withColumn("class_id", F.monotonically_increasing_id()))
        part = stages.store(classes.select("class_id", "set_key", "first_doc").join(takes_part(classes, threshold, stages), "class_id"))
        # Merging moves the texts once, whatever the number of texts that take part.
        texts = docs.join(part.select(F.col("first_doc").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
        sets = stages.store(token_sets(texts, width).dropDuplicates(["set_key"]).join(part.drop("first_doc"), "set_key").drop("set_key"))

        groups = gather(sets, threshold, stages)
        links = groups.where("linked").select("a", "b")
        compared = compare(stages.store(groups_to_bound(sets, groups, threshold, stages)), sets)
        compared = stages.store(compared.withColumn("linked", linked))
        links = stages.store(links.union(compared.where("linked").select("a", "b")))
        components = connected_components(links, stages)
        visitors = stages.store(within_bound(compared, groups, threshold))
        late = stages.store(pairs_in_groups(groups, visitors, components, threshold, stages))
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(compare(late, sets).where(linked).select("a", "b"))
        components = connected_components(links, stages).withColumnRenamed("node", "class_id")

        named = stages.store(
            classes.select("class_id", "set_key", "first_doc").join(components, "class_id", "left")
            .withColumn("component", F.coalesce("component", "class_id"))
        )
        names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
        named = stages.store(look_up(named, names, "component", spread_by="class_id").select("set_key", "component_id"))
        return stages.keep(
            look_up(found.drop("posted"), named, "set_key", spread_by="doc_id", how="left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Linked texts among the folder's ``documents``: runs of three words, 90 percent."""
    return linked_texts(read_table(spark, folder, "documents"), width=3, percent=90)
