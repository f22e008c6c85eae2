"""Words that are probably variants of a more frequent spelling.

Two spellings are near if one inserted, deleted or replaced character turns
one into the other. Seen as multisets of letters, that is as binary vectors
with a one per letter and repetition, near words differ in at most two places.
So the letters of the alphabet are dealt to a few parts, and a word's
signatures are its letters without those of one part, or of two:

* a replaced letter touches at most two parts, so words of equal length agree
  in a signature that leaves those out;
* an inserted letter touches one part, so words whose lengths differ by one
  agree in a signature that leaves that one out.

Words with the same letters share all signatures and are never near, so they
are posted as one row. Signatures are joined for equality, and each pair of
words met that way is checked by its edit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Stages

RUN = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters by their frequency in western European languages, then those with accents.
ALPHABET = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
# Seven parts of about equal weight: the letters are dealt forwards, then backwards.
PARTS = ["".join(ALPHABET[k + turn] for k in range(0, len(ALPHABET), 14) for turn in (part, 13 - part) if k + turn < len(ALPHABET)) for part in range(7)]


def word_counts(docs: DataFrame, *, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The distinct letter runs of ``docs`` (text), A-Z lower-cased: word and n,
    for words of ``min_length`` characters and ``min_count`` occurrences or more."""
    text = F.translate("text", UPPER, LOWER)
    runs = F.regexp_extract_all(text, F.lit(f"{RUN}{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _signatures(letters: Column) -> Column:
    """Hashes of what is left of the sorted ``letters`` without one part or two."""
    length = F.length(letters)
    found = []
    for parts in [(a,) for a in range(7)] + list(combinations(range(7), 2)):
        left = F.translate(letters, "".join(PARTS[part] for part in parts), "")
        name = F.lit("".join(map(str, parts)))
        found.append(F.xxhash64(name, length, left))
        if len(parts) == 1:  # also meet the words that are one letter longer
            found.append(F.xxhash64(name, length + 1, left))
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words, each in both orders: word, n, near, near_n.

    ``words`` has distinct words and their n. Rows are posted per set of
    letters, with its spellings, whose number depends on the language and not
    on the size of the corpus.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    same_letters = words.groupBy(letters.alias("letters")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    posted = same_letters.select(F.explode(_signatures(F.col("letters"))).alias("signature"), "letters", "words")
    a, b = posted.alias("a"), posted.alias("b")
    met = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.letters") < F.col("b.letters")))
    pairs = met.select(F.explode("a.words").alias("x"), F.col("b.words").alias("others")).select("x", F.explode("others").alias("y"))
    near = pairs.where(F.levenshtein("x.word", "y.word", 1) == 1)
    both = near.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("pair"))
    return both.select(
        F.col("pair.x.word").alias("word"), F.col("pair.x.n").alias("n"), F.col("pair.y.word").alias("near"), F.col("pair.y.n").alias("near_n")
    ).distinct()


def _roots(forms: DataFrame, stages: Stages) -> DataFrame:
    """Follow ``forms`` (word, form) to the last: word, root. Each round
    doubles the steps taken; a form is more frequent than its word, so there
    are no cycles and few steps."""
    roots, moved = stages.store(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stages.store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, *, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``docs`` (text; more columns are ignored) by spelling.

    Words are runs of Latin letters, A-Z lower-cased; null and empty texts
    have none, and repeated rows count each time. A word's form is its most
    frequent near word (of equals, the first in code-point order) if that
    occurs at least ``times`` as often. Returns per word of ``min_length``
    letters and ``min_count`` occurrences or more: word, n, n_near, form,
    form_n and root, where forms lead in the end; a word without a form is
    its own root.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants: times must be 2 or more")
    with Stages(docs.sparkSession, "spelling") as stages:
        words = stages.store(word_counts(docs, min_length=min_length, min_count=min_count))
        best = F.min(F.struct(-F.col("near_n"), F.col("near")))
        near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
        is_form = -F.col("best.col1") >= times * F.col("n")
        near = stages.store(near.select(
            "word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.col1")).alias("form_n")
        ))
        roots = _roots(near.where("form is not null"), stages)
        return stages.keep(words.join(near, "word", "left").join(roots, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
        ))
