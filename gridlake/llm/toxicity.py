"""Toxicity scores from weak supervision.

Voters are terms (words and beginnings of words) that mark toxic texts, and
patterns of writing. A label model weighs them and the annotations of a
sample, and a linear classifier learns from the labels that it infers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .weak_labels import fit_linear, posterior_labels, sigmoid

LABELLED_ROWS = 8_000
LEXICON_VOTERS = 60
FEATURE_BITS = 24
REMEMBERED_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")
_SHOUTING, _URGENT, _REPEATED_SIGNS = range(3)
_PATTERNS = {_URGENT: re.compile(r"!!+|\?!"), _REPEATED_SIGNS: re.compile(r"([*#$%&@])\1")}


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and its first four to six letters."""
    parts = {word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)}
    return tuple(3 + xxhash.xxh3_64_intdigest(part) % (1 << FEATURE_BITS) for part in parts)


def pattern_features(text: str) -> list[int]:
    found = [number for number, pattern in _PATTERNS.items() if pattern.search(text)]
    upper = sum(map(str.isupper, text)) if text.isupper() else 0
    return [_SHOUTING, *found] if upper > 20 else found


class _Scorer(dict):
    """Scores texts; remembers the weighted features of each word."""

    def __init__(self, constant: float, weights: dict[int, float]):
        super().__init__()
        self.constant, self.weights = constant, weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = tuple(f for f in word_features(word) if f in self.weights)
        return found

    def score(self, text: str) -> float:
        found = {f for f in pattern_features(text) if f in self.weights}
        found.update(*map(self.__getitem__, _WORD.findall(text.lower())))
        return float(sigmoid(self.constant + sum(self.weights[f] for f in sorted(found))))


def features(docs: DataFrame) -> DataFrame:
    """The distinct feature numbers of each text: doc_id, features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                rows.append(sorted({*pattern_features(text), *(f for word in set(_WORD.findall(text.lower())) for f in word_features(word))}))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.int32()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<int>")


def lexicon(rows: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """The features that most set apart the rows annotated as toxic."""
    if not len(rows):
        return np.empty(0, np.int64)
    found, where = np.unique(np.concatenate(rows), return_inverse=True)
    marked = np.repeat(toxic, [len(r) for r in rows])
    inside = np.bincount(where, weights=marked, minlength=len(found))
    overall = np.bincount(where, minlength=len(found))
    expected = overall * toxic.mean()
    return found[np.argsort(-(inside - expected) / np.sqrt(expected + 1), kind="stable")[:size]]


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> tuple[float, dict[int, float]]:
    """Fit the classifier on at most ``labelled_rows`` rows of ``labels``
    (doc_id, toxic), chosen by a hash of their id. Rows without a label and
    labels without a document are left out."""
    sample = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    marked = features(docs.join(F.broadcast(sample), "doc_id", "left_semi")).join(F.broadcast(sample), "doc_id")
    table = marked.select("doc_id", "features", "toxic").toArrow().sort_by("doc_id")
    rows = [np.array(r.as_py(), np.int64) for r in table["features"]]
    toxic = table["toxic"].to_numpy().astype(float)
    terms = lexicon(rows, toxic, LEXICON_VOTERS)
    votes = np.zeros((len(rows), len(terms) + 2))
    for k, row in enumerate(rows):
        votes[k, : len(terms)] = np.isin(terms, row)
    votes[:, -2] = np.where(votes[:, :-2].any(axis=1), 0, -1)  # no marked term at all speaks for a clean text
    votes[:, -1] = 2 * toxic - 1  # the annotator is one more voter
    return fit_linear(rows, posterior_labels(votes, toxic))


def score(docs: DataFrame, model: tuple[float, dict[int, float]]) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, score from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(*sent.value)
        for batch in batches:
            scores = [scorer.score(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, *, folds: int = 5, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Score the rows of ``docs`` (doc_id, text; more columns are ignored).

    Documents whose crc32 of doc_id, as text, is divisible by ``folds`` are
    held out: their labels are never used. Returns doc_id, held_out, score
    and predicted. A null text is scored like an empty one; without labels
    every score is 0.
    """
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds == 0
    model = fit(docs, labels.where(~held_out), labelled_rows)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the folder's ``documents``, learnt from its ``labels``."""
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
