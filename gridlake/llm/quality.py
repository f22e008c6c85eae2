"""Text quality from heuristic labellers, without annotations.

Each labeller looks at one property of a text and votes against it or not at
all; one more votes for texts that are plain in every respect. Expectation-maximisation estimates how reliable they are from
where they overlap; a linear scorer on hashed features learns from the labels
inferred and then decides for every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import hashed, run_hashes
from .weak_labels import fit_linear, posterior_labels, sigmoid

SAMPLED_ROWS = 8_000
# Property: at or above the first value its labeller votes against a text; at or below the second it is plain.
LABELLERS = {
    "signs": (0.05, 0.03),  # share of characters that are neither letters, digits, spaces nor . and ,
    "capitals": (0.35, 0.2),  # share of letters that are capitals, in texts of 20 letters or more
    "doubled words": (0.2, 0.1),  # share of words that repeat the word before
    "repeated runs": (0.3, 0.15),  # share of three-word runs that occurred before, in texts of 30 words or more
    "few words": (0.7, 0.6),  # share of words that occurred before
    "bars": (0.05, 0.02),  # signs of tables per word
}
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 or b >= 128 else 3 if 48 <= b <= 57 or b in b".," else 4 for b in range(256)], np.uint8)


def measure(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The properties of a text in the order of ``LABELLERS``, and the share
    of each ASCII character."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    blank, upper, lower, _, signs = np.bincount(_KIND, weights=counts, minlength=5)
    size = max(1, len(data))
    words = hashed(data.split())
    n = max(1, len(words))
    runs = run_hashes(words, 3)
    properties = [
        signs / size,
        upper / (upper + lower) if upper + lower >= 20 else 0,
        (words[1:] == words[:-1]).sum() / n,
        1 - len(np.unique(runs)) / len(runs) if n >= 30 else 0,
        1 - len(np.unique(words)) / n,
        counts[ord("|")] / n,
    ]
    return np.array(properties), counts[:128] / size


def votes_on(properties: np.ndarray) -> np.ndarray:
    against, plain = np.array(list(LABELLERS.values())).T
    return np.append(np.where(properties >= against, -1, 0), int((properties <= plain).all()))


def features(properties: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Feature numbers: each property and each sign with the order of
    magnitude of its share. Shares below one percent count as none, so a phone
    number or an address says nothing about a text."""
    shares = np.concatenate([properties, characters[33:48], characters[58:65], characters[91:97], characters[123:127]])
    grade = np.where(shares < 0.01, 0, np.floor(2 * np.log2(np.maximum(shares, 0.01))) + 15).astype(np.int64)
    return np.arange(len(shares)) * 32 + grade


def fit(docs: DataFrame, sampled_rows: int = SAMPLED_ROWS) -> tuple[float, dict[int, float]]:
    """Fit the scorer on at most ``sampled_rows`` texts, chosen by a hash of
    their id. No annotations are used."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampled_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [measure(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([votes_on(p).tolist() for p, _ in measured], pa.list_(pa.int32())), pa.array([features(*m) for m in measured], pa.list_(pa.int64()))],
                ["doc_id", "votes", "features"],
            )

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    table = sample.mapInArrow(run, "doc_id long, votes array<int>, features array<long>").toArrow().sort_by("doc_id")
    votes = np.array(table["votes"].to_pylist()).reshape(-1, len(LABELLERS) + 1)
    start = np.where((votes == -1).any(axis=1), 0.1, 0.9)
    return fit_linear([np.array(r.as_py()) for r in table["features"]], posterior_labels(votes, start))


def scorer(spark: SparkSession, model: tuple[float, dict[int, float]]) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1. A null or empty text
    has nothing to keep: its score is 0."""
    sent = spark.sparkContext.broadcast(model)  # a few hundred weights

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        constant, weights = sent.value

        def one(text: str | None) -> float:
            if not text or text.isspace():
                return 0.0
            return float(sigmoid(constant + sum(weights.get(f, 0.0) for f in features(*measure(text)).tolist())))

        return pd.Series([one(text) for text in texts], dtype=float)

    return score


def quality(docs: DataFrame, *, sampled_rows: int = SAMPLED_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; more columns are ignored):
    doc_id, score and kept, true from one half on."""
    score = scorer(docs.sparkSession, fit(docs, sampled_rows))
    return docs.select("doc_id", score("text").alias("score")).withColumn("kept", F.col("score") >= 0.5)


def good_documents(docs: DataFrame, *, sampled_rows: int = SAMPLED_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``quality`` keeps, with all their columns."""
    return docs.where(scorer(docs.sparkSession, fit(docs, sampled_rows))("text") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the folder's ``documents``."""
    return quality(read_table(spark, folder, "documents"))
