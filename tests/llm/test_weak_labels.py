"""Label models and classifiers: recovered labels and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import quality, toxicity
from gridlake.llm.toxicity import pattern_features
from gridlake.llm.weak_labels import fit_linear, posterior_labels
from tests.conftest import data_root


def test_label_model_sees_through_copied_voters():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.4
    cast = lambda accuracy: np.where(rng.random(4000) < accuracy, truth, ~truth) * 2 - 1
    good, weak = [cast(0.85) for _ in range(4)], cast(0.6)
    votes = np.stack([*good, weak, weak, weak, weak, weak], axis=1)  # five copies of one weak voter
    chance = posterior_labels(votes, (np.stack(good[:2]).mean(axis=0) + 1) / 2)
    assert ((chance > 0.5) == truth).mean() > 0.9


def test_linear_fit_finds_the_telling_features():
    rows = [np.array([1, 7] if k % 3 else [2, 7]) for k in range(300)]
    constant, weights = fit_linear(rows, np.array([1.0 if k % 3 else 0.0 for k in range(300)]))
    assert constant + weights.get(1, 0) + weights.get(7, 0) > 1 > -1 > constant + weights.get(2, 0) + weights.get(7, 0)
    assert fit_linear([], np.empty(0))[1] == {}


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/sf0.1"


def test_toxicity_on_held_out_rows(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = rows[rows.toxic == 1]
    assert (toxic.predicted == 1).mean() > 0.8
    assert (rows[rows.toxic == 0].predicted == 0).mean() > 0.99


def test_quality_agrees_with_annotations(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.99
    assert (~rows[rows.quality == 0].kept).mean() > 0.95


def test_odd_rows_and_tables_without_rows(spark):
    # Made-up texts, among them insults.
    texts = [None, "", " \n", "you idiot", "a kind word, well meant.", "x" * 50_000, "you idiot", "IDIOT " * 5000]
    docs = spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(0, None), (3, 1), (4, 0), (99, 1)], "doc_id long, toxic int")
    scored = toxicity.toxicity(docs, labels).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.toxicity(docs, labels.where("false")).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.toxicity(docs.where("false"), labels).count() == 0
    judged = {r.doc_id: r.kept for r in quality.quality(docs).collect()}
    assert len(judged) == len(texts) and not (judged[0] or judged[1] or judged[2])
    assert quality.quality(docs.where("false")).count() == 0


def test_capitals_far_into_a_text():
    assert pattern_features("1" * 5_000 + " " + "SHOUTED WORDS " * 3) == pattern_features("SHOUTED WORDS " * 3) != []
