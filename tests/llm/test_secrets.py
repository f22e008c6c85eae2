"""Secret rules and the tagger. All secrets here are made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from gridlake.llm import secrets

HEX = "0123456789abcdef"


def test_known_forms():
    text = f'é PassWord: "abcdefgh" token=short api_key=\'{"Z9" * 5}\' AKIA{"A1" * 6} AKIASHORT {HEX * 2} {HEX} {HEX * 3}K token=ſecret=abcdefghi'
    kinds = [(s.kind, text[s.start : s.end]) for s, _ in secrets.known_secrets(text)]
    assert kinds == [
        ("assign", 'PassWord: "abcdefgh'), ("assign", "api_key='" + "Z9" * 5), ("access", "AKIA" + "A1" * 6), ("hex", HEX * 2), ("hex", HEX * 3),
    ]


def test_best_tags_match_all_sequences():
    rng = np.random.default_rng(4)
    for _ in range(150):
        scores, moves = rng.normal(size=(6, 3)) * 3 + [0, 0, 2], rng.normal(size=(3, 3))
        value = lambda tags: sum(scores[k, t] for k, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:]))
        assert tuple(secrets.best_tags(scores, moves)) == max(itertools.product(range(3), repeat=6), key=value)


def test_training_windows_come_from_the_whole_text():
    windows = list(range(101))
    drawn = [secrets._chosen(windows, str(seed), 20) for seed in range(300)]
    assert all(len(d) == 20 and d[-1] == 100 and d == sorted(set(d)) for d in drawn)
    assert set().union(*drawn) == set(windows)
    assert secrets._chosen(windows[:20], "1", 20) == windows[:20] and secrets._chosen([], "1", 20) == []


def test_tagger_finds_secrets_that_no_rule_describes(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice(["the", "house", "stands", "by", "Rivers", "and", "1999", "hills."]) for _ in range(n))
    code = lambda n: "".join(rng.choices(HEX, k=n))
    texts = [f"{words(20)} {rng.choice(['token = ', 'secret: ', ''])}{code(40)} {words(30)}" for _ in range(60)] + [words(60) for _ in range(60)]
    texts += [None, "", " ", f"{words(3)} key {code(31)} {words(30)}", words(9), words(9), words(40_000)]
    docs = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    rows = {r.doc_id: r for r in secrets.secrets(docs).collect()}
    assert len(rows) == len(texts)
    assert all(rows[k].n_hex == 1 for k in range(60))
    assert "tagged" in rows[123].spans and rows[123].n_hex == 0
    assert all(rows[k].spans == "" for k in (*range(60, 123), 124, 125, 126))
    assert secrets.secrets(docs.where("false")).count() == 0
