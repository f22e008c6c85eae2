"""Near copies against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from gridlake.llm.components import connected_components
from gridlake.llm.near_copies import least_matches, near_copies
from gridlake.session import Stages


def brute_force(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    found = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return {i: (len(sets[i]), found[i]) for i in texts}


def invented_texts() -> dict[int, str | None]:
    """Random words with copies, chains of edits and a crowd of near copies."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    texts: list[str | None] = [None, "", " \n ", "Two words", "two  WORDS", "one"]
    shared = [word() for _ in range(60)]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([20, 80, 200]))]
        texts.append(" ".join(base))
        texts.append(" ".join(shared + base))
        for _ in range(4):
            base = [word() if rng.random() < 0.012 else w for w in base]
            texts.append(" ".join(base))
    crowd = [word() for _ in range(120)]
    for _ in range(50):
        texts.append(" ".join(word() if rng.random() < 0.02 else w for w in crowd))
    texts += texts[6:12]
    rng.shuffle(texts)
    return dict(enumerate(texts, 100))


def test_groups_match_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, component_id string")
    for width, percent in ((3, 85), (5, 80)):
        rows = near_copies(docs.repartition(4), width=width, percent=percent).collect()
        assert {r.doc_id: (r.n_runs, r.component_id) for r in rows} == brute_force(texts, width, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)


def test_table_without_rows(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(70, 60), (60, 70), (80, 80)]
    with Stages(spark, "test") as stages:
        rows = connected_components(spark.createDataFrame(links, "a long, b long"), stages).collect()
    assert dict(rows) == {i: 0 for i in range(1, 41)} | {70: 60}


def test_similar_texts_collide_often_enough():
    assert least_matches(0.85) == 16
    assert least_matches(0.8) < 16


def test_crowd_just_below_the_threshold(spark):
    """Texts near one typical text, most of them not near enough to each other."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    texts = {}
    for i in range(90):
        words = list(base)
        for at in rng.sample(range(200), 5):
            words[at] = f"x{rng.randrange(6)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_copies(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_runs, r.component_id) for r in rows} == brute_force(texts, 3, 85)


def test_rows_that_repeat_a_doc_id(spark):
    rng = random.Random(7)
    one, two = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(2))
    docs = spark.createDataFrame([(5, one), (5, two), (7, one + " end"), (8, two + " end"), (9, "else")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.component_id) for r in near_copies(docs).collect())
    assert rows == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]
