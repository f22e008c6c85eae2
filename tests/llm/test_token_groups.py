"""The similarity join against comparing all pairs of texts."""

from __future__ import annotations

import random

from gridlake.llm.token_groups import linked_texts
from tests.llm.test_near_copies import brute_force, invented_texts


def found(spark, texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, tokens string")
    rows = linked_texts(docs.repartition(4), width=width, percent=percent).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_links_match_brute_force(spark):
    texts = invented_texts()
    for width, percent in ((3, 90), (5, 80)):
        assert found(spark, texts, width, percent) == brute_force(texts, width, percent)


def test_crowds_near_the_threshold(spark):
    """Texts that are all about as far from each other as the threshold."""
    rng = random.Random(21)
    word = lambda: f"w{rng.randrange(5000)}"
    texts, frame = {}, [word() for _ in range(60)]
    for crowd in range(3):
        base = [word() for _ in range(100)]
        variants = [[word() if rng.random() < 0.01 else w for w in base] for _ in range(5)]
        for _ in range(60):
            edited = [word() if rng.random() < 0.012 else w for w in rng.choice([base, *variants])]
            texts[len(texts)] = " ".join(edited[: rng.choice([100, 100, 97])])
        texts[len(texts)] = " ".join(base)
    for _ in range(40):  # a common frame around a few words of their own
        texts[len(texts)] = " ".join(frame + [word() for _ in range(rng.randrange(1, 8))])
    expected = brute_force(texts, 3, 90)
    assert 5 < len({component for _, component in expected.values()}) < len(texts)
    assert found(spark, texts, 3, 90) == expected


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "x y z"), (2, "A b c  d"), (3, "x y z"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, linked_texts(docs, width=3, percent=90).collect())) == [(1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 1, 1), (4, 0, 4)]
    assert linked_texts(docs.where("false")).count() == 0
