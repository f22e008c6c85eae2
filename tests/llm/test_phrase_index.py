"""Phrase search against a plain scan of the words."""

from __future__ import annotations

import hashlib
import random
import re

from gridlake.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple[int | None, str | None]], length: int) -> tuple:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        phrase = words(item)
        for k in range(max(1, len(phrase) - length + 1) if phrase else 0):
            part = phrase[k : k + length]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item_id)
    names = sorted(str(i) for i in found if i is not None)
    return len(own), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)


def test_leaks_match_a_plain_scan(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "Ça", "d-e", "x9"]) for _ in range(n))
    items = [(10, text(9)), (9, text(6)), (9, text(7)), (None, text(5)), (3, "b"), (4, "Rare-word"), (5, None), (6, " . "), (7, text(9))]
    items.append(items[0])
    docs = [None, "", "--", "rare", "WORD rare word."] + [text(rng.randrange(1, 60)) for _ in range(60)] + [text(400)] * 2
    docs += [f"{text(5)} {items[0][1].upper()}, {items[1][1]}"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, n_words int").repartition(3)
    found = phrase_index.leaked_passages(table, spark.createDataFrame(items, "item_id long, text string"), length=5).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: expected(t, items, 5) for i, t in enumerate(docs)}
    assert len(found) == len(docs)


def test_words_within_reach(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one x two x x three"), (2, "three two one"), (3, "one two"), (4, "x x x three")], "doc_id long, text string").coalesce(1)
    phrases = phrase_index.phrases_of(spark.createDataFrame([(7, "one two three")], "item_id long, text string"), 3)
    index = phrase_index.build_index(docs)
    found = lambda reach: {r.doc_id for r in phrase_index.search(index, phrases, reach=reach).collect()}
    assert [found(reach) for reach in (None, 1, 2, 4, 5)] == [set(), set(), {2}, {2}, {1, 2}]


def test_tables_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in phrase_index.leaked_passages(docs, items).collect()] == [0]
    assert phrase_index.leaked_passages(docs.where("false"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
