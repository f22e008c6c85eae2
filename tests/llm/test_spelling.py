"""Spelling variants against comparing all pairs of words. The misspelt texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridlake.llm.spelling import PARTS, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(texts: list[str | None], times: int) -> dict[str, tuple]:
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    forms = {w: f if f and words[f] >= times * words[w] else None for w, f in forms.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (n, len(near[w]), forms[w], words[forms[w]] if forms[w] else None, root(w)) for w, n in words.items()}


def test_variants_match_brute_force(spark):
    rng = random.Random(5)
    letters = "etaionsé"
    bases = ["".join(rng.choices(letters, k=rng.randrange(7, 11))) for _ in range(40)] + ["Élégance", "ELEGANCE", "aaaaaaa", "aaaaaaaa"]
    words = []
    for base in bases:
        words += [base] * rng.choice([2, 40, 900])
        for _ in range(12):
            at = rng.randrange(len(base))
            words += [base[:at] + rng.choice(["", rng.choice(letters), base[at] + rng.choice(letters)]) + base[at + 1 :]] * rng.choice([1, 2, 4, 60])
    rng.shuffle(words)
    texts: list[str | None] = [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)]
    texts += ["lanterna " * 400, "lanternas " * 30 + "lanternnas " * 3]
    texts += [None, "", "1234 -- 中文", "stopped,stopped", "x" * 70_000, "x" * 70_000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    rows = spelling_variants(docs).collect()
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(found) == len(rows) and found == brute_force(texts, 10)
    assert any(r.form and r.root != r.form for r in rows)


def test_parts_hold_each_letter_once():
    assert sorted("".join(PARTS)) == sorted("abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100))))


def test_odd_arguments(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).count() == 0
    with pytest.raises(ValueError, match="times"):
        spelling_variants(docs, times=1)
