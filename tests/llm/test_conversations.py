"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from gridlake.llm.conversations import cheapest_edits, conversation_repairs

GRAMMAR = re.compile(r"(s?(ua)+)?")


def cheapest_by_search(signature: str) -> tuple[int, str, str]:
    """Try edits in order of cost, then of letters, until the roles fit."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(signature) and GRAMMAR.fullmatch(roles):
            return cost, edits, roles
        if len(roles) < 2 * len(signature) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(signature):
            symbol = signature[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if symbol != "d":
                extra = 5 * symbol.isupper()
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, roles + role))


def test_edits_match_search():
    rng = random.Random(3)
    found = {"".join(rng.choices("suaxSUAXd", k=rng.randrange(6))) for _ in range(150)} | {"", "uaua", "suau", "s"}
    in_order = sorted(found, key=lambda s: s[::-1])
    for signature, edits in zip(in_order, cheapest_edits(iter(in_order)), strict=True):
        assert edits == cheapest_by_search(signature)[:2], signature


def brute_force(rows: list[tuple]) -> tuple:
    """The report of one conversation, whose rows are in order."""
    seen, faults, signature = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, ""
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        symbol = role[:1] if role[:1] in list("sua") else "x"
        signature += "d" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
    cost, edits, roles = cheapest_by_search(signature)
    lines, left = [], iter(rows)
    roles = iter({"s": "system", "u": "user", "a": "assistant"}[r] for r in roles)
    for edit in edits:
        _, role, text = (0, "", "") if edit == "I" else next(left)
        if edit != "D":
            named = next(roles)
            lines.append(f"{role if edit == 'K' else named}:{text}")
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!\n", "And then", "", " \t", "Why?", None, "ends with space. ", "é", "One.\nTwo"]
    conversations = {}
    for conv_id in range(120):
        numbers = sorted(rng.sample(range(9), rng.randrange(5)))
        rows = [(n, rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for n in numbers]
        if rng.random() < 0.3:
            rows.insert(0, (None, "user", "First."))
        if rows and rng.random() < 0.3:
            rows.append(rows[-1])
        conversations[conv_id] = rows
    turns = [(c, *row, 7) for c, rows in conversations.items() for row in rows]
    rng.shuffle(turns)
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, audit int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3]], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in conversation_repairs(turns, ids).collect()}
    assert found == {c: brute_force([(n, r if r is not None else " ", t if t is not None else " ") for n, r, t in rows]) for c, rows in conversations.items()}
    assert found.keys() == conversations.keys()


def test_long_conversation_and_missing_ids(spark):
    turns = [(1, n, "user" if n % 2 else "assistant", f"{n}.") for n in range(3000)] + [(None, 0, "user", "Hello.")]
    rows = {r.conv_id: r for r in conversation_repairs(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert rows[1].audit == "D" + "K" * 2998 + "D" and rows[1].cost == 4
    assert rows[None].audit == "D" and rows[None].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_table_without_rows(spark):
    assert conversation_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
