"""Repair of conversations with missing, repeated, empty or cut-off turns.

A repaired conversation is empty, or starts with at most one system turn and
then alternates between user and assistant, ending with the assistant. The
cheapest edits that get there are found once for all conversations together:

* each turn becomes one symbol for its role and fault, and a conversation its
  signature, the string of its symbols;
* the distinct signatures, sorted from their ends, share suffixes. Each
  suffix is a node of an automaton, and a node holds, per state of the role
  grammar, the least cost of repairing that suffix and the edit to begin with;
* a signature's edits are read off its nodes, and the signature carries them
  to every conversation that has it.

Edits, by letter: keep a turn (K, free), delete it (D, 2), rename its role to
user or assistant (R, 1), insert an empty turn (I, 5). Blank and duplicate
turns must be deleted; a cut-off turn that stays costs 5 more. Among equally
cheap repairs, the one whose letters come first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages
from .skew import look_up

DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5
MUST_GO = "d"
_NEVER = float("inf")

# States of the role grammar: what the repaired turns so far end with.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
# The state after a turn whose role may be chosen.
_CHOSEN = (_USER, _USER, _ASSISTANT, _USER)

Node = tuple[tuple[float, str], ...]


def _with_insertions(best: list[tuple[float, str]]) -> Node:
    """Let each state begin with an inserted turn where that is cheaper."""
    user = min(best[_USER], (INSERT + best[_ASSISTANT][0], "I"))
    assistant = min(best[_ASSISTANT], (INSERT + best[_USER][0], "I"))
    first = (INSERT + user[0], "I")
    return min(best[_START], first), min(best[_SYSTEM], first), user, assistant


_END = _with_insertions([(0, ""), (_NEVER, ""), (_NEVER, ""), (0, "")])


def _node(symbol: str, rest: Node) -> Node:
    """Per state, the least cost of ``symbol`` and all after it, and the first edit."""
    best = []
    for state in range(4):
        options = [(DELETE + rest[state][0], "D")]
        if symbol != MUST_GO:
            stays = CUT_OFF if symbol.isupper() else 0
            options.append((stays + RENAME + rest[_CHOSEN[state]][0], "R"))
            kept = _KEPT.get((state, symbol.lower()))
            if kept is not None:
                options.append((stays + rest[kept][0], "K"))
        best.append(min(options))
    return _with_insertions(best)


def _edits(signature: str, nodes: list[Node]) -> str:
    """Follow the cheapest edits; ``nodes[k]`` is the suffix of k symbols."""
    state, left, edits = _START, len(signature), []
    while letter := nodes[left][state][1]:
        edits.append(letter)
        if letter in "IR":
            state = _CHOSEN[state]
        elif letter == "K":
            state = _KEPT[state, signature[-left].lower()]
        left -= letter != "I"
    return "".join(edits)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature. In order of their reversed strings,
    signatures that share a suffix follow each other, so each node is computed
    once and only those of the present signature are held."""
    nodes, before = [_END], ""
    for signature in signatures:
        backwards = signature[::-1]
        del nodes[len(os.path.commonprefix([before, backwards])) + 1 :]
        for symbol in backwards[len(nodes) - 1 :]:
            nodes.append(_node(symbol, nodes[-1]))
        before = backwards
        yield int(nodes[-1][_START][0]), _edits(signature, nodes)


def repairs(signatures: DataFrame) -> DataFrame:
    """Per distinct ``signature``: signature, cost and audit (its edits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[list[str]] = []

        def in_order() -> Iterator[str]:
            for batch in batches:
                pending.append(batch["signature"].to_pylist())
                yield from pending[-1]

        found: list[tuple[int, str]] = []
        for edits in cheapest_edits(in_order()):
            found.append(edits)
            if len(found) == len(pending[0]):
                costs, audits = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(pending.pop(0)), pa.array(costs, pa.int64()), pa.array(audits)], ["signature", "cost", "audit"])
                found = []

    backwards = F.reverse("signature")
    by_suffix = signatures.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    return by_suffix.mapInArrow(run, "signature string, cost long, audit string")


def _turn_key() -> Column:
    """Equal for turns of equal role and text; also orders turns of one number."""
    return F.md5(F.concat_ws("\0", F.length("role"), "role", "text"))


def _with_text(turns: DataFrame) -> DataFrame:
    """The columns used, with null roles and texts as one space."""
    return turns.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def signatures(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: conv_id, gaps in its turn numbers, how many turns are
    blank, duplicate or truncated, illegal role pairs and its signature.

    ``conversations`` (conv_id) names conversations to return even if no turn
    of theirs is left. Texts aren't moved, only what is known of each.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = _with_text(turns).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), _turn_key().alias("key"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"), F.lit(True).alias("exists"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, turn, initial, key, fault, exists in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conversation.conv_id != conv_id:
                    if conversation is not None:
                        done.append(conversation.report())
                    conversation = _Conversation(conv_id)
                if exists:
                    conversation.add(turn, initial, key, fault)
            yield pa.RecordBatch.from_pylist(done, _REPORT)
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([conversation.report()], _REPORT)

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "exists", "turn", "initial", "key")
    return in_order.mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string")


_REPORT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")], ("signature", pa.string())])


class _Conversation:
    """Counts faults and builds the signature, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self._numbers: list[int] = []  # first, last
        self._distinct = 0
        self._faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self._illegal = 0
        self._seen: set[str] = set()
        self._initial: str | None = None
        self._symbols: list[str] = []

    def add(self, turn: int | None, initial: str, key: str, fault: str | None) -> None:
        if turn is not None and turn != (self._numbers or [None])[-1]:
            self._numbers = [self._numbers[0] if self._numbers else turn, turn]
            self._distinct += 1
        if fault != "blank" and key in self._seen:
            fault = "duplicate"
        self._seen.add(key)
        if fault:
            self._faults[fault] += 1
        if self._initial is not None:
            self._illegal += self._initial + initial not in ("su", "ua", "au")
        self._initial = initial
        symbol = initial if initial in ("s", "u", "a") else "x"
        self._symbols.append({None: symbol, "truncated": symbol.upper()}.get(fault, MUST_GO))

    def report(self) -> dict:
        gaps = self._numbers[-1] - self._numbers[0] + 1 - self._distinct if self._numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self._faults, "illegal": self._illegal, "signature": "".join(self._symbols)}


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns that remain, after the edits in ``reports`` (conv_id, audit):
    conv_id, position from 0, edit, role and text.

    A conversation's rows stand together and in order. They are streamed
    behind its edits, so no conversation's texts are held in memory.
    """
    audits = reports.select("conv_id", "audit")
    rows = _with_text(turns).withColumn("initial", F.substring("role", 1, 1)).withColumn("key", _turn_key())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = _Editor(None, "")
        for batch in batches:
            out = []
            for conv_id, audit, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "audit", "role", "text"))):
                if audit is None:
                    out += editor.turn(role, text)
                else:
                    out += editor.inserted()
                    editor = _Editor(conv_id, audit)
            yield pa.RecordBatch.from_pylist(out, _TURN)
        yield pa.RecordBatch.from_pylist(editor.inserted(), _TURN)

    both = audits.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    in_order = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "initial", "key")
    return in_order.mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


_TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


class _Editor:
    """Applies one conversation's edits to its turns as they pass."""

    def __init__(self, conv_id: int | None, audit: str):
        self._conv_id, self._audit, self._at, self._position, self._role = conv_id, audit, 0, 0, ""

    def _row(self, edit: str, role: str | None, text: str) -> dict:
        self._role = role or ("assistant" if self._role.startswith("u") else "user")
        self._position += 1
        return {"conv_id": self._conv_id, "position": self._position - 1, "edit": edit, "role": self._role, "text": text}

    def inserted(self) -> list[dict]:
        """The turns to insert before the next one."""
        rows = []
        while self._audit[self._at : self._at + 1] == "I":
            self._at += 1
            rows.append(self._row("I", None, ""))
        return rows

    def turn(self, role: str, text: str) -> list[dict]:
        rows = self.inserted()
        edit = self._audit[self._at]
        self._at += 1
        return rows if edit == "D" else [*rows, self._row(edit, role if edit == "K" else None, text)]


def _digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, for rows that stand
    together and in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
        for batch in batches:
            for conv_id, position, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        yield row()
                    digest, current = hashlib.sha256(), conv_id
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield row()

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults and the cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text; more columns are ignored. A
    null role or text counts as one space; rows with a null turn come first,
    and rows of one turn number are ordered by role initial and a digest.
    Rows with a null conv_id form one conversation. A turn's first fault
    counts: blank, duplicate (role and text occurred earlier) or truncated
    (the last character that isn't white space is none of ``.!?``).

    Returns per conversation, also for those that only ``conversations``
    names: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    and repaired_sha256, of the repaired ``role:text`` lines.
    """
    with Stages(turns.sparkSession, "conversations") as stages:
        found = stages.store(signatures(turns, conversations))
        edits = stages.store(repairs(found))
        reports = stages.keep(look_up(found, edits, "signature", spread_by="conv_id").drop("signature"))
        digests = stages.keep(_digests(repaired_turns(turns, reports)))
    digests = digests.withColumnRenamed("conv_id", "digest_of")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left").drop("digest_of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )
