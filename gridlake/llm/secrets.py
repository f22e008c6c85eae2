"""Secrets in texts: known forms, and others that a tagger finds.

Known forms are found by rules. A linear-chain conditional random field
learns from them what secrets and their surroundings look like and tags each
token as the begin of a secret, inside one or outside, by its shape, the
tokens around it and the kind of text. So it also finds secrets that no rule
describes.
"""

from __future__ import annotations

import functools
import hashlib
import math
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Rules by kind: pattern, the group that holds the secret, and its least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
TAGGED = "tagged"
_NAMES = ("password", "passwd", "secret", "token", "api")  # every assignment has one of them

SAMPLED_ROWS = 8_000
WINDOWS_PER_TEXT = 20
WINDOW = 6
FEATURES = 1 << 16
REMEMBERED_TOKENS = 200_000
BEGIN, INSIDE, OUTSIDE = range(3)
_STRETCH = re.compile(r"\d+|\D+")
_TOKEN = re.compile(r"[\w+/-]+|[^\w\s]")
# Places relative to a token from which neighbours speak for its tag.
_PLACES = (-3, -2, -1, 1)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Tagger(NamedTuple):
    weights: np.ndarray  # by feature and tag
    moves: np.ndarray  # from tag to tag


def known_secrets(text: str) -> list[tuple[Span, int]]:
    """Spans of the known forms, by start, and where the secret itself starts."""
    lowered = text.lower()
    found = []
    for kind, (pattern, group, least) in RULES.items():
        if kind != "assign" or any(name in lowered for name in _NAMES):
            found += [(Span(kind, m.start(), m.end()), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    order = list(RULES)
    return sorted(found, key=lambda f: (f[0].start, order.index(f[0].kind)))


def _feature(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts))) % FEATURES


# Shapes are few, tokens are many: only the former are worth remembering.
_shape = functools.lru_cache(1 << 16)(_feature)


def token_features(token: str) -> list[int]:
    """Features of a token for its own tag: shape, length and variety."""
    changes = len(_STRETCH.findall(token)) - 1
    kinds = (changes > 0 or token[0].isdigit(), token != token.upper(), token != token.lower())
    size = round(math.log2(len(token)))
    return [_shape("size", size), _shape("kinds", *kinds), _shape("kinds and size", *kinds, size), _shape("changes", min(changes, 6), size),
            _shape("variety", int(8 * len(set(token)) / len(token)), size), _shape("sign", token if len(token) == 1 else "")]


def neighbour_feature(place: int, token: str) -> int:
    return (_feature("near", token.lower() if len(token) < 12 else "long") + place) % FEATURES


def text_feature(text: str) -> int:
    """The kind of text: how much of it are signs of code and settings."""
    signs = sum(map(text.count, "={}[]();:\"'"))
    return _feature("text", int(math.log2(1 + 1000 * signs / (1 + len(text)))))


def _windows(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """Training windows of a text: around each known secret, and in its
    middle. Each has the features and tags of its tokens."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    if not tokens:
        return []
    tags, centres = [OUTSIDE] * len(tokens), []
    starts = np.array([start for start, _ in tokens])
    for span, secret in known_secrets(text):
        first, last = np.searchsorted(starts, [secret, span.end])
        centres.append(first)
        for k in range(first, last):
            tags[k] = BEGIN if k == first else INSIDE
    centres.append(len(tokens) // 2)
    words, kind = [text[a:b] for a, b in tokens], text_feature(text)
    around = lambda k: [neighbour_feature(p, words[k + p]) for p in _PLACES if 0 <= k + p < len(words)]
    out = []
    for centre in centres:
        low, high = max(0, centre - WINDOW), min(len(words), centre + WINDOW + 1)
        out.append(([[kind, *token_features(words[k]), *around(k)] for k in range(low, high)], tags[low:high]))
    return out


def fit_tagger(windows: list[tuple[list[list[int]], list[int]]], rounds: int = 60) -> Tagger:
    """Fit the field to tagged windows by gradient ascent on their likelihood."""
    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    if not windows:
        weights[:, OUTSIDE] = 1
        return Tagger(weights, moves)
    length = max(len(tags) for _, tags in windows)
    features = [f for rows, _ in windows for f in rows]
    column = np.array([f for row in features for f in row])
    token = np.repeat(np.arange(len(features)), [len(row) for row in features])
    used = np.array([[k < len(tags) for k in range(length)] for _, tags in windows])
    given = np.zeros((*used.shape, 3))
    given[used] = np.eye(3)[[tag for _, tags in windows for tag in tags]]
    given_moves = np.einsum("nta,ntb->ab", given[:, :-1], given[:, 1:])
    squares, squares_moves = np.full((FEATURES, 3), 1e-8), np.full((3, 3), 1e-8)
    for _ in range(rounds):
        scores = np.zeros(given.shape)
        scores[used] = np.stack([np.bincount(token, weights=weights[column, tag], minlength=len(features)) for tag in range(3)], axis=1)
        chance, pairs = _expected(scores, used, moves)
        error = (given - chance)[used]
        step = np.stack([np.bincount(column, weights=error[token, tag], minlength=FEATURES) for tag in range(3)], axis=1) - 0.01 * weights
        squares += step**2
        weights += 0.3 * step / np.sqrt(squares)
        step = given_moves - pairs - 0.01 * moves
        squares_moves += step**2
        moves += 0.3 * step / np.sqrt(squares_moves)
    return Tagger(weights, moves)


def _expected(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each tag, and expected moves, by the forward-backward sums."""
    local, change = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for k in range(1, local.shape[1]):
        ahead[:, k] = (ahead[:, k - 1] @ change) * local[:, k]
        ahead[:, k] /= ahead[:, k].sum(axis=1, keepdims=True)
    pairs = np.zeros((3, 3))
    for k in range(local.shape[1] - 2, -1, -1):
        later = np.where(used[:, k + 1, None], local[:, k + 1] * back[:, k + 1], 0)
        both = ahead[:, k, :, None] * change * later[:, None]
        total = both.sum(axis=(1, 2), keepdims=True)
        pairs += np.divide(both, total, out=np.zeros_like(both), where=total > 0).sum(axis=0)
        back[:, k] = np.where(used[:, k + 1, None], later @ change.T, 1)
        back[:, k] /= back[:, k].sum(axis=1, keepdims=True)
    chance = ahead * back
    return chance / chance.sum(axis=2, keepdims=True), pairs


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best sequence of tags for one text (Viterbi).

    Where OUTSIDE leads by more than any moves can make up for, it is certain.
    Only the stretches between such tokens need the search.
    """
    x, o = moves[:, :2], moves[:, OUTSIDE]
    gain = (x[:, :, None] + moves[None, :2, :] - o[:, None, None] - moves[OUTSIDE][None, None]).max()
    gain = max(gain, (moves[:2] - moves[OUTSIDE]).max(), (x - o[:, None]).max(), 0.0)
    open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :2].max(axis=1) <= gain)
    tags = np.full(len(scores), OUTSIDE)
    for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
        best = scores[run[0]] + (moves[OUTSIDE] if run[0] else 0)
        steps = []
        for k in run[1:]:
            ways = best[:, None] + moves
            steps.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + scores[k]
        tag = int((best + (moves[:, OUTSIDE] if run[-1] + 1 < len(scores) else 0)).argmax())
        tags[run[-1]] = tag
        for k, step in zip(run[-2::-1], reversed(steps)):
            tags[k] = tag = int(step[tag])
    return tags


class Scanner:
    """Finds secrets in texts; remembers the scores of tokens seen."""

    def __init__(self, tagger: Tagger):
        self.tagger = tagger
        self._known: dict[str, int] = {}
        self._scores = np.empty((REMEMBERED_TOKENS, 1 + len(_PLACES), 3))

    def _rows(self, tokens: list[str]) -> np.ndarray:
        new = set(tokens).difference(self._known)  # looks up the text's tokens only
        if len(self._known) + len(new) > len(self._scores):
            self._known, new = {}, set(tokens)
            if len(new) > len(self._scores):
                self._scores = np.empty((2 * len(new), *self._scores.shape[1:]))
        if new:
            weights, first = self.tagger.weights, len(self._known)
            self._known.update(zip(new, range(first, first + len(new))))
            near = np.array([neighbour_feature(0, token) for token in new])
            self._scores[first : len(self._known), 0] = weights[np.array([token_features(token) for token in new])].sum(axis=1)
            self._scores[first : len(self._known), 1:] = weights[(near[:, None] + _PLACES) % FEATURES]
        return np.fromiter(map(self._known.__getitem__, tokens), np.int64, len(tokens))

    def tagged(self, text: str) -> list[Span]:
        """Spans that the tagger marks as secrets."""
        tokens = _TOKEN.findall(text)
        if not tokens:
            return []
        rows = self._rows(tokens)
        scores = self._scores[rows, 0] + self.tagger.weights[text_feature(text)]
        for k, place in enumerate(_PLACES, 1):
            if len(rows) > abs(place):
                if place < 0:
                    scores[-place:] += self._scores[rows[:place], k]
                else:
                    scores[:-place] += self._scores[rows[place:], k]
        tags = best_tags(scores, self.tagger.moves)
        marked = np.flatnonzero(tags != OUTSIDE)
        if not len(marked):
            return []
        places = [m.span() for m in _TOKEN.finditer(text)]
        out: list[Span] = []
        for k in marked.tolist():
            start, end = places[k]
            if tags[k] == INSIDE and out and out[-1].end == places[k - 1][1] and tags[k - 1] != OUTSIDE:
                out[-1] = out[-1]._replace(end=end)
            else:
                out.append(Span(TAGGED, start, end))
        return out

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """The known spans, and all spans: those that the tagger adds don't
        overlap a known one."""
        known = [span for span, _ in known_secrets(text)]
        added = [t for t in self.tagged(text) if not any(t.start < s.end and s.start < t.end for s in known)]
        return known, sorted(known + added, key=lambda s: (s.start, s.kind == TAGGED))


def _chosen(windows: list, seed: str, most: int) -> list:
    """At most ``most`` of a text's windows, drawn from all of them, in text
    order; the last, neutral one always stays."""
    if len(windows) <= most:
        return windows
    drawn = random.Random(seed).sample(range(len(windows) - 1), most - 1)
    return [windows[k] for k in sorted(drawn)] + windows[-1:]


def fit(docs: DataFrame, sampled_rows: int = SAMPLED_ROWS, windows_per_text: int = WINDOWS_PER_TEXT) -> Tagger:
    """Fit the tagger on windows from at most ``sampled_rows`` texts, chosen by
    a hash of their id, and at most ``windows_per_text`` of each, drawn from
    the whole text."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampled_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, features, tags) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for features, tags in _chosen(_windows(text.as_py() or ""), str(doc_id), windows_per_text)]
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "features", "tags"), row)) for row in rows],
                                             pa.schema([("doc_id", pa.int64()), ("features", pa.list_(pa.list_(pa.int32()))), ("tags", pa.list_(pa.int32()))]))

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    windows = sample.mapInArrow(run, "doc_id long, features array<array<int>>, tags array<int>").toArrow().sort_by("doc_id")
    return fit_tagger(list(zip(windows["features"].to_pylist(), windows["tags"].to_pylist())))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def secrets(docs: DataFrame, *, sampled_rows: int = SAMPLED_ROWS) -> DataFrame:
    """Find secrets in every row of ``docs`` (doc_id, text; more columns are ignored).

    Returns doc_id, the number of known secrets by kind (n_assign, n_access,
    n_hex), base_sha256 of the known spans and all spans, as kind:start:end
    joined by commas. Places count characters. A null text has none.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(fit(docs, sampled_rows))  # a table of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(tagger.value)
        for batch in batches:
            found = [scanner.find(text.as_py() or "") for text in batch["text"]]
            counts = [pa.array([sum(s.kind == kind for s in known) for known, _ in found], pa.int64()) for kind in RULES]
            digests = pa.array([hashlib.sha256(_joined(known).encode()).hexdigest() for known, _ in found], pa.string())
            spans = pa.array([_joined(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, digests, spans], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the folder's ``documents``."""
    return secrets(read_table(spark, folder, "documents"))
