"""Cut texts into the pieces that byte-level BPE merges one by one.

The cuts are those of the usual pattern: contractions such as 's and 'll;
runs of letters, of digits or of other signs, each with one space before it;
and white space, whose last character is left to what follows. No regular
expression runs. Every character becomes one of nine symbols, each symbol is
a transition of a small automaton, and transitions compose associatively. So
numpy composes them along short rows all at once, then carries one state from
row to row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken

LETTER, DIGIT, SIGN, SPACE, LAST_SPACE, LEAD, SHORT, LONG, END = range(9)
# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

# States: what the current piece is made of.
_FRESH, _LETTERS, _DIGITS, _SIGNS, _SPACES, _LEAD, _ONE_LEFT, _TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this symbol."""
    if symbol == LETTER:
        if state in (_ONE_LEFT, _TWO_LEFT):  # the letters of a contraction
            return state - 1 if state == _TWO_LEFT else _FRESH, False
        return _LETTERS, state not in (_LETTERS, _LEAD)
    if symbol == DIGIT:
        return _DIGITS, state not in (_DIGITS, _LEAD)
    if symbol == SIGN or symbol in (SHORT, LONG) and state in (_SIGNS, _LEAD):
        return _SIGNS, state not in (_SIGNS, _LEAD)
    if symbol == SPACE:
        return _SPACES, state != _SPACES
    return {LAST_SPACE: _FRESH, LEAD: _LEAD, SHORT: _ONE_LEFT, LONG: _TWO_LEFT, END: _FRESH}[symbol], True


def _byte_table(rows: list[list[int]]) -> bytes:
    """A table for ``_look_up_pairs``: entry (a, b) stands at byte 16 a + b."""
    return b"".join(bytes(row).ljust(16, b"\0") for row in rows).ljust(256, b"\0")


def _look_up_pairs(table: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.frombuffer(((a << 4) | b).tobytes().translate(table), np.uint8)


def _compositions() -> tuple[bytes, list[list[int]], bytes, bytes]:
    """All functions on states that sequences of symbols make.

    Returns their composition table, their values as lists and as a table,
    and a table of where pieces start by state and symbol. The first nine
    functions are those of the symbols; there are no more than 16.
    """
    known = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    order = list(range(9))
    index = {f: k for k, f in reversed(list(enumerate(known)))}
    at = 0
    while at < len(known):
        for symbol in order:
            f = tuple(known[symbol][state] for state in known[at])
            if f not in index:
                index[f] = len(known)
                known.append(f)
        at += 1
    values = [list(f) for f in known]
    composed = [[index[tuple(g[s] for s in f)] for g in known] for f in known]
    starts = [[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)]
    return _byte_table(composed), values, _byte_table(values), _byte_table(starts)


_COMPOSED, _VALUES, _VALUE_TABLE, _STARTS = _compositions()
_ROW = 64


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, digit, sign or space for every code point.

    Python's own tables follow another version of Unicode than the tokenizer
    libraries, so one of these is asked once for the members of each class.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    table = np.full(0x110000, SIGN, np.uint8)
    for kind, members in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")):
        matches = tiktoken.Encoding("members", pat_str=members, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matches.encode_ordinary(every)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def _symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    kinds = _classes()[codes]
    kinds[ends] = END
    after = np.append(kinds[1:], END)
    last = (kinds == SPACE) & (after != SPACE) & (after != END)
    symbols = kinds.copy()
    symbols[last] = LAST_SPACE
    symbols[last & (codes == ord(" "))] = LEAD
    for at in np.flatnonzero((codes == ord("'")) & (after == LETTER)):
        tail = "".join(map(chr, codes[at + 1 : at + 3]))
        if tail[0] in "stmd":
            symbols[at] = SHORT
        elif tail in ("re", "ve", "ll"):
            symbols[at] = LONG
    return symbols


def _piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Positions at which a piece starts."""
    rows = -(-len(symbols) // _ROW)
    grid = np.full(rows * _ROW, END, np.uint8)
    grid[: len(symbols)] = symbols
    reached = np.ascontiguousarray(grid.reshape(rows, _ROW).T)
    for k in range(1, _ROW):
        reached[k] = _look_up_pairs(_COMPOSED, reached[k - 1], reached[k])
    carried, state = np.empty(rows, np.uint8), _FRESH
    for row, whole in enumerate(reached[-1].tolist()):
        carried[row] = state
        state = _VALUES[whole][state]
    before = np.empty((rows, _ROW), np.uint8)
    before[:, 0] = carried
    before[:, 1:] = _look_up_pairs(_VALUE_TABLE, reached[:-1], carried).reshape(_ROW - 1, rows).T
    return np.flatnonzero(_look_up_pairs(_STARTS, before.ravel()[: len(symbols)], symbols))


def split_texts(texts: list[str]) -> list[list[str]]:
    """The pieces of each text; joined, they give the text back."""
    joined = "\0".join(texts) + "\0"
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = _piece_starts(_symbols(codes, ends))
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), starts[1:].tolist())]
    pieces.append("\0")
    stops = np.searchsorted(starts, ends).tolist()
    return [pieces[a:b] for a, b in zip([0, *(s + 1 for s in stops)], stops)]


def _parts(text: str, size: int) -> Iterator[str]:
    """Cut a long text before white space that follows other characters,
    where a piece always starts."""
    at = 0
    while len(text) - at > size:
        cut = at + size
        while cut < len(text) and not (text[cut] in WHITE_SPACE and text[cut - 1] not in WHITE_SPACE):
            cut += 1
        yield text[at:cut]
        at = cut
    yield text[at:]


class PieceEncoder:
    """Encode texts piece by piece, remembering the ids of pieces seen.

    ``encode_pieces`` gives the ids of new pieces as little-endian unsigned
    32-bit integers. At most ``remembered`` pieces are kept.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], remembered: int = 250_000, at_once: int = 1 << 19):
        self._encode_pieces = encode_pieces
        self._remembered = remembered
        self._at_once = at_once
        self._known: dict[str, bytes] = {}

    def _look_up(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        split = split_texts(texts)
        used = set().union(*split)
        new = list(used - self._known.keys())
        if len(self._known) + len(new) > self._remembered:
            self._known = {p: self._known[p] for p in used if p in self._known}
        self._known.update(zip(new, self._encode_pieces(new)))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        waiting, size = [], 0
        for text in texts:
            if len(text) > self._at_once:
                yield from self._look_up(waiting)
                waiting, size = [], 0
                yield b"".join(self._look_up([part])[0] for part in _parts(text, self._at_once))
                continue
            waiting.append(text)
            size += len(text)
            if size >= self._at_once:
                yield from self._look_up(waiting)
                waiting, size = [], 0
        yield from self._look_up(waiting)
