"""Words of a text as hash arrays, and hashes of runs of consecutive words.

Small numpy helpers that run inside Spark tasks. Hashes are 64-bit and the
same in every process, so arrays made by different executors compare.
"""

from __future__ import annotations

import numpy as np
import xxhash

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; none for a null text."""
    return text.encode().translate(ASCII_LOWER).split() if text else []


def hashed(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, in text order.

    A sequence shorter than ``width`` counts as one run; an empty one has none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    runs = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        runs *= _BASE
        runs += words[k : len(words) - width + 1 + k]
    return runs ^ (runs >> np.uint64(31))


def run_set(text: str | None, width: int) -> np.ndarray:
    """The distinct run hashes of a text, in ascending order."""
    return np.unique(run_hashes(hashed(spaced_words(text)), width))


def set_key(runs: np.ndarray) -> bytes | None:
    """A digest that is equal for equal sets; none for an empty one."""
    return xxhash.xxh3_128_digest(runs.tobytes()) if len(runs) else None
