"""Labels from many weak voters, and a linear scorer trained on them.

Both are fitted on a bounded sample of rows, on the driver, with numpy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The chance of label 1 for every row, by expectation-maximisation.

    ``votes`` has a row per item and a column per voter: 1, -1 or 0 (no
    vote); ``start`` is a first guess. The model has a rate of each vote of
    each voter under either label. Voters that agree more than the label
    explains are not independent evidence: each is weighted down by its
    correlations with the others, estimated anew in every round.
    """
    if not len(votes):
        return np.empty(0)
    cast = np.stack([votes == value for value in (-1, 0, 1)]).astype(float)
    chance = np.clip(start, 0.05, 0.95)
    for _ in range(rounds):
        evidence, agreement = np.zeros(votes.shape), np.zeros((votes.shape[1],) * 2)
        for sign, weight in ((1, chance), (-1, 1 - chance)):
            rates = (np.einsum("n,vnm->vm", weight, cast) + 0.5) / (weight.sum() + 1.5)
            evidence += sign * np.einsum("vnm,vm->nm", cast, np.log(rates))
            centred = (votes - weight @ votes / weight.sum()) * np.sqrt(weight / len(votes))[:, None]
            agreement += centred.T @ centred
        spread = np.sqrt(np.diag(agreement)) + 1e-9
        alike = np.clip(agreement / spread / spread[:, None], 0, 1) ** 2
        np.fill_diagonal(alike, 1)
        prior = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        chance = sigmoid(np.log(prior / (1 - prior)) + evidence @ (1 / alike.sum(axis=1)))
        chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return chance


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(rows: Sequence[np.ndarray], chances: np.ndarray, *, penalty: float = 1e-4, least_rows: int = 3, most_features: int = 4_096, rounds: int = 300) -> tuple[float, dict[int, float]]:
    """Logistic regression on sets of hashed features with soft labels.

    ``rows`` holds the distinct feature numbers of each item. Returns the
    constant and the weights of the features kept; an absolute-value penalty sets
    most to zero. Features of fewer than ``least_rows`` rows are left out, and of the
    others all but the ``most_features`` that tell most about the labels.
    Without rows the constant alone says 0.
    """
    if not len(chances):
        return -30.0, {}
    features, where, counts = np.unique(np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    expected = counts * chances.mean()
    telling = np.abs(np.bincount(where, weights=chances[row], minlength=len(features)) - expected) / np.sqrt(expected + 1)
    telling[counts < least_rows] = 0
    common = np.zeros(len(features), bool)
    common[np.argsort(-telling, kind="stable")[:most_features]] = True
    common &= telling > 0
    number = np.cumsum(common) - 1
    used = common[where]
    column, row = number[where[used]], row[used]
    size = int(common.sum())
    step = 4 / (1 + np.bincount(row, minlength=len(rows)).max(initial=0) ** 0.5)
    mean = np.clip(chances.mean(), 1e-3, 1 - 1e-3)
    constant, weights = np.log(mean / (1 - mean)), np.zeros(size)
    ahead, momentum, ahead_constant = weights, 1.0, constant
    for _ in range(rounds):
        scores = sigmoid(ahead_constant + np.bincount(row, weights=ahead[column], minlength=len(rows)))
        error = (scores - chances) / len(rows)
        moved = ahead - step * np.bincount(column, weights=error[row], minlength=size)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_constant = ahead_constant - step * error.sum()
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / faster * (moved - weights)
        ahead_constant = new_constant + (momentum - 1) / faster * (new_constant - constant)
        weights, constant, momentum = moved, new_constant, faster
    kept = np.flatnonzero(weights)
    return float(constant), dict(zip(features[common][kept].tolist(), weights[kept].tolist()))
