"""Gradient-boosted trees for a few features and a few thousand examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees, one row per tree, children of ``i`` at ``2i+1``
    and ``2i+2``; a larger feature value goes right."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.features))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        inner = self.features.shape[1]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[rows, self.features[trees, node]] > self.thresholds[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[trees, node - inner].sum(axis=1)))


def _best_split(x: np.ndarray, g: np.ndarray, h: np.ndarray, penalty: float) -> tuple[int, float]:
    """Feature and threshold with the largest gain; a threshold of infinity
    keeps all rows together."""
    best = (1e-9, 0, np.inf)
    whole = g.sum() ** 2 / (h.sum() + penalty)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        v, left_g, left_h = x[order, f], np.cumsum(g[order])[:-1], np.cumsum(h[order])[:-1]
        gain = left_g**2 / (left_h + penalty) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + penalty) - whole
        gain[v[1:] == v[:-1]] = -np.inf
        if len(gain) and gain.max() > best[0]:
            k = int(gain.argmax())
            best = (gain[k], f, (v[k] + v[k + 1]) / 2)
    return best[1], best[2]


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0
) -> BoostedTrees:
    """Boost ``rounds`` trees on the logistic loss with Newton steps."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(y), start)
    inner = (1 << depth) - 1
    features = np.zeros((rounds, inner), dtype=np.int64)
    thresholds = np.full((rounds, inner), np.inf)
    leaves = np.zeros((rounds, inner + 1))
    for r in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            if len(rows) > 1:
                features[r, i], thresholds[r, i] = _best_split(x[rows], g[rows], h[rows], penalty)
            node[rows] = 2 * i + 1 + (x[rows, features[r, i]] > thresholds[r, i])
        leaf = node - inner
        sums = np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + penalty)
        leaves[r] = rate * sums
        score += leaves[r][leaf]
    return BoostedTrees(start, features, thresholds, leaves)


def threshold_for(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which at least ``precision`` of the examples are
    positive; infinity if there is none."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last_of_tie = np.append(scores[order][1:] != scores[order][:-1], True)
    good = np.flatnonzero((right >= precision) & last_of_tie)
    return float(scores[order][good[-1]]) if len(good) else float("inf")
