"""Gradient-boosted regression trees for yes-or-no labels, small enough to travel with every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: per tree and inner node a feature and a threshold, per leaf a value."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def boost(x: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit trees to the gradient of the log-loss; split points are quantiles of each feature."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    wide = binned + BINS * np.arange(x.shape[1])
    mean = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    prior = float(np.log(mean / (1 - mean)))
    total, inner, rows = np.full(len(x), prior), 2 ** depth - 1, np.arange(len(x))
    found = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        first, second = label - p, p * (1 - p) + 1e-6
        feature, threshold, node = np.zeros(inner, np.int64), np.zeros(inner), np.zeros(len(x), np.int64)
        for level in range(depth):
            start, count = 2 ** level - 1, 2 ** level
            where = ((node - start)[:, None] * (BINS * x.shape[1]) + wide).ravel()
            g, h = (np.bincount(where, np.repeat(w, x.shape[1]), count * BINS * x.shape[1])
                    .reshape(count, x.shape[1], BINS).cumsum(axis=2) for w in (first, second))
            gain = (g ** 2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1))[..., :-1].reshape(count, -1)
            best = gain.argmax(axis=1)
            chosen, cut = best // (BINS - 1), best % (BINS - 1)
            feature[start:start + count], threshold[start:start + count] = chosen, cuts[chosen, cut]
            node = 2 * node + 1 + (binned[rows, chosen[node - start]] > cut[node - start])
        leaf = node - inner
        value = rate * np.bincount(leaf, first, inner + 1) / (np.bincount(leaf, second, inner + 1) + 1)
        total += value[leaf]
        found.append((feature, threshold, value))
    return BoostedTrees(*map(np.array, zip(*found)), prior)
