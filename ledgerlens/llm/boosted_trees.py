"""Gradient-boosted trees over yes/no features, for models small enough to train in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Full binary trees, a row each: ``feature`` asked at every inner node, and ``value`` of every leaf.

    The children of inner node n are 2n + 1, if the feature is absent, and 2n + 2.
    """

    feature: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of every row of ``x``, an array of zeros and ones."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + x[rows, feature[node]]
            total += value[node - inner]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.3, l2: float = 2.0) -> Trees:
    """Trees that tell rows of ``x`` with label 1 from those with label 0, each fitted to what the ones before left."""
    columns = np.ascontiguousarray(x.T, np.float32)
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score, found = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node, feature = np.zeros(len(y), np.int64), np.zeros((1 << depth) - 1, np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            sums = np.zeros((len(y), 2, width), np.float32)
            sums[np.arange(len(y)), 0, node - first], sums[np.arange(len(y)), 1, node - first] = slope, bend
            have = (columns @ sums.reshape(len(y), -1)).reshape(-1, 2, width)
            lack = sums.sum(axis=0) - have
            gain = have[:, 0] ** 2 / (have[:, 1] + l2) + lack[:, 0] ** 2 / (np.maximum(lack[:, 1], 0) + l2)
            feature[first:first + width] = gain.argmax(axis=0)
            node = 2 * node + 1 + x[np.arange(len(y)), feature[node]]
        leaf = node - len(feature)
        value = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + l2)
        score += value[leaf]
        found.append((feature, value))
    return Trees(np.array([f for f, _ in found]), np.array([v for _, v in found]), start)
