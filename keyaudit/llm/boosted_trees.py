"""Gradient-boosted decision trees on binned features, scored by array traversal."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """Complete binary trees laid out in arrays: the children of node n are 2n+1 and 2n+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row."""
        total = np.full(len(rows), self.base)
        everyone = np.arange(len(rows))
        levels = int(np.log2(self.value.shape[1] + 1)) - 1 if len(self.value) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                node = 2 * node + 1 + (rows[everyone, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 40, levels: int = 3, rate: float = 0.2, bins: int = 64, leaf_weight: float = 1.0
) -> BoostedTrees:
    """Fit to 0/1 labels by Newton steps on the logistic loss.

    Without rows every probability is 0.5; with one class only it is close to that class.
    """
    nodes = 2 ** (levels + 1) - 1
    positive = float(np.sum(labels)) + 0.5
    base = float(np.log(positive / (len(labels) + 1 - positive)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, np.empty((0, nodes), np.int64), np.empty((0, nodes)), np.empty((0, nodes)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)], 1)
    offsets = np.arange(rows.shape[1]) * bins
    total, kept = np.full(len(rows), base), []
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, bend = labels - guess, guess * (1 - guess)
        feature, threshold, value = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(nodes)
        node = np.zeros(len(rows), np.int64)
        for at in range(nodes):
            mine = np.flatnonzero(node == at)
            first, second = slope[mine].sum(), bend[mine].sum()
            value[at] = rate * first / (second + leaf_weight)
            if at >= nodes // 2 or len(mine) < 2:
                node[mine] = 2 * at + 1 if at < nodes // 2 else at
                if at < nodes // 2:
                    value[2 * at + 1] = value[at]
                continue
            cells = (binned[mine] + offsets).ravel()
            size = bins * rows.shape[1]
            low = np.bincount(cells, np.repeat(slope[mine], rows.shape[1]), size).reshape(-1, bins).cumsum(1)
            weight = np.bincount(cells, np.repeat(bend[mine], rows.shape[1]), size).reshape(-1, bins).cumsum(1)
            gain = low**2 / (weight + leaf_weight) + (first - low) ** 2 / (second - weight + leaf_weight)
            gain[(weight < 1e-6) | (second - weight < 1e-6)] = -np.inf
            for k, cut in enumerate(cuts):
                gain[k, len(cut) :] = -np.inf
            best, place = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[best, place] > first**2 / (second + leaf_weight) + 1e-9:
                feature[at], threshold[at] = best, cuts[best][place]
            node[mine] = 2 * at + 1 + (rows[mine, feature[at]] > threshold[at])
        total += value[node]
        kept.append((feature, threshold, value))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*kept, strict=True)))
