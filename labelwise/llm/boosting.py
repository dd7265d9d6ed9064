"""Gradient-boosted decision trees over features that are small whole numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees that ask one question a level: whether a feature is above a limit.

    ``features`` and ``limits`` have a row of questions for each tree and
    ``leaves`` a value for every combination of answers.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, least: float = 5.0
    ) -> BoostedTrees:
        """Fit the log-odds of ``labels`` (0 or 1); ``least`` damps leaves with little evidence."""
        bins = int(rows.max(initial=0)) + 1
        mean = np.clip(labels.mean(), 0.01, 0.99)
        start = float(np.log(mean / (1 - mean)))
        scores = np.full(len(rows), start)
        features = np.zeros((trees, depth), np.int64)
        limits = np.zeros((trees, depth), np.int64)
        leaves = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-scores))
            slope, curve = labels - chance, chance * (1 - chance)
            leaf = np.zeros(len(rows), np.int64)
            for level in range(depth):
                best = (-1.0, 0, 0)
                for feature in range(rows.shape[1]):
                    cell = leaf * bins + rows[:, feature]
                    size = bins << level
                    up_to = np.cumsum(np.bincount(cell, slope, size).reshape(-1, bins), axis=1)
                    weight = np.cumsum(np.bincount(cell, curve, size).reshape(-1, bins), axis=1)
                    above, above_weight = up_to[:, -1:] - up_to, weight[:, -1:] - weight
                    gain = (up_to**2 / (weight + least) + above**2 / (above_weight + least)).sum(axis=0)
                    limit = int(gain.argmax())
                    best = max(best, (float(gain[limit]), feature, limit))
                _, features[tree, level], limits[tree, level] = best
                leaf = 2 * leaf + (rows[:, best[1]] > best[2])
            size = 1 << depth
            leaves[tree] = rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + least)
            scores += leaves[tree][leaf]
        return cls(features, limits, leaves, start)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for every row."""
        total = np.full(len(rows), self.start)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            leaf = np.zeros(len(rows), np.int64)
            for feature, limit in zip(features, limits, strict=True):
                leaf = 2 * leaf + (rows[:, feature] > limit)
            total += leaves[leaf]
        return total
