"""Gradient-boosted regression trees for a yes-or-no target, in numpy."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, PENALTY = 4, 60, 0.3, 1.0
BINS = 32


def cut_points(features: np.ndarray) -> np.ndarray:
    """Up to 31 limits for each feature, at its quantiles; unused ones are infinite."""
    cuts = np.full((features.shape[1], BINS - 1), np.inf)
    for j, column in enumerate(features.T):
        found = np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
        found = found[found < column.max()]
        cuts[j, :len(found)] = found
    return cuts


def fit_trees(features: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees as arrays: the feature and limit of each inner node, and the log-odds of each leaf.

    A row goes left where its feature is at most the limit.  Inner node k
    of a tree has the children 2k+1 and 2k+2.
    """
    rows, width = features.shape
    cuts = cut_points(features)
    binned = np.stack([np.searchsorted(cuts[j], features[:, j]) for j in range(width)], 1)
    inner, score = 2 ** DEPTH - 1, np.zeros(rows)
    split, limit, leaf = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, 2 ** DEPTH))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = target - chance, chance * (1 - chance)
        node = np.zeros(rows, int)
        for level in range(DEPTH):
            count, first = 2 ** level, 2 ** level - 1
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(w, width), count * width * BINS).reshape(count, width, BINS).cumsum(2)
                    for w in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g ** 2 / (all_h + PENALTY)
            best = gain[:, :, :-1].reshape(count, -1).argmax(1)
            feature, at = best // (BINS - 1), best % (BINS - 1)
            split[tree, first:first + count], limit[tree, first:first + count] = feature, cuts[feature, at]
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(rows), feature[mine]] > at[mine])
        node -= inner
        g, h = (np.bincount(node, w, 2 ** DEPTH) for w in (slope, curve))
        leaf[tree] = RATE * g / (h + PENALTY)
        score += leaf[tree][node]
    return split, limit, leaf


def log_odds(trees: tuple[np.ndarray, np.ndarray, np.ndarray], features: np.ndarray) -> np.ndarray:
    """Sum of the trees' leaves for each row."""
    split, limit, leaf = trees
    rows, score = np.arange(len(features)), np.zeros(len(features))
    for tree in range(len(split)):
        node = np.zeros(len(features), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (features[rows, split[tree][node]] > limit[tree][node])
        score += leaf[tree][node - split.shape[1]]
    return score
