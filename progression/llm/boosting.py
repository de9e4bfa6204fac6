"""Gradient-boosted regression trees for a yes-or-no target, small enough to ship to tasks."""

from __future__ import annotations

import numpy as np


def _tree(x, gradient, curvature, cuts, depth, least, shrink):
    """A full tree of ``depth`` splits: features, thresholds and leaf values."""
    features, limits = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    at = np.zeros(len(x), np.int64)
    for node in range(2**depth - 1):
        rows = np.flatnonzero(at == node)
        best = 1e-9
        if len(rows) >= 2 * least:
            g, h = gradient[rows], curvature[rows]
            whole = g.sum() ** 2 / (h.sum() + 1)
            for f, values in enumerate(cuts):
                if not len(values):
                    continue
                bin_ = np.searchsorted(values, x[rows, f], side="left")  # x <= values[bin]
                gl, hl, nl = (np.bincount(bin_, w, len(values) + 1).cumsum()[:-1] for w in (g, h, None))
                gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - whole
                gain[(nl < least) | (len(rows) - nl < least)] = 0
                if gain.max() > best:
                    best, features[node], limits[node] = gain.max(), f, values[gain.argmax()]
        at[rows] = 2 * node + 1 + (x[rows, features[node]] > limits[node])
    leaf = at - (2**depth - 1)
    g, h = np.bincount(leaf, gradient, 2**depth), np.bincount(leaf, curvature, 2**depth)
    return features, limits, shrink * g / (h + 1), leaf


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, least: int = 20, shrink: float = 0.2):
    """Trees that add up to the log-odds of ``y``."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
    score, out = np.zeros(len(y)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        features, limits, values, leaf = _tree(x, y - p, p * (1 - p), cuts, depth, least, shrink)
        score += values[leaf]
        out.append((features, limits, values))
    return out


def log_odds(model, x: np.ndarray) -> np.ndarray:
    score, rows = np.zeros(len(x)), np.arange(len(x))
    for features, limits, values in model:
        at = np.zeros(len(x), np.int64)
        while len(at) and at[0] < len(features):
            at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
        score += values[at - len(features)]
    return score
