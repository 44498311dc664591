"""Gradient-boosted trees for yes-or-no questions, trained and scored in numpy.

A model is small and fits one machine's memory: it is trained on a bounded
sample and then scores rows inside Spark tasks.  Every tree is a full binary
tree flattened into arrays, so a batch of rows walks down all of them with
one array operation per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` by tree and inner node (node i has children 2i+1 and 2i+2), ``value`` by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of features."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: dict[int, int] | None = None,
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    smallest: float = 5.0,
) -> Forest:
    """Trees fitted to logistic loss.

    ``monotone`` maps a feature to 1 or -1 where the score must never fall or
    never rise with it.  Such a split needs leaf values in that order, and the
    middle between them bounds everything below.  With no rows, or labels of
    one kind, the result is a constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base, inner, sign = float(np.log(share / (1 - share))), 2**depth - 1, monotone or {}
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if len(rows) else np.empty(0) for f in range(rows.shape[1])]
    binned = [np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)]
    total = np.full(len(rows), base)
    features, thresholds, values = [], [], []
    for _ in range(trees if 0 < labels.sum() < len(labels) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            middle, direction = np.zeros(count), np.zeros(count, np.int64)
            for f, (cut, bin_of) in enumerate(zip(cuts, binned)):
                if not len(cut):
                    continue
                key, width = (node - first) * (len(cut) + 1) + bin_of, len(cut) + 1
                g = np.bincount(key, gradient, count * width).reshape(count, width).cumsum(1)
                h = np.bincount(key, weight, count * width).reshape(count, width).cumsum(1)
                gl, hl, gr, hr = g[:, :-1], h[:, :-1], g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
                gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                left, right = gl / (hl + 1), gr / (hr + 1)
                allowed = (hl * 4 >= smallest) & (hr * 4 >= smallest) & (sign.get(f, 0) * (right - left) >= 0)
                gain = np.where(allowed, gain, 0)
                at = gain.argmax(1)
                top = gain[np.arange(count), at]
                for k in np.flatnonzero(top > best):
                    best[k], feature[first + k], threshold[first + k] = top[k], f, cut[at[k]]
                    middle[k], direction[k] = (left[k, at[k]] + right[k, at[k]]) / 2, sign.get(f, 0)
            for k in range(count):
                parent = first + k
                a, b = 2 * parent + 1, 2 * parent + 2
                low[a] = low[b] = low[parent]
                high[a] = high[b] = high[parent]
                if direction[k] and np.isfinite(threshold[parent]):
                    upper, lower = (b, a) if direction[k] > 0 else (a, b)
                    bound = min(max(middle[k], low[parent]), high[parent])
                    low[upper], high[lower] = bound, bound
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        step = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        step = rate * np.clip(step, low[inner:], high[inner:])
        total += step[leaf]
        features.append(feature), thresholds.append(threshold), values.append(step)
    shape = (len(features), inner)
    return Forest(np.array(features, np.int64).reshape(shape), np.array(thresholds).reshape(shape), np.array(values).reshape(len(features), inner + 1), base)
