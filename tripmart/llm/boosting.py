"""Histogram gradient-boosted trees for two classes, small enough to fit on one machine's sample.

Features are cut into at most ``BINS`` bins once; each tree level then needs only the sums
of gradients per node, feature and bin. All trees are complete binary trees of one depth,
stored in flat arrays, so that scoring walks all rows down all trees with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Flattened trees: the children of node i are 2i+1 and 2i+2; ``value`` belongs to the last level."""

    prior: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    value: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        row = np.arange(len(x))[:, None]
        inner = self.feature.shape[1] if len(tree) else 0
        while len(tree) and len(x) and node[0, 0] < inner:
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        raw = self.prior + (self.value[tree, node - inner].sum(1) if len(tree) else np.zeros(len(x)))
        return 1 / (1 + np.exp(-raw))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, smoothing: float = 5.0) -> Trees:
    """Fits boosted trees to 0/1 labels by second-order logistic loss.

    Without rows, or with one class only, the result has no trees and scores the (smoothed) share of class 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if len(np.unique(y)) < 2:
        trees = 0
    feature, threshold, value = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    if not trees:
        return Trees(prior, feature, threshold, value)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c, "left") for cut, c in zip(cuts, x.T, strict=True)], 1)  # bin > b: value > cut[b]
    n, width = x.shape
    raw, columns = np.full(n, prior), np.arange(width) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, int)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * BINS + columns + binned).ravel()
            g, h = (np.bincount(at, np.repeat(w, width), count * width * BINS).reshape(count, width, BINS).cumsum(2) for w in (slope, bend))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + smoothing) + (whole_g - g) ** 2 / (whole_h - h + smoothing) - whole_g ** 2 / (whole_h + smoothing)
            best = gain.reshape(count, -1).argmax(1)
            for k, (f, b) in enumerate(zip(best // BINS, best % BINS, strict=True)):
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + smoothing)
        raw += value[t][leaf]
    return Trees(prior, feature, threshold, value)
