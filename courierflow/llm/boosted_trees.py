"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays.

All trees have the same depth and are stored level by level: the children of
node ``i`` are ``2i + 1`` and ``2i + 2``. Scoring a batch is then one array
lookup per level and tree, for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    feature: np.ndarray  #: (trees, inner nodes)
    threshold: np.ndarray  #: (trees, inner nodes); larger values go right
    value: np.ndarray  #: (trees, leaves)
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        rows, score = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(
    x: np.ndarray, y: np.ndarray, rising: tuple[int, ...] = (), trees: int = 60, depth: int = 4, rate: float = 0.2, least_rows: int = 10
) -> Trees:
    """Fit logistic trees to ``y`` (0 or 1). The probability never falls when a
    feature in ``rising`` grows. Without both classes the model is constant."""
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    out = Trees(np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return out
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
    score, grown = np.full(len(y), out.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(binned, cuts, y - p, p * (1 - p), set(rising), depth, least_rows)
        tree[2][:] *= rate
        grown.append(tree)
        score += Trees(*(a[None] for a in tree), 0.0).value[0][_leaf(x, tree[0], tree[1])]
    return Trees(*(np.stack(a) for a in zip(*grown, strict=True)), out.base)


def _leaf(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), dtype=np.int64)
    while node[0] < len(feature):
        node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
    return node - len(feature)


def _grow(binned, cuts, gradient, weight, rising, depth, least_rows):
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    value = np.zeros(inner + 1)
    todo = [(0, np.arange(len(gradient)), -np.inf, np.inf)]  # node, rows, bounds of its values
    while todo:
        node, rows, low, high = todo.pop()
        if node >= inner:
            value[node - inner] = np.clip(gradient[rows].sum() / (weight[rows].sum() + 1), low, high)
            continue
        best = _best_split(binned[rows], gradient[rows], weight[rows], rising, low, high, least_rows)
        if best is None:  # all rows go left, where the value is
            todo.append((2 * node + 1, rows, low, high))
            continue
        _, f, cut, left, right = best
        feature[node], threshold[node] = f, cuts[f][cut]
        goes = binned[rows, f] > cut
        middle = (left + right) / 2
        todo.append((2 * node + 1, rows[~goes], low, middle if f in rising else high))
        todo.append((2 * node + 2, rows[goes], middle if f in rising else low, high))
    return feature, threshold, value


def _best_split(binned, gradient, weight, rising, low, high, least_rows):
    best = None
    whole = gradient.sum() ** 2 / (weight.sum() + 1)
    for f in range(binned.shape[1]):
        g, w, n = (np.bincount(binned[:, f], weights=v, minlength=BINS).cumsum() for v in (gradient, weight, np.ones(len(binned))))
        left, right = np.clip(g / (w + 1), low, high), np.clip((g[-1] - g) / (w[-1] - w + 1), low, high)
        gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - whole
        gain[(n < least_rows) | (n[-1] - n < least_rows)] = 0
        if f in rising:
            gain[left > right] = 0
        k = int(gain.argmax())
        if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
            best = gain[k], f, k, left[k], right[k]
    return best
