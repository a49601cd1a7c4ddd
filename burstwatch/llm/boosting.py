"""Gradient-boosted decision trees for small samples, trained on the driver and scored in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Tree = tuple[int, float, "Tree", "Tree"] | float


def _grow(x: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float) -> Tree:
    """Least-loss tree of at most ``depth`` splits on a path; leaves hold Newton steps."""
    total, weight = grad.sum(), hess.sum()
    best = (1e-6, None, None)
    for feature in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, feature])
        for cut in values[:-1] if len(values) < 17 else np.quantile(values, np.linspace(0.05, 0.95, 16)):
            left = x[:, feature] <= cut
            g, h = grad[left].sum(), hess[left].sum()
            gain = g**2 / (h + ridge) + (total - g) ** 2 / (weight - h + ridge) - total**2 / (weight + ridge)
            if gain > best[0]:
                best = (gain, feature, cut)
    _, feature, cut = best
    if feature is None:
        return float(total / (weight + ridge))
    left = x[:, feature] <= cut
    return (
        feature,
        float(cut),
        _grow(x[left], grad[left], hess[left], depth - 1, ridge),
        _grow(x[~left], grad[~left], hess[~left], depth - 1, ridge),
    )


def _apply(tree: Tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    left, out = x[:, feature] <= cut, np.empty(len(x))
    out[left], out[~left] = _apply(low, x[left]), _apply(high, x[~left])
    return out


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    rate: float
    trees: tuple[Tree, ...]

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += self.rate * _apply(tree, x)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Boosted trees under logistic loss.  ``y`` must hold both 0 and 1."""
    base = float(np.log(y.mean() / (1 - y.mean())))
    total, trees = np.full(len(x), base), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        trees.append(_grow(x, y - p, p * (1 - p), depth, 1.0))
        total += rate * _apply(trees[-1], x)
    return BoostedTrees(base, rate, tuple(trees))
