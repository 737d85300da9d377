"""Gradient-boosted trees on a small table, with monotonic constraints, as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """All trees' nodes, tree after tree. A leaf has feature -1; other nodes go left if the value is below the limit."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row; all rows go down a tree together."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.feature[at] >= 0).any():
                below = rows[each, np.maximum(self.feature[at], 0)] < self.limit[at]
                at = np.where(inner, np.where(below, self.left[at], self.right[at]), at)
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def train(
    rows: np.ndarray, classes: np.ndarray, monotone: tuple[int, ...], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> Forest:
    """Fit trees to classes 0 and 1 by logistic loss.

    ``monotone`` has 1 for a feature that may only raise the score, -1 for one that may only lower it, else 0.
    Splits that break a constraint aren't made, and what lies below a split stays on its side of the middle.
    """
    share = np.clip(classes.mean() if len(classes) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    binned = [np.searchsorted(limit, c, "right") for limit, c in zip(limits, rows.T, strict=True)]
    total = np.full(len(rows), base)
    nodes: list[list] = []
    roots = []

    def grow(own: np.ndarray, slope: np.ndarray, curve: np.ndarray, low: float, high: float, left: int) -> int:
        node = len(nodes)
        g, h = slope[own].sum(), curve[own].sum()
        value = float(np.clip(g / (h + 1), low, high))
        nodes.append([-1, 0.0, 0, 0, rate * value])
        best = (1e-3, None)
        for f, limit in enumerate(limits) if left else ():
            gs = np.cumsum(np.bincount(binned[f][own], slope[own], len(limit) + 1))[:-1]
            hs = np.cumsum(np.bincount(binned[f][own], curve[own], len(limit) + 1))[:-1]
            a, b = np.clip(gs / (hs + 1), low, high), np.clip((g - gs) / (h - hs + 1), low, high)
            gain = gs**2 / (hs + 1) + (g - gs) ** 2 / (h - hs + 1) - g**2 / (h + 1)
            gain[(hs < 1) | (h - hs < 1) | (monotone[f] * (b - a) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, (a[k] + b[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            below = binned[f][own] <= k
            up, down = monotone[f] > 0, monotone[f] < 0
            a = grow(own[below], slope, curve, middle if down else low, middle if up else high, left - 1)
            b = grow(own[~below], slope, curve, middle if up else low, middle if down else high, left - 1)
            nodes[node][:4] = [f, float(limits[f][k]), a, b]
        return node

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(rows)), classes - chance, chance * (1 - chance), -4.0, 4.0, depth))
        feature, limit, left, right, value = (np.array(x) for x in zip(*nodes[roots[-1] :]))
        tree = Forest(np.zeros(1, int), feature, limit, left - roots[-1], right - roots[-1], value, 0.0)
        chance = tree.score(rows)
        total += np.log(chance / (1 - chance))
    feature, limit, left, right, value = (np.array(x) for x in zip(*nodes))
    return Forest(np.array(roots), feature, limit, left, right, value, base)
