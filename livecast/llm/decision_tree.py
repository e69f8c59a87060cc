"""A small decision tree for a yes-or-no question over numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """Rows with ``feature`` up to ``limit`` go to ``low``, others to ``high``; a leaf has the share of yes."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _best_split(x: np.ndarray, y: np.ndarray, least: int) -> tuple[float, int, float]:
    """The impurity left by the best split, its feature and its limit; ``least`` rows stay on each side."""
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
    n = np.arange(1, len(y))
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, yes = x[order, feature], np.cumsum(y[order])
        low, high = yes[:-1] / n, (yes[-1] - yes[:-1]) / (len(y) - n)
        impurity = n * low * (1 - low) + (len(y) - n) * high * (1 - high)
        impurity[(values[1:] == values[:-1]) | (n < least) | (len(y) - n < least)] = np.inf
        k = int(np.argmin(impurity))
        if impurity[k] < best[0]:
            best = (impurity[k], feature, (values[k] + values[k + 1]) / 2)
    return best


def grow(x: np.ndarray, y: np.ndarray, depth: int, least: int) -> Node:
    """Train a tree of at most ``depth`` questions on features ``x`` and answers ``y``."""
    node = Node(float(y.mean()))
    if depth and len(y) >= 2 * least:
        _, node.feature, node.limit = _best_split(x, y.astype(float), least)
        if node.feature >= 0:
            low = x[:, node.feature] <= node.limit
            node.low = grow(x[low], y[low], depth - 1, least)
            node.high = grow(x[~low], y[~low], depth - 1, least)
    return node


def shares(node: Node, x: np.ndarray) -> np.ndarray:
    """The share of yes that the tree expects for each row."""
    if node.feature < 0:
        return np.full(len(x), node.share)
    low = x[:, node.feature] <= node.limit
    result = np.empty(len(x))
    result[low], result[~low] = shares(node.low, x[low]), shares(node.high, x[~low])
    return result
