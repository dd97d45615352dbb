"""Histogram-based decision trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_ROWS_PER_STEP = 2048


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that predicts the sum of its trees' leaf values.

    Node i routes a row to ``left[i]`` if its ``feature[i]`` is at most ``threshold[i]``, and to
    ``left[i] + 1`` otherwise. Leaves point to themselves, so all rows can traverse all trees in
    ``depth`` vectorized steps without branching.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.zeros(len(features))
        for start in range(0, len(features), _ROWS_PER_STEP):
            batch = features[start : start + _ROWS_PER_STEP]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                feature_values = np.take_along_axis(batch, self.feature[nodes], axis=1)
                nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
            predictions[start : start + len(batch)] = self.value[nodes].sum(axis=1)
        return predictions


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf_rows: int
) -> Forest:
    """Fit a single tree using Gini impurity. Each leaf predicts its fraction of positive labels."""
    builder = _TreeBuilder(features, depth, min_leaf_rows, damping=0.0, step=1.0)
    builder.add_tree(
        labels.astype(float), np.ones(len(labels)), np.arange(features.shape[1])
    )
    return builder.forest()


def fit_boosted(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> Forest:
    """Fit gradient-boosted trees to predict the log-odds of label 1, by Newton steps on log loss.

    Each tree uses a seeded random third of the features to avoid relying on any single feature.
    """
    builder = _TreeBuilder(
        features, depth, min_leaf_rows=2, damping=1.0, step=learning_rate
    )
    log_odds = builder.add_constant(
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    for _ in range(trees):
        probs = sigmoid(log_odds)
        columns = rng.permutation(n_features)[: -(-n_features // 3)]
        log_odds += builder.add_tree(labels - probs, probs * (1 - probs), columns)
    return builder.forest()


class _TreeBuilder:
    """Bins the features once and appends each tree's nodes to a shared list."""

    def __init__(
        self,
        features: np.ndarray,
        depth: int,
        min_leaf_rows: int,
        damping: float,
        step: float,
    ):
        self._edges = [_bin_edges(column) for column in features.T]
        self._bins = np.stack(
            [np.searchsorted(e, x) for e, x in zip(self._edges, features.T)]
        )
        self._depth = depth
        self._min_leaf_rows = min_leaf_rows
        self._damping = max(damping, 1e-12)
        self._step = step
        self._nodes, self._roots = [], []

    def add_constant(self, value: float) -> np.ndarray:
        self._roots.append(len(self._nodes))
        self._nodes.append((0, np.inf, self._roots[-1], value))
        return np.full(self._bins.shape[1], value)

    def add_tree(
        self, residual: np.ndarray, weight: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Fit a tree and return its predictions for the training rows."""
        predictions = self.add_constant(0.0)
        stack = [(self._roots[-1], np.arange(len(residual)), 0)]
        while stack:
            node, rows, level = stack.pop()
            split = level < self._depth and self._split(
                rows, residual[rows], weight[rows], columns
            )
            if split:
                (column, split_bin), left = split, len(self._nodes)
                self._nodes[node] = (column, self._edges[column][split_bin], left, 0.0)
                self._nodes += [None, None]
                is_left = self._bins[column, rows] <= split_bin
                stack += [
                    (left, rows[is_left], level + 1),
                    (left + 1, rows[~is_left], level + 1),
                ]
            else:
                value = (
                    self._step
                    * residual[rows].sum()
                    / (weight[rows].sum() + self._damping)
                )
                self._nodes[node], predictions[rows] = (0, np.inf, node, value), value
        return predictions

    def forest(self) -> Forest:
        return Forest(
            *map(np.array, zip(*self._nodes)), np.array(self._roots), self._depth
        )

    def _split(
        self,
        rows: np.ndarray,
        residual: np.ndarray,
        weight: np.ndarray,
        columns: np.ndarray,
    ) -> tuple[int, int] | None:
        """Return the column and bin of the best split, or None if no split reduces the loss."""
        best_split, best_gain = None, 1e-6
        for column in columns:
            bins = self._bins[column, rows]
            left = np.cumsum(
                [np.bincount(bins, w, _BINS) for w in (residual, weight, None)], 1
            )
            right = left[:, -1:] - left
            score = sum(
                side[0] ** 2 / (side[1] + self._damping) for side in (left, right)
            )
            is_valid = np.minimum(left[2], right[2]) >= self._min_leaf_rows
            gain = np.where(is_valid, score - score[-1], 0)
            if gain.max() > best_gain:
                # Splits across empty bins tie on gain; pick the middle one for the widest margin.
                ties = np.flatnonzero(gain == gain.max())
                best_split = (column, ties[len(ties) // 2])
                best_gain = gain.max()
        return best_split


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return fewer than ``_BINS`` bin edges, each the midpoint of two observed values.

    Half are quantile-based and half are evenly spaced, to preserve resolution in sparse tails.
    """
    uniques = np.unique(values)
    midpoints = (uniques[:-1] + uniques[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    probs = np.linspace(0, 1, _BINS // 2 - 1, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, probs), uniques[0] + probs * np.ptp(uniques)]
    )
    return np.unique(midpoints[np.searchsorted(uniques[1:-1], candidates, "right")])
