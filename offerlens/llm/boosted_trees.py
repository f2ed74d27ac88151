"""Gradient-boosted decision trees for binary classification, with monotonic constraints.

Trees are grown on histograms with second-order gains (Chen and Guestrin, 2016). A split on a
constrained feature must produce child values that satisfy the constraint. Their midpoint then
bounds all descendant leaves, which makes the whole ensemble monotonic in that feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training the ensemble."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 5
    n_bins: int = 64
    # Fraction of features sampled per tree, so that predictions do not rely on a single feature.
    feature_share: float = 0.7


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in flat arrays.

    A node's children are ``left`` and ``left + 1``. A leaf has an infinite threshold and is its
    own left child, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row of ``features``."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature[node_ids], axis=1
            )
            node_ids = self.left[node_ids] + (feature_values > self.threshold[node_ids])
        return self.prior + self.value[node_ids].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each row of ``features``."""
        return _logistic(self.log_odds(features))


@dataclass
class _Node:
    rows: np.ndarray
    value: float
    lowest: float = -np.inf
    highest: float = np.inf
    level: int = 0


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a boosted tree ensemble by minimizing the logistic loss.

    ``monotonic`` gives each feature's constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    quantiles = np.quantile(
        features, np.linspace(0, 1, params.n_bins + 1)[1:-1], axis=0
    )
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(quantiles.T, features.T)]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    n_sampled = int(np.ceil(params.feature_share * len(monotonic)))

    roots, flat_nodes = [], []
    for _ in range(params.n_trees):
        predicted = _logistic(log_odds)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        sampled_columns = rng.permutation(len(monotonic))[:n_sampled]
        roots.append(len(flat_nodes))
        nodes = [
            _Node(np.arange(len(labels)), -gradient.sum() / (hessian.sum() + params.l2))
        ]
        for node in nodes:
            rows, split = node.rows, None
            if node.level < params.depth:
                node_data = (
                    bins[rows][:, sampled_columns],
                    gradient[rows],
                    hessian[rows],
                )
                split = _find_best_split(
                    node, *node_data, monotonic[sampled_columns], params
                )
            if not split:
                flat_nodes.append(
                    (0, np.inf, len(flat_nodes), params.learning_rate * node.value)
                )
                log_odds[rows] += params.learning_rate * node.value
                continue
            column, left, right = split
            values = features[:, sampled_columns[column]]
            threshold = (values[left.rows].max() + values[right.rows].min()) / 2
            flat_nodes.append(
                (sampled_columns[column], threshold, roots[-1] + len(nodes), 0.0)
            )
            nodes += [left, right]
    return Forest(
        prior, params.depth, np.array(roots), *map(np.array, zip(*flat_nodes))
    )


def _find_best_split(
    node: _Node,
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    monotonic: np.ndarray,
    params: BoostingParams,
) -> tuple[int, _Node, _Node] | None:
    """Return the column and children of the best valid split, or None if none reduces the loss."""
    n_columns = bins.shape[1]
    flat_bins = (bins + np.arange(n_columns) * params.n_bins).ravel()

    def sum_per_child(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins, np.repeat(weights, n_columns), n_columns * params.n_bins
        )
        left_sums = histogram.reshape(n_columns, -1).cumsum(axis=1)
        return np.stack([left_sums, left_sums[:, -1:] - left_sums])

    def loss(grad_sums, hess_sums, value):
        return grad_sums * value + (hess_sums + params.l2) * value**2 / 2

    grad_sums, hess_sums, counts = map(
        sum_per_child, (gradient, hessian, np.ones(len(bins)))
    )
    values = (-grad_sums / (hess_sums + params.l2)).clip(node.lowest, node.highest)
    gain = loss(gradient.sum(), hessian.sum(), node.value)
    gain = gain - loss(grad_sums, hess_sums, values).sum(axis=0)
    gain[counts.min(axis=0) < params.min_leaf_rows] = 0
    gain[monotonic[:, None] * (values[1] - values[0]) < 0] = 0
    column, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    if gain[column, split_bin] < 1e-6:
        return None

    left_mask = bins[:, column] <= split_bin
    left, right = (
        _Node(node.rows[mask], value, node.lowest, node.highest, node.level + 1)
        for mask, value in zip((left_mask, ~left_mask), values[:, column, split_bin])
    )
    if monotonic[column]:
        lower_child, upper_child = (
            (left, right) if monotonic[column] > 0 else (right, left)
        )
        lower_child.highest = upper_child.lowest = (left.value + right.value) / 2
    return column, left, right
