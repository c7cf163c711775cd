"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting.

    Attributes:
        bins: Number of quantile bins per feature. Split thresholds fall between bins.
        l2: L2 regularization term, which shrinks the values of leaves with a small Hessian sum.
        min_hessian: Minimum Hessian sum, ``sum(p * (1 - p))``, required on each side of a split.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 2.0
    min_hessian: float = 0.5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored one per array row.

    The children of node ``i`` are ``2i+1`` and ``2i+2``.

    Attributes:
        features: Split feature index of each internal node.
        thresholds: Split thresholds; greater values go right. Infinite if a node does not split.
        leaves: Each leaf's contribution to the log odds.
        bias: Initial log odds, before any tree is applied.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = (
                2 * node_idx
                + 1
                + (feature_values > self.thresholds[tree_idx, node_idx])
            )
        return _sigmoid(
            self.bias + self.leaves[tree_idx, node_idx - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimizing logistic loss with Newton steps. Empty input predicts 0.5."""
    num_internal_nodes = 2**config.depth - 1
    forest = Forest(
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(values, config.bins) for values in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    log_odds = np.full(len(samples), forest.bias)
    for tree_idx in range(config.trees):
        predicted = _sigmoid(log_odds)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        node_idx = np.zeros(len(samples), np.intp)
        for width in (2**level for level in range(config.depth)):
            grad_hist = _build_histograms(
                binned, node_idx, width, gradient, config.bins
            )
            hess_hist = _build_histograms(binned, node_idx, width, hessian, config.bins)
            feature, last_left_bin = _find_best_splits(grad_hist, hess_hist, config)
            forest.features[tree_idx, width - 1 : 2 * width - 1] = feature
            forest.thresholds[tree_idx, width - 1 : 2 * width - 1] = bin_edges[
                feature, last_left_bin
            ]
            sample_bin = binned[feature[node_idx], np.arange(len(samples))]
            node_idx = 2 * node_idx + (sample_bin > last_left_bin[node_idx])
        grad_sum, hess_sum = (
            np.bincount(node_idx, w, num_internal_nodes + 1)
            for w in (gradient, hessian)
        )
        forest.leaves[tree_idx] = (
            config.learning_rate * grad_sum / (hess_sum + config.l2)
        )
        log_odds += forest.leaves[tree_idx, node_idx]
    return forest


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway from each quantile to the next value. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _build_histograms(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    weights: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    bin_offset = node_idx * num_bins
    sums = [
        np.bincount(bin_offset + feature_bins, weights, num_nodes * num_bins)
        for feature_bins in binned
    ]
    return np.reshape(sums, (len(binned), num_nodes, num_bins)).swapaxes(0, 1)


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split has a positive gain, all bins go left.
    """
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    score = left_grad**2 / (left_hess + config.l2) + right_grad**2 / (
        right_hess + config.l2
    )
    is_valid = np.minimum(left_hess, right_hess) >= config.min_hessian
    gain = np.where(is_valid, score - score[..., -1:], 0).reshape(len(score), -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(gain.max(axis=1) > 0, last_left_bin, config.bins - 1)
