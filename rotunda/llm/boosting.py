"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. The children of node ``n`` are ``2n`` and ``2n + 1``."""

    split_feature: np.ndarray
    split_above: np.ndarray
    leaf_value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for ``features``, which has one row per example."""
        flat_features = features.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        for feature, threshold, leaf_values in zip(
            self.split_feature, self.split_above, self.leaf_value
        ):
            node = np.ones(len(features), np.int64)
            for _ in range(len(leaf_values).bit_length() - 1):
                node += node + (
                    flat_features[row_starts + feature[node]] > threshold[node]
                )
            total += leaf_values[node - len(leaf_values)]
        return total


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
    rows_per_tree: int = 6000,
    l2: float = 3.0,
) -> Forest:
    """Fit a boosted ensemble by minimizing the logistic loss with Newton steps.

    Each tree is trained on about ``rows_per_tree`` rows, importance-sampled by their error and
    reweighted by the inverse of their sampling probability.
    """
    rng, n_leaves = np.random.default_rng(0), 2**depth
    bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)], np.uint8
    )
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        prob = 1 / (1 + np.exp(-log_odds))
        error = np.sqrt(np.abs(prob - labels)) + 1e-9
        sample_prob = np.minimum(error * rows_per_tree / error.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        grad_hess = (
            np.stack([prob - labels, prob * (1 - prob)])[:, rows] / sample_prob[rows]
        )
        feature = np.zeros(n_leaves, np.int64)
        threshold = np.zeros(n_leaves, features.dtype)
        sample_bins, node_idx = binned[:, rows], np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            best_feature, best_bin = _find_best_splits(
                sample_bins, node_idx, n_nodes, grad_hess, l2
            )
            feature[n_nodes : 2 * n_nodes], threshold[n_nodes : 2 * n_nodes] = (
                best_feature,
                bin_edges[best_feature, best_bin],
            )
            node_idx += node_idx + (
                sample_bins[best_feature[node_idx], np.arange(len(rows))]
                > best_bin[node_idx]
            )
        gradient, hessian = (
            np.bincount(node_idx, derivative, n_leaves) for derivative in grad_hess
        )
        trees.append(
            (
                feature,
                threshold,
                -learning_rate * np.clip(gradient / (hessian + l2), -4, 4),
            )
        )
        log_odds += Forest(*(part[None] for part in trees[-1])).log_odds(features)
    return Forest(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge. The last is infinite, so choosing it leaves a node unsplit."""
    edges = np.unique(column)
    if len(edges) >= _NUM_BINS:
        above_min = column[column > edges[0]]
        quantiles = np.linspace(0, 1, _NUM_BINS)[1:-1]
        edges = np.append(edges[0], np.quantile(above_min, quantiles, method="lower"))
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    grad_hess: np.ndarray,
    l2: float,
):
    """Return the best feature, and the bin to split after, for each of a level's ``n_nodes`` nodes."""
    hist_indices = [node_idx * _NUM_BINS + column for column in binned]
    histograms = [
        [np.bincount(idx, derivative, n_nodes * _NUM_BINS) for idx in hist_indices]
        for derivative in grad_hess
    ]
    left = np.reshape(histograms, (2, len(binned), n_nodes, _NUM_BINS)).cumsum(axis=3)
    right = left[..., -1:] - left
    gain = left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2)
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
    )
