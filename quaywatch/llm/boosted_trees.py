"""Histogram gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 100
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    l2: float = 1.0
    min_leaf_weight: float = 0.25
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its feature exceeds the threshold. Nodes that do not split
    have an infinite threshold, so every sample traverses the same number of levels.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        margins = np.full(len(samples), self.prior)
        row_indices = np.arange(len(samples))
        num_internal_nodes = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(num_internal_nodes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[row_indices, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - num_internal_nodes]
        return _sigmoid(margins)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the midpoints between quantiles and the next distinct value, padded with infinity."""
    edges = np.full(num_bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    The negative gradient and Hessian histograms have shape (node, feature, bin).
    """
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        left_grad**2 / (left_hess + settings.l2)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + settings.l2)
        - total_grad**2 / (total_hess + settings.l2)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < settings.min_leaf_weight] = (
        -np.inf
    )
    # The last bin represents "no split" and is chosen unless a real split has a higher gain.
    gains[..., -1] = settings.min_gain
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), settings.bins)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the ensemble with Newton steps on the logistic loss, growing trees level by level.

    Ties between splits are broken by the lowest feature and bin index. With no training samples,
    every predicted probability is 0.5.
    """
    num_rows, num_features = samples.shape
    edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    flat_bins = binned + np.arange(num_features) * settings.bins

    prior = float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1)))
    margins, trees = np.full(num_rows, prior), []
    for _ in range(settings.trees):
        probs = _sigmoid(margins)
        grad_stats = (labels - probs, probs * (1 - probs))
        flat_stats = [np.repeat(stat, num_features) for stat in grad_stats]
        nodes, features, thresholds = np.zeros(num_rows, np.int64), [], []
        for level in range(settings.depth):
            shape = (1 << level, num_features, settings.bins)
            keys = (flat_bins + nodes[:, None] * (num_features * settings.bins)).ravel()
            hists = (
                np.bincount(keys, stat, np.prod(shape)).reshape(shape)
                for stat in flat_stats
            )
            feature, split_bin = _find_best_splits(*hists, settings)
            nodes = 2 * nodes + (
                binned[np.arange(num_rows), feature[nodes]] > split_bin[nodes]
            )
            features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
        grad_sum, hess_sum = (
            np.bincount(nodes, stat, 1 << settings.depth) for stat in grad_stats
        )
        leaves = settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        margins += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)), prior)
