"""Gradient-boosted trees for binary classification (Friedman, 2001), with probability calibration.

A model is just three small arrays, so it is serialized with each task and scores candidates on the executors.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
LEARNING_RATE = 0.3
# Added to each node's Hessian sum to shrink the values of leaves with little supporting data.
L2_REGULARIZATION = 1.0
NEWTON_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node `n` goes to `2n + 1` if its feature exceeds its threshold, else `2n`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit each tree as a Newton step on the logistic loss, using histogram-based split finding."""
        bin_edges = np.array([_bin_edges(column) for column in samples.T])
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        model = cls(
            np.zeros((n_trees, 2**depth), np.int64),
            np.zeros((n_trees, 2**depth)),
            np.zeros((n_trees, 2**depth)),
        )
        margins = np.zeros(len(samples))
        for tree in range(n_trees):
            probs, node = sigmoid(margins), np.zeros(len(samples), np.int64)
            residuals, hessians = labels - probs, probs * (1 - probs)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    binned, node, n_nodes, residuals, hessians
                )
                model.features[tree, n_nodes : 2 * n_nodes] = feature
                model.cuts[tree, n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
                node = 2 * node + (
                    binned[np.arange(len(samples)), feature[node]] > split_bin[node]
                )
            residual_sum, hessian_sum = (
                np.bincount(node, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            model.leaves[tree] = (
                LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION)
            )
            margins += model.leaves[tree, node]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's raw score in log odds, the sum of its leaf values across all trees."""
        trees = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        node = np.ones((len(samples), len(trees)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(samples, self.features[trees, node], axis=1)
                > self.cuts[trees, node]
            )
        return self.leaves[trees, node - n_leaves].sum(axis=1)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margins to probabilities, fitted on held-out samples."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        targets = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        design_matrix = np.column_stack([margins, np.ones(len(margins))])
        weights = np.zeros(2)
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + L2_REGULARIZATION * np.eye(2)
            weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        return cls(*weights.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at evenly spaced quantiles of the distinct values. The last edge is infinity."""
    return np.append(
        np.quantile(
            np.unique(column), np.linspace(0, 1, NUM_BINS - 1), method="nearest"
        ),
        np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a tree level, as (feature, last bin of the left child)."""
    n_features = binned.shape[1]
    hist_indices = (
        binned + (node[:, None] * n_features + np.arange(n_features)) * NUM_BINS
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            hist_indices,
            np.repeat(weights, n_features),
            n_nodes * n_features * NUM_BINS,
        )
        .reshape(n_nodes, n_features, NUM_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + L2_REGULARIZATION
    )
    return np.divmod(
        (cum_residual**2 / (cum_hessian + L2_REGULARIZATION) + right_gain)
        .reshape(n_nodes, -1)
        .argmax(axis=1),
        NUM_BINS,
    )
