"""Gradient-boosted trees for binary classification, stored as plain arrays for batch scoring within a task."""

from dataclasses import dataclass

import numpy as np

from farelane.llm.attention import sigmoid

_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right at a node if its ``feature`` exceeds the ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, growing each tree level-wise from histograms."""
        unique_rows, weights = np.unique(
            np.column_stack([features, labels]), axis=0, return_counts=True
        )
        features, labels = unique_rows[:, :-1], unique_rows[:, -1]
        quantiles = np.linspace(0, 1, _BINS)
        bin_edges = np.stack(
            [
                np.quantile(np.unique(column), quantiles, method="nearest")
                for column in features.T
            ]
        )
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ],
            axis=1,
        )
        flat_bins = bins + _BINS * np.arange(features.shape[1])

        splits_shape = (trees, 2**depth - 1)
        model = cls(
            np.zeros(splits_shape, np.int64),
            np.zeros(splits_shape, np.float32),
            np.zeros((trees, 2**depth)),
        )
        margins = np.zeros(len(features))
        for tree in range(trees):
            predicted = sigmoid(margins)
            residuals, hessians = weights * (
                labels - predicted
            ), weights * predicted * (1 - predicted)
            node_ids = np.zeros(len(features), np.int64)
            for num_nodes in 2 ** np.arange(depth):
                split_features, split_bins = _find_best_splits(
                    flat_bins, node_ids, num_nodes, residuals, hessians
                )
                model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
                model.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    split_features, split_bins
                ]
                node_ids = 2 * node_ids + (
                    bins[np.arange(len(features)), split_features[node_ids]]
                    > split_bins[node_ids]
                )
            residual_sums, hessian_sums = (
                np.bincount(node_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + _LEAF_L2_PENALTY)
            )
            margins += model.leaves[tree, node_ids]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.feature.shape[1]
        node_ids = np.zeros((len(features), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)


def _find_best_splits(
    flat_bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    num_features = flat_bins.shape[1]
    histogram_indices = (flat_bins + (node_ids * num_features * _BINS)[:, None]).ravel()

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * _BINS,
        )
        left_sums = histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    gains = np.sum(
        compute_child_sums(residuals) ** 2
        / (compute_child_sums(hessians) + _LEAF_L2_PENALTY),
        axis=0,
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
    return float(coefficients[0]), float(coefficients[1])
