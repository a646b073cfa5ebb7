"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001).

The trees are stored as plain arrays, so a single task can parse a page, score its nodes and select them
without materialising a Spark row per node.
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 5
NUM_BINS = 32
LEARNING_RATE = 0.25
ROWS_PER_TREE = 12_000
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. Node ``n`` routes values above its threshold to child ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Score each sample. ``feature_matrix`` has one row per feature and one column per sample."""
        num_samples = feature_matrix.shape[1]
        flat_values = feature_matrix.ravel()
        sample_idx = np.arange(num_samples)
        scores = np.zeros(num_samples)
        for offsets, thresholds, leaves in zip(
            self.features * num_samples, self.thresholds, self.leaves, strict=True
        ):
            node = np.ones(num_samples, np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (
                    flat_values.take(offsets.take(node) + sample_idx)
                    > thresholds.take(node)
                )
            scores += leaves.take(node - len(leaves))
        return scores


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = NUM_TREES,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble by minimising the logistic loss with one Newton step per leaf.

    Each tree is trained on a new importance sample that favours large residuals. Inverse probability weights
    correct the sampling bias.
    """
    bin_edges = [_compute_bin_edges(row) for row in feature_matrix]
    binned = np.array(
        [
            np.searchsorted(edges, x)
            for edges, x in zip(bin_edges, feature_matrix, strict=True)
        ],
        np.uint8,
    )
    rng = np.random.default_rng(seed)
    scores = np.zeros(len(labels))
    ensemble = []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-scores))
        importance = np.abs(labels - probs) + 0.01
        sample_rate = np.minimum(ROWS_PER_TREE * importance / importance.sum(), 1)
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_rate)
        gradient, hessian = (
            (stat / sample_rate)[sample_idx]
            for stat in (labels - probs, probs * (1 - probs))
        )
        features, bins, leaves = _grow_tree(binned[:, sample_idx], gradient, hessian)
        ensemble.append((features, np.array(bin_edges)[features, bins], leaves))
        scores += BoostedTrees(*(array[None] for array in ensemble[-1])).log_odds(
            feature_matrix
        )
    return BoostedTrees(*map(np.array, zip(*ensemble, strict=True)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges. A low-cardinality feature gets one bin per value, however rare."""
    edges = np.unique(values)
    if len(edges) >= NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS, method="lower")
        )
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level and return its split features, split bins and leaf values."""
    features, bins = np.zeros((2, 1 << TREE_DEPTH), np.int64)
    node, sample_idx = np.zeros(len(gradient), np.int64), np.arange(len(gradient))
    for width in 1 << np.arange(TREE_DEPTH):
        keys = (node * NUM_BINS + row for row in binned)
        hist = np.array(
            [
                [
                    np.bincount(key, stat, width * NUM_BINS)
                    for stat in (gradient, hessian)
                ]
                for key in keys
            ]
        )
        left = (
            hist.reshape(len(binned), 2, width, NUM_BINS)
            .cumsum(axis=3)
            .transpose(1, 2, 0, 3)
        )
        gain = sum(
            side[0] ** 2 / (side[1] + L2_REGULARIZATION)
            for side in (left, left[..., -1:] - left)
        )
        best_feature, best_bin = np.divmod(
            gain.reshape(width, -1).argmax(axis=1), NUM_BINS
        )
        features[width : 2 * width], bins[width : 2 * width] = best_feature, best_bin
        node = 2 * node + (binned[best_feature[node], sample_idx] > best_bin[node])
    gradient_sums, hessian_sums = (
        np.bincount(node, stat, 1 << TREE_DEPTH) for stat in (gradient, hessian)
    )
    return (
        features,
        bins,
        LEARNING_RATE * gradient_sums / (hessian_sums + L2_REGULARIZATION),
    )
