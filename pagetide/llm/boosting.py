"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
# Rows with a smaller gradient are sampled in proportion to it and weighted by the inverse rate.
_LARGE_GRADIENT_THRESHOLD = 0.3
_MAX_ROWS_PER_TREE = 12_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in 1-indexed heap order. Values above a split threshold go right."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        for columns, thresholds, leaves in zip(
            self.columns, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(features), np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                values = flat_features.take(row_offsets + columns.take(nodes))
                nodes = 2 * nodes + (values > thresholds.take(nodes))
            total += leaves.take(nodes - len(leaves))
        return total


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
):
    """Return the column and bin of each node's best split, and the Newton step of each leaf."""
    num_cols = bins.shape[1]
    columns = np.zeros(2**depth, np.intp)
    split_bins = np.zeros(2**depth, np.intp)
    bin_indices = bins + np.arange(num_cols) * _NUM_BINS
    hist_weights = [np.repeat(values, num_cols) for values in (gradients, hessians)]
    nodes = np.zeros(len(bins), np.intp)
    for num_nodes in (2**level for level in range(depth)):
        hist_indices = (bin_indices + nodes[:, None] * (num_cols * _NUM_BINS)).ravel()
        g, h = (
            np.bincount(hist_indices, values, num_nodes * num_cols * _NUM_BINS)
            .reshape(num_nodes, num_cols, -1)
            .cumsum(2)
            for values in hist_weights
        )
        gains = g**2 / (h + _L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_REGULARIZATION
        )
        column, split_bin = np.divmod(
            gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        columns[num_nodes : 2 * num_nodes], split_bins[num_nodes : 2 * num_nodes] = (
            column,
            split_bin,
        )
        nodes = 2 * nodes + (
            bins[np.arange(len(bins)), column[nodes]] > split_bin[nodes]
        )
    g, h = (np.bincount(nodes, values, 2**depth) for values in (gradients, hessians))
    return columns, split_bins, -g / (h + _L2_REGULARIZATION)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss. Deterministic for the same rows in the same order."""
    bin_edges = np.quantile(
        features, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bin_edges[:, -1] = np.inf
    bins = np.stack(
        [
            edges.searchsorted(x).astype(np.uint8)
            for edges, x in zip(bin_edges, features.T)
        ],
        1,
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(num_trees):
        probs = 0.5 * (1 + np.tanh(0.5 * log_odds))
        gradients = probs - labels
        rates = np.clip(np.abs(gradients) / _LARGE_GRADIENT_THRESHOLD, 0.01, 1)
        rates *= min(_MAX_ROWS_PER_TREE / rates.sum(), 1)
        sampled = rng.random(len(rates)) < rates
        weighted = (
            values[sampled] / rates[sampled]
            for values in (gradients, probs * (1 - probs))
        )
        columns, split_bins, leaf_values = _grow_tree(bins[sampled], *weighted, depth)
        trees.append(
            (columns, bin_edges[columns, split_bins], learning_rate * leaf_values)
        )
        log_odds += BoostedTrees(*(array[None] for array in trees[-1])).log_odds(
            features
        )
    return BoostedTrees(*map(np.array, zip(*trees)))
