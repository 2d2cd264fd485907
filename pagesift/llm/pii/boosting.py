"""Gradient-boosted trees with logistic loss (Friedman, 2001) for small integer features.

Trees are complete and stored as arrays, so each task can score its candidates locally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pagesift.llm.training import sigmoid

# Larger feature values are clipped to the last bin.
_NUM_BINS = 40
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level split features and thresholds, and leaf values."""

    splits: list[list[tuple[np.ndarray, np.ndarray]]]
    leaves: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit trees sequentially, growing each level-wise from gradient histograms."""
        x, row_indices = x.clip(0, _NUM_BINS - 1), np.arange(len(x))
        bins = x + np.arange(x.shape[1]) * _NUM_BINS
        model, margins = cls([], []), np.zeros(len(x))
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            levels, node = [], np.zeros(len(x), np.int64)
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    bins, node, 2**level, residuals, hessians
                )
                levels.append((feature, threshold))
                node = 2 * node + (x[row_indices, feature[node]] > threshold[node])
            resid_sum, hess_sum = (
                np.bincount(node, w, 2**depth) for w in (residuals, hessians)
            )
            model.splits.append(levels)
            model.leaves.append(
                learning_rate * resid_sum / (hess_sum + _L2_REGULARIZATION)
            )
            margins += model.leaves[-1][node]
        return model

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        x, row_indices = x.clip(0, _NUM_BINS - 1), np.arange(len(x))
        margins = np.zeros(len(x))
        for levels, leaves in zip(self.splits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for feature, threshold in levels:
                node = 2 * node + (x[row_indices, feature[node]] > threshold[node])
            margins += leaves[node]
        return margins


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_features = bins.shape[1]
    idx = (bins + node[:, None] * (n_features * _NUM_BINS)).ravel()

    def cumsum_by_bin(weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            idx, np.repeat(weights, n_features), n_nodes * n_features * _NUM_BINS
        )
        return sums.reshape(n_nodes, n_features, _NUM_BINS).cumsum(axis=2)

    resid_sum = cumsum_by_bin(residuals)
    hess_sum = cumsum_by_bin(hessians)
    right_gain = (resid_sum[..., -1:] - resid_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_REGULARIZATION
    )
    gains = resid_sum**2 / (hess_sum + _L2_REGULARIZATION) + right_gain
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)
