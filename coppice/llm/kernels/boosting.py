"""Gradient-boosted trees with logistic loss, for small non-negative integer features (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coppice.llm.kernels.calibration import sigmoid

N_VALUES = 48


@dataclass(frozen=True)
class BoostedTrees:
    """Array-backed complete binary trees: node n splits ``feature`` at threshold ``cut`` into children 2n and 2n + 1."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaf.shape
        tree = np.arange(n_trees)
        node = np.ones((len(samples), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(samples, self.feature[tree, node], axis=1)
                > self.cut[tree, node]
            )
        return self.leaf[tree, node - n_leaves].sum(axis=1)

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> BoostedTrees:
        """Fit by Newton boosting with histogram splits. Values in ``samples`` must be less than ``N_VALUES``."""
        model = cls(
            *np.zeros((2, n_trees, 1 << depth), int), np.zeros((n_trees, 1 << depth))
        )
        n_samples, n_features = samples.shape
        feature_bins = samples + np.arange(n_features) * N_VALUES
        margins = np.zeros(n_samples)
        for feature, threshold, leaf in zip(model.feature, model.cut, model.leaf):
            predicted = sigmoid(margins)
            node = np.ones(n_samples, int)
            residual, hessian = labels - predicted, predicted * (1 - predicted)
            for n_nodes in (1 << level for level in range(depth)):
                bin_idx = (
                    feature_bins + (node - n_nodes)[:, None] * n_features * N_VALUES
                ).ravel()
                cum_residual, cum_hessian = (
                    np.bincount(
                        bin_idx,
                        np.repeat(values, n_features),
                        n_nodes * n_features * N_VALUES,
                    )
                    .reshape(n_nodes, n_features, N_VALUES)
                    .cumsum(axis=2)
                    for values in (residual, hessian)
                )
                child_sums = (cum_residual, cum_hessian), (
                    cum_residual[..., -1:] - cum_residual,
                    cum_hessian[..., -1:] - cum_hessian,
                )
                gain = sum(
                    residual_sum**2 / (hessian_sum + l2_penalty)
                    for residual_sum, hessian_sum in child_sums
                )
                best_split = gain.reshape(n_nodes, -1).argmax(axis=1)
                feature[n_nodes : 2 * n_nodes], threshold[n_nodes : 2 * n_nodes] = (
                    np.divmod(best_split, N_VALUES)
                )
                node = 2 * node + (
                    samples[np.arange(n_samples), feature[node]] > threshold[node]
                )
            node -= len(leaf)
            leaf[:] = (
                learning_rate
                * np.bincount(node, residual, len(leaf))
                / (np.bincount(node, hessian, len(leaf)) + l2_penalty)
            )
            margins += leaf[node]
        return model
