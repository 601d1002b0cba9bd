"""An array-based decision tree for vectorised processing of whole partitions.

Splits are scored by their reduction in squared error. For 0/1 labels the squared error is half the Gini impurity,
so the same tree supports both binary classification and regression.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid. NumPy's bounds check would cost as much as the lookup."""
    return values.take(indices, mode="wrap")


class Tree(NamedTuple):
    """Tree nodes in level order, each with the ``mean`` label of its rows and the ``gain`` of its split.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` value exceeds the threshold ``cut``. A leaf
    has an infinite threshold and points to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    level: np.ndarray
    mean: np.ndarray
    gain: np.ndarray

    @classmethod
    def leaves(cls, means: np.ndarray, start_index: int = 0, level: int = 0) -> "Tree":
        zeros = np.zeros(len(means), np.int64)
        return cls(
            zeros,
            zeros + np.inf,
            start_index + np.arange(len(means)),
            zeros + level,
            means,
            zeros + 0.0,
        )

    @property
    def last_level(self) -> range:
        return range(np.searchsorted(self.level, self.level[-1]), len(self.level))

    def router(
        self, thresholds: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a function that maps each row to its leaf index.

        The function takes ``bins``, a flat array of feature values binned by ``thresholds``, and each row's offset
        into it. Node transitions are encoded so that adding a bin above the node's threshold carries into the high
        bits, giving the index of the right child.
        """
        bin_bits = thresholds.shape[1].bit_length()
        transitions = (self.left + 1) << bin_bits
        for feature, bin_edges in enumerate(thresholds):
            feature_nodes = np.flatnonzero(self.feature == feature)
            transitions[feature_nodes] -= bin_edges.searchsorted(
                self.cut[feature_nodes], side="right"
            )

        def find_leaves(bins: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
            nodes = (
                transitions[0]
                + take_unchecked(bins[self.feature[0] :], row_offsets).astype(np.int64)
            ) >> bin_bits
            for _ in range(1, self.level[-1]):
                indices = take_unchecked(self.feature, nodes)
                indices += row_offsets
                nodes = take_unchecked(transitions, nodes)
                nodes += take_unchecked(bins, indices)
                nodes >>= bin_bits
            return nodes

        return find_leaves

    def deepened(
        self,
        weights: np.ndarray,
        sums: np.ndarray,
        candidates: np.ndarray,
        thresholds: np.ndarray,
        leaf_rows: int,
    ) -> "Tree":
        """Return a new tree with the best split applied to each last-level node that has one with positive gain.

        ``candidates`` lists each node's candidate features. ``weights`` and label ``sums`` are indexed by
        (node, candidate, bin), and ``thresholds`` by (feature, bin).
        """
        n_left = weights.cumsum(axis=2)
        left_sum = sums.cumsum(axis=2)
        n_total = n_left[:, :, -1:]
        total_sum = left_sum[:, :, -1:]
        n_right = n_total - n_left
        left_mean = left_sum / np.maximum(n_left, 1)
        right_mean = (total_sum - left_sum) / np.maximum(n_right, 1)
        # Rounding error depends on summation order, so it must neither cause a split nor break a tie.
        valid = (np.minimum(n_left, n_right) >= leaf_rows) & (
            np.abs(right_mean - left_mean) > 1e-12 * np.abs(left_mean)
        )
        gains = np.where(
            valid,
            n_left * n_right / np.maximum(n_total, 1) * (right_mean - left_mean) ** 2,
            0,
        )
        max_gains = gains.max(axis=(1, 2), keepdims=True)
        split_nodes = np.flatnonzero(max_gains)
        best_flat_idx = (
            (gains >= max_gains * (1 - 1e-9)).reshape(len(gains), -1).argmax(axis=1)
        )
        best_candidate, split_bin = np.divmod(
            best_flat_idx[split_nodes], gains.shape[2]
        )

        best = (split_nodes, best_candidate, split_bin)
        n_nodes = len(self.left)
        children = Tree.leaves(
            np.column_stack([left_mean[best], right_mean[best]]).ravel(),
            n_nodes,
            self.level[-1] + 1,
        )
        tree = Tree(*map(np.concatenate, zip(self, children)))
        parents = self.last_level.start + split_nodes
        tree.mean[self.last_level.start : n_nodes] = (
            total_sum / np.maximum(n_total, 1)
        )[:, 0, 0]
        tree.feature[parents] = candidates[split_nodes, best_candidate]
        tree.cut[parents] = thresholds[tree.feature[parents], split_bin]
        tree.left[parents] = children.left[::2]
        tree.gain[parents] = gains[best]
        return tree
