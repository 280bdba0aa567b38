"""Vectorized level-order traversals of binary trees of bounded size."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A split whose gain equals its complexity penalty is pruned; this margin absorbs floating-point error in such ties.
ALPHA_MARGIN = 1 + 1e-10


class Forest:
    """Binary trees stored as arrays of left and right child indices, with -1 for leaves."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left, self.right = left, right
        is_inner = left >= 0
        is_root = np.ones(len(left), dtype=bool)
        is_root[left[is_inner]] = is_root[right[is_inner]] = False
        self.roots = np.flatnonzero(is_root)
        self.inner_levels = []
        level = self.roots
        while len(level := level[is_inner[level]]):
            self.inner_levels.append(level)
            level = np.concatenate([left[level], right[level]])

    @classmethod
    def from_links(cls, nodes: pa.Table) -> Forest:
        """Build a forest from ``node_id``, ``left_id`` and ``right_id``. A node missing either child is a leaf."""
        ids = nodes["node_id"].combine_chunks()
        children = np.array(
            [
                pc.index_in(nodes[col], ids).fill_null(-1).to_numpy()
                for col in ("left_id", "right_id")
            ]
        )
        return cls(*np.where(children.min(axis=0) < 0, -1, children.astype(np.int64)))

    def inherit(
        self,
        initial: np.ndarray,
        left_values: np.ndarray,
        right_values: np.ndarray,
        op: Callable = np.add,
    ):
        """Accumulate edge values from the root to each node, starting from the roots' entries in ``initial``."""
        values = initial.copy()
        for level in self.inner_levels:
            values[self.left[level]] = op(values[level], left_values[level])
            values[self.right[level]] = op(values[level], right_values[level])
        return values

    def paths(self, root: str = "root") -> np.ndarray:
        return self.inherit(
            *(
                np.full(len(self.left), label, dtype=object)
                for label in (root, "L", "R")
            )
        )

    def least_above(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value among each node's ancestors, or infinity for roots."""
        return self.inherit(np.full(len(values), np.inf), values, values, np.minimum)

    def roll_up(self, leaf_values: np.ndarray) -> np.ndarray:
        totals = leaf_values.copy()
        for level in reversed(self.inner_levels):
            totals[level] = totals[self.left[level]] + totals[self.right[level]]
        return totals

    def descend(
        self,
        values: np.ndarray,
        start: int | np.ndarray,
        predictor: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return the leaf each row (a column of ``values``) reaches from ``start``. Values in [low, high] go right."""
        n_rows = values.shape[1]
        leaves = np.full(n_rows, start, dtype=np.int64)
        rows = np.flatnonzero(self.left.take(leaves) >= 0)
        nodes = leaves[rows]
        while len(rows):
            row_values = values.take(predictor.take(nodes) * n_rows + rows)
            goes_right = (low.take(nodes) <= row_values) & (
                row_values <= high.take(nodes)
            )
            left = self.left.take(nodes)
            nodes = left + goes_right * (self.right.take(nodes) - left)
            leaves[rows] = nodes
            active = np.flatnonzero(self.left.take(nodes) >= 0)
            rows = rows.take(active)
            nodes = nodes.take(active)
        return leaves

    def collapse_alphas(
        self, gain: np.ndarray, heaps: dict[int, list] | None = None
    ) -> np.ndarray:
        """Return the cost-complexity alpha at which each node is pruned to a leaf, ignoring its ancestors.

        A node is pruned together with the descendant splits that would otherwise be pruned after it.
        Each subtree keeps a max-heap of these groups by mean gain, and a node merges groups from its
        children's heaps as long as that raises its mean gain. ``heaps`` can be seeded with the groups of
        subtrees attached below the leaves. It is updated in place and ends up holding the roots' heaps.
        """
        alphas = np.zeros(len(gain))
        left = self.left.tolist()
        right = self.right.tolist()
        gains = gain.tolist()
        heaps = {} if heaps is None else heaps
        for level in reversed(self.inner_levels):
            for node in level.tolist():
                smaller_heap, heap = sorted(
                    (heaps.pop(left[node], []), heaps.pop(right[node], [])), key=len
                )
                for group in smaller_heap:
                    heapq.heappush(heap, group)
                total_gain, n_splits = gains[node], 1
                while heap and -heap[0][0] >= total_gain / n_splits:
                    _, group_gain, group_splits = heapq.heappop(heap)
                    total_gain = total_gain + group_gain
                    n_splits = n_splits + group_splits
                alphas[node] = total_gain / n_splits
                heapq.heappush(heap, (-total_gain / n_splits, total_gain, n_splits))
                heaps[node] = heap
        return alphas

    def surplus(self, gain: np.ndarray, alphas: np.ndarray) -> np.ndarray:
        """Return the optimal subtree's gain minus the penalty for its extra leaves, per node and alpha."""
        net_gain = np.zeros((len(gain), len(alphas)))
        for level in reversed(self.inner_levels):
            children_gain = net_gain[self.left[level]] + net_gain[self.right[level]]
            net_gain[level] = np.maximum(
                children_gain + gain[level, None] - alphas * ALPHA_MARGIN, 0
            )
        return net_gain
