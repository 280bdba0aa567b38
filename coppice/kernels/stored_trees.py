"""Traversals over batches of stored trees, whose nodes reference their children by id."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.kernels.arrays import run_starts
from coppice.kernels.forest import ALPHA_MARGIN, Forest

Batches = Iterator[pa.RecordBatch]

# Columns set to null when a node is converted to a leaf.
SPLIT_COLUMNS = ("left_id", "right_id", "feature", "category", "threshold")
BAND_COLUMNS = "anchor string, node_path string, prune_alpha double, parent_alpha double, gain double, splits bigint"


def rebatch_by_tree(batches: Batches, tree_col: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tree_col`` so that no tree spans two output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_tree_start = pc.index(batch[tree_col], batch[tree_col][-1]).as_py()
        if last_tree_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_tree_start)])
            buffer = []
        buffer.append(batch.slice(last_tree_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def get_reachable_nodes(nodes: pa.Table, tree_col: str) -> tuple[pa.Table, Forest]:
    """Return the nodes reachable from each tree's root, defined as the parentless node with the most rows.

    A node is converted to a leaf if either child is missing from its tree.
    """
    forest = Forest.from_links(nodes)
    tree_ids = nodes[tree_col].to_numpy()
    is_split = (
        (forest.left >= 0)
        & (tree_ids[forest.left] == tree_ids)
        & (tree_ids[forest.right] == tree_ids)
    )
    if is_split.sum() < len(nodes) - nodes["left_id"].null_count:
        masked_idx = pa.array(np.arange(len(nodes)), mask=~is_split)
        for name in set(SPLIT_COLUMNS).intersection(nodes.column_names):
            nodes = nodes.set_column(
                nodes.column_names.index(name), name, nodes[name].take(masked_idx)
            )
        forest = Forest.from_links(nodes)
    candidates = nodes.select([tree_col, "n_rows", "node_id"]).take(forest.roots)
    order = pc.sort_indices(
        candidates,
        [(tree_col, "ascending"), ("n_rows", "descending"), ("node_id", "ascending")],
    )
    roots = forest.roots[order.to_numpy()][
        run_starts(candidates[tree_col].take(order).to_numpy())
    ]
    if len(roots) == len(forest.roots):
        return nodes, forest
    zeros = np.zeros(len(nodes), dtype=bool)
    nodes = nodes.filter(
        forest.inherit(np.isin(np.arange(len(nodes)), roots), zeros, zeros)
    )
    return nodes, Forest.from_links(nodes)


def _with_columns(
    nodes: pa.Table, **columns: np.ndarray | pa.Array
) -> list[pa.RecordBatch]:
    return pa.table(
        {**dict(zip(nodes.column_names, nodes.columns)), **columns}
    ).to_batches()


def add_node_paths(batches: Batches, tree_col: str, path_cols: list[str]) -> Batches:
    """Add ``parent_rows`` and path columns that concatenate ``<name>_left`` or ``<name>_right`` from the root down."""
    for table in rebatch_by_tree(batches, tree_col):
        nodes, forest = get_reachable_nodes(table, tree_col)
        n_rows = nodes["n_rows"].to_numpy()
        parent_rows = forest.inherit(
            np.full(len(nodes), -1), n_rows, n_rows, lambda _, step: step
        )
        path_arrays = {}
        for name in path_cols:
            cols = [f"{name}_left", f"{name}_right"]
            paths = forest.inherit(
                np.full(len(nodes), "", dtype=object),
                *(nodes[col].to_numpy() for col in cols),
            )
            nodes, path_arrays[name] = nodes.drop_columns(cols), pa.array(
                paths, pa.string()
            )
        yield from _with_columns(
            nodes,
            parent_rows=pa.array(parent_rows, mask=parent_rows < 0),
            **path_arrays,
        )


def add_prune_alphas(batches: Batches, tree_col: str) -> Batches:
    """Add ``depth``, ``prune_alpha`` and ``parent_alpha``, using each node's ``weight`` and ``cost``."""
    for table in rebatch_by_tree(batches, tree_col):
        nodes, forest = get_reachable_nodes(table, tree_col)
        cost = nodes["cost"].to_numpy()
        weight = nodes["weight"].to_numpy()
        zeros = np.zeros(len(nodes), dtype=np.int32)
        ones = np.ones(len(nodes), dtype=np.int32)
        root_weight = forest.inherit(weight, zeros, zeros)
        alpha = forest.collapse_alphas(
            (cost - cost[forest.left] - cost[forest.right]) / root_weight
        )
        parent_alpha = forest.least_above(alpha)
        depth = forest.inherit(zeros, ones, ones)
        yield from _with_columns(
            nodes,
            depth=depth,
            prune_alpha=np.minimum(alpha, parent_alpha),
            parent_alpha=parent_alpha,
        )


def compute_top_tree_alphas(nodes: pa.Table, alphas: Sequence[float]) -> pa.Table:
    """Find the smallest alpha at which each upper node of one tree has zero surplus (gain net of the alpha penalty).

    The subtrees below supply their precomputed surplus.
    """
    alphas = np.array(alphas, dtype=float)
    collapse_alphas = np.full(len(nodes), np.inf)
    child_surplus = {}
    paths = nodes["node_path"].to_pylist()
    for i in sorted(range(len(paths)), key=paths.__getitem__, reverse=True):
        path = paths[i]
        surplus = nodes["surplus"][i].as_py()
        if surplus is None:
            surplus = np.maximum(
                nodes["gain"][i].as_py()
                - alphas * ALPHA_MARGIN
                + child_surplus.pop(path, 0),
                0,
            )
            collapse_alphas[i] = alphas[surplus == 0].min(initial=np.inf)
        child_surplus[path[:-1]] = np.add(child_surplus.get(path[:-1], 0), surplus)
    return nodes.select(["sample", "setting", "node_path"]).append_column(
        "fall_alpha", pa.array(collapse_alphas)
    )


def prune_band(fragments: pa.Table, tree_col: str) -> pa.Table:
    """Compute pruning alphas within fragments of one large tree, given the unmerged groups of ``splits`` below.

    A fragment spans a few levels below its ``anchor``. Returns the nodes with their alphas, followed by
    each fragment's own unmerged groups.
    """
    nodes, groups = (
        fragments.filter(predicate(fragments["splits"]))
        for predicate in (pc.is_null, pc.is_valid)
    )
    paths = nodes["node_path"].to_pylist() + groups["node_path"].unique().to_pylist()
    path_to_idx = {path: i for i, path in enumerate(paths)}
    forest = Forest(
        *(
            np.array([path_to_idx.get(path + side, -1) for path in paths])
            for side in "LR"
        )
    )
    heaps = defaultdict(list)
    for path, gain, n_splits in zip(
        *(groups[name].to_pylist() for name in ("node_path", "gain", "splits"))
    ):
        if n_splits:
            heapq.heappush(heaps[path_to_idx[path]], (-gain / n_splits, gain, n_splits))
    alpha = forest.collapse_alphas(
        np.pad(nodes["gain"].to_numpy(), (0, len(paths) - len(nodes))), heaps
    )
    parent_alpha = forest.least_above(alpha)
    rows = list(
        zip(
            nodes["anchor"].to_pylist(),
            paths,
            np.minimum(alpha, parent_alpha),
            parent_alpha,
            repeat(None),
            repeat(None),
        )
    )
    for root in forest.roots.tolist():
        # Emit an empty sentinel group so the parent band sees this child even if it is a leaf.
        unmerged_groups = [(0.0, 0.0, 0), *heaps[root]]
        rows += [
            (paths[root], paths[root], None, None, gain, n_splits)
            for _, gain, n_splits in unmerged_groups
        ]
    names = ("anchor", "node_path", "prune_alpha", "parent_alpha", "gain", "splits")
    return pa.table(
        {
            tree_col: pa.repeat(fragments[tree_col][0], len(rows)),
            **dict(zip(names, zip(*rows))),
        }
    )


def find_leaves(
    batches: Iterator[pa.StructArray], nodes: pa.Table
) -> Iterator[pa.Array]:
    """For each row of predictors, find the index in ``nodes`` of the leaf it reaches in each tree."""
    forest = Forest.from_links(nodes)
    predictor, lower, upper = (
        nodes[name].fill_null(0).to_numpy()
        for name in ("predictor", "above", "at_most")
    )
    conditions = predictor, np.nextafter(lower, np.inf), upper
    for batch in batches:
        values = np.array(
            [column.fill_null(0).to_numpy() for column in batch.flatten()],
            dtype=np.float64,
        )
        leaves = np.array(
            [forest.descend(values, root, *conditions) for root in forest.roots],
            dtype=np.int32,
        )
        yield pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(forest.roots),
            leaves.T.ravel(),
        )
