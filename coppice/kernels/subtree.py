"""Grow the subtrees below a node whose rows fit in one task, and return them as rows of the node table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa

from coppice.kernels.arrays import chunk_slices
from coppice.kernels.blocks import Columns, decode
from coppice.kernels.forest import Forest
from coppice.kernels.local_search import (
    BinnedRows,
    LocalSearch,
    TreeParams,
    Splits,
    unpack_counts,
)

MAX_INT64 = 2**63 - 1
HELD_OUT_ROWS_PER_BATCH = 16_384
ALPHAS_PER_BATCH = 4

NODE_SCHEMA = pa.schema(
    {
        "sample": pa.int64(),
        "setting": pa.int32(),
        "no_weight": pa.float64(),
        "yes_weight": pa.float64(),
        "anchor": pa.string(),
        "node_path": pa.string(),
        "predictor": pa.int64(),
        "low": pa.int64(),
        "threshold": pa.float64(),
        "no_rows": pa.int64(),
        "yes_rows": pa.int64(),
        "held_no": pa.int64(),
        "held_yes": pa.int64(),
        "parent_rows": pa.int64(),
        "prune_alpha": pa.float64(),
        "parent_alpha": pa.float64(),
        "surplus": pa.list_(pa.float64()),
    }
)


def grow_subtrees(blocks: pa.Table, trees: pa.Table, n_categories: int) -> pa.Table:
    """Grow a subtree from one node's blocks for every tree in ``trees`` that contains the node."""
    is_held_out = blocks["held"].to_numpy()
    train, held_out = (
        decode(compress(blocks["payload"], mask))
        for mask in (~is_held_out, is_held_out)
    )
    cells = BinnedRows(train, n_categories)
    groups = defaultdict(list)
    for tree in sorted(trees.to_pylist(), key=lambda tree: tree["min_samples_leaf"]):
        shared_params = _get_tree_params(tree)._replace(
            min_samples_leaf=1, dropped=tuple(tree["dropped"])
        )
        groups[shared_params, tree["depth"]].append(tree)
    return pa.concat_tables(
        [
            nodes
            for group in groups.values()
            for nodes in _grow_leaf_size_variants(cells, held_out, group)
        ]
    )


def _get_tree_params(tree: dict) -> TreeParams:
    return TreeParams(*(tree[name] for name in TreeParams._fields))


def _grow_leaf_size_variants(
    cells: BinnedRows, held_out: Columns, trees: list[dict]
) -> Iterator[pa.Table]:
    """Yield a node table per tree. The trees must differ only in ``min_samples_leaf``, in ascending order."""
    search = LocalSearch(cells, _get_tree_params(trees[0]), trees[0]["depth"])
    search.run()
    held_out_nodes = np.zeros(len(held_out[-1]) if held_out else 0, dtype=np.int32)
    for tree in trees:
        if tree["min_samples_leaf"] > search.rules.min_samples_leaf:
            held_out_nodes = search.raise_leaf_size(tree["min_samples_leaf"]).take(
                held_out_nodes
            )
        yield _build_node_table(search, held_out, held_out_nodes, tree)


def _build_node_table(
    search: LocalSearch, held_out: Columns, held_out_nodes: np.ndarray, tree: dict
) -> pa.Table:
    cells = search.cells
    rules = search.rules
    splits = search.splits
    totals = splits.totals(cells.total)
    forest = splits.forest()
    n_rows, yes_rows = unpack_counts(totals)
    predictor, low, high, threshold = map(splits.per_node, _tests(cells, splits))
    held_out_no, held_out_yes = _count_held_out_rows(
        forest, held_out, held_out_nodes, predictor, low, high
    ).T
    columns = {
        **{
            name: np.full(len(totals), tree[name])
            for name in ("sample", "setting", "no_weight", "yes_weight")
        },
        "anchor": pa.repeat(tree["node_path"], len(totals)),
        "node_path": forest.paths(tree["node_path"]),
        "predictor": pa.array(predictor, mask=predictor < 0),
        "low": low,
        "threshold": threshold,
        "no_rows": n_rows - yes_rows,
        "yes_rows": yes_rows,
        "held_no": held_out_no,
        "held_yes": held_out_yes,
        "parent_rows": np.append(
            tree["parent_rows"], np.repeat(n_rows[splits.node], 2)
        ),
        **_pruning_columns(
            forest, rules.cost(totals) / tree["root_weight"], np.array(tree["alphas"])
        ),
    }
    return pa.Table.from_pydict(columns, NODE_SCHEMA)


def _count_held_out_rows(
    forest: Forest,
    held_out: Columns,
    held_out_nodes: np.ndarray,
    *conditions: np.ndarray,
) -> np.ndarray:
    """Advance ``held_out_nodes`` to the leaves in place and return held-out (negative, positive) counts per node."""
    leaf_label_keys = np.zeros(len(held_out_nodes), dtype=np.int64)
    for chunk in chunk_slices(len(leaf_label_keys), HELD_OUT_ROWS_PER_BATCH):
        values = np.array([column[chunk] for column in held_out], dtype=np.int64)
        held_out_nodes[chunk] = forest.descend(
            values, held_out_nodes[chunk], *conditions
        )
        leaf_label_keys[chunk] = 2 * held_out_nodes[chunk] + values[-1]
    return forest.roll_up(
        np.bincount(leaf_label_keys, minlength=2 * len(forest.left)).reshape(-1, 2)
    )


def _tests(cells: BinnedRows, splits: Splits) -> tuple[np.ndarray, ...]:
    """Return each split's predictor, the inclusive bounds of the values routed right, and its threshold."""
    is_cat = splits.cell < cells.n_levels
    value = cells.value[splits.cell]
    next_value = cells.value[splits.next_cell]
    # Floor of the mean of two integers, computed without overflow.
    midpoint = (value & next_value) + ((value ^ next_value) >> 1)
    low = np.where(is_cat, value, midpoint + 1)
    high = np.where(is_cat, value, MAX_INT64)
    return (
        cells.predictor[splits.cell],
        low,
        high,
        midpoint + 0.5 * ((value ^ next_value) & 1),
    )


def _pruning_columns(forest: Forest, cost: np.ndarray, alphas: np.ndarray) -> dict:
    """Compute each node's pruning alphas within this subtree and, for the root only, the surplus per alpha."""
    gain = cost - cost[forest.left] - cost[forest.right]
    n_alphas_unpruned = np.zeros(len(cost), dtype=np.int64)
    root_surplus = np.zeros(len(alphas))
    for chunk in chunk_slices(len(alphas), ALPHAS_PER_BATCH):
        surplus = forest.surplus(gain, alphas[chunk])
        n_alphas_unpruned += np.count_nonzero(surplus, axis=1)
        root_surplus[chunk] = surplus[0]
    alpha = np.append(alphas, np.inf)[n_alphas_unpruned]
    parent_alpha = forest.least_above(alpha)
    offsets = np.minimum(np.arange(len(cost) + 1), 1) * len(alphas)
    return {
        "prune_alpha": np.minimum(alpha, parent_alpha),
        "parent_alpha": parent_alpha,
        "surplus": pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), root_surplus
        ),
    }
