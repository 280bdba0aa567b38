"""Check that subtree-growing tasks use little memory beyond their input rows and output nodes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from coppice.kernels import local_search
from coppice.kernels.blocks import encode
from coppice.kernels.subtree import grow_subtrees

TREE_CONFIG = {
    "criterion": "gini",
    "max_depth": None,
    "min_samples_split": 2,
    "min_samples_leaf": 1,
    "dropped": [],
    "no_weight": 1.0,
    "yes_weight": 1.0,
    "root_weight": 1.0,
    "alphas": [],
    "sample": 0,
    "setting": 0,
    "node_path": "root",
    "depth": 0,
    "parent_rows": 0,
}


def make_data_block(n_rows: int) -> bytes:
    """Encode 2 categorical features, 14 numeric features and a label correlated with one feature of each type."""
    rng = np.random.default_rng(0)
    columns = [
        rng.integers(0, cardinality, n_rows, dtype=np.int8)
        for cardinality in (3, 5, *[100] * 14)
    ]
    return encode(
        [*columns, rng.integers(0, 120, n_rows) < columns[2] + 10 * columns[0]]
    )


def grow(train_block: bytes, *held: bytes, **overrides) -> tuple[pa.Table, int]:
    """Grow a subtree and return its nodes sorted by path, along with peak memory usage in bytes."""
    blocks = pa.table(
        {"held": [False, *[True] * len(held)], "payload": [train_block, *held]}
    )
    tracemalloc.start()
    try:
        nodes = grow_subtrees(
            blocks, pa.Table.from_pylist([{**TREE_CONFIG, **overrides}]), 2
        )
        return nodes.sort_by("node_path"), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_split_search_memory_per_row_is_bounded():
    assert grow(make_data_block(400_000), max_depth=6)[1] < 150 * 400_000


@pytest.mark.parametrize("small_rows, batch_rows", [(1, 1), (40, 100), (300, 5000)])
@pytest.mark.parametrize(
    "changes", [{}, {"criterion": "entropy", "max_depth": 7, "min_samples_leaf": 4}]
)
def test_tree_is_independent_of_batch_size(
    monkeypatch, small_rows, batch_rows, changes
):
    expected, _ = grow(make_data_block(1000), make_data_block(300), **changes)
    monkeypatch.setattr(local_search, "SMALL_ROWS", small_rows)
    monkeypatch.setattr(local_search, "BATCH_ROWS", batch_rows)
    assert grow(make_data_block(1000), make_data_block(300), **changes)[0].equals(
        expected
    )


def test_additional_alphas_add_little_memory_overhead():
    train_block = make_data_block(10_000)
    alphas = np.geomspace(0.01, 100, 400).tolist()
    (base_nodes, base_peak), (nodes, peak) = grow(
        train_block, alphas=alphas[::100]
    ), grow(train_block, alphas=alphas)
    assert nodes["surplus"][0].as_py()[::100] == base_nodes["surplus"][0].as_py()
    assert peak < 1.2 * base_peak


def test_memory_per_held_out_row_is_bounded():
    nodes, peak = grow(
        make_data_block(2000), *[make_data_block(2000)] * 150, max_depth=4
    )
    assert nodes["held_yes"].to_pylist() == [
        150 * n_rows for n_rows in nodes["yes_rows"].to_pylist()
    ]
    assert nodes["held_no"].to_pylist() == [
        150 * n_rows for n_rows in nodes["no_rows"].to_pylist()
    ]
    assert peak < 60 * 300_000
