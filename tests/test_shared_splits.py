"""A task searches shared splits once and skips leaf histograms without changing the resulting trees."""

from __future__ import annotations

import pyarrow as pa
import pytest

from coppice.kernels import local_search
from coppice.kernels.subtree import grow_subtrees
from tests.test_task_memory import TREE_CONFIG, make_data_block


def grow(n_rows: int, *config_groups: list[dict]) -> pa.Table:
    """Grow the trees in each config group together and return all nodes, sorted by setting and path."""
    blocks = pa.table(
        {
            "held": [False, True],
            "payload": [make_data_block(n_rows), make_data_block(n_rows // 3)],
        }
    )
    nodes = pa.concat_tables(
        grow_subtrees(blocks, pa.Table.from_pylist(configs), 2)
        for configs in config_groups
    )
    return nodes.sort_by([("setting", "ascending"), ("node_path", "ascending")])


def make_leaf_size_configs(
    leaf_sizes: list[int], first: int = 0, **overrides
) -> list[dict]:
    return [
        {**TREE_CONFIG, **overrides, "setting": i, "min_samples_leaf": size}
        for i, size in enumerate(leaf_sizes, first)
    ]


@pytest.mark.parametrize(
    "constants", [{}, {"SMALL_ROWS": 40, "BATCH_ROWS": 100}, {"TIE_TOLERANCE": 0.01}]
)
@pytest.mark.parametrize(
    "changes",
    [
        {"criterion": "entropy", "alphas": [0.5, 2.0]},
        {"max_depth": 9, "depth": 2, "min_samples_split": 15},
        {"yes_weight": 3.0, "dropped": [2]},
    ],
)
def test_trees_grown_together_match_trees_grown_separately(
    monkeypatch, constants, changes
):
    for name, value in constants.items():
        monkeypatch.setattr(local_search, name, value)
    configs = make_leaf_size_configs(
        [5, 1, 2, 2, 20, 300, 900], **changes
    ) + make_leaf_size_configs([3, 10], first=7)
    assert grow(1000, configs).equals(grow(1000, *([config] for config in configs)))


@pytest.mark.parametrize("n_rows", [3000, 20_000])
def test_skips_histograms_for_leaves_at_max_depth(monkeypatch, n_rows):
    for name in ("count", "count_in"):
        monkeypatch.setattr(
            local_search.BinnedRows, name, lambda *_: pytest.fail("A leaf was counted")
        )
    assert grow(n_rows, make_leaf_size_configs([1], max_depth=1))[
        "node_path"
    ].to_pylist() == ["root", "rootL", "rootR"]


@pytest.mark.parametrize("max_depth", [2, 3, 4, 5])
@pytest.mark.parametrize("small_rows", [20, 60, 150, 300])
def test_pending_small_nodes_are_processed_when_large_node_search_ends(
    monkeypatch, max_depth, small_rows
):
    expected = grow(1000, make_leaf_size_configs([1], max_depth=max_depth))
    monkeypatch.setattr(local_search, "SMALL_ROWS", small_rows)
    assert grow(1000, make_leaf_size_configs([1], max_depth=max_depth)).equals(expected)


def test_shared_splits_are_searched_once(monkeypatch):
    searched_row_counts = []
    original_best_splits = local_search._best_splits

    def best_splits_spy(cells, rules, nodes, slots, totals, keys, counts):
        searched_row_counts.append(local_search.unpack_counts(totals)[0].sum())
        return original_best_splits(cells, rules, nodes, slots, totals, keys, counts)

    monkeypatch.setattr(local_search, "_best_splits", best_splits_spy)
    configs = make_leaf_size_configs([1, 2, 5, 10], max_depth=6)
    grow(20_000, configs[:1])
    single_tree_row_count = sum(searched_row_counts)
    searched_row_counts.clear()
    grow(20_000, configs)
    assert sum(searched_row_counts) < 2 * single_tree_row_count
