"""Pruning of archived trees matches the minimum-cost subtree found by the recursive reference implementation."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from coppice.operators import pruning
from coppice.operators.pruning import with_prune_alphas
from coppice.operators.structure import with_node_paths
from coppice.queries import archive
from coppice.settings import ALPHAS
from coppice.sources.scratch import materialize
from coppice.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, limits, records, read_records


@pytest.fixture(scope="module")
def stored(awkward_dir):
    return list(brute_force.iter_stored_trees(read_records(awkward_dir, "tree_nodes")))


def test_each_split_is_pruned_exactly_at_its_alpha(spark, awkward_dir, stored):
    alphas_by_id = {
        row["node_id"]: row["prune_alpha"]
        for row in records(archive.prune_alphas(spark, awkward_dir))
    }
    for root, tree, node_ids in stored:
        alphas_by_path = {
            node.path: alphas_by_id.pop(node_ids[node.path])
            for node in tree.walk()
            if node.children
        }
        for alpha in {1e-12} | {
            value * factor
            for value in alphas_by_path.values()
            if value
            for factor in (1 - 1e-7, 1 + 1e-7)
        }:
            splits = {
                node.path
                for node in brute_force.prune(tree, root["criterion"], alpha).walk()
                if node.children
            }
            assert splits == {
                path for path, value in alphas_by_path.items() if value > alpha
            }
    assert not alphas_by_id


def test_alphas_are_unchanged_when_tree_exceeds_task_limit(spark, awkward_dir):
    nodes_df = read_table(spark, awkward_dir, "tree_nodes")
    with limits(spark, tree_nodes=130):
        actual = records(with_prune_alphas(nodes_df, "tree_id"))
    assert_same_rows(actual, records(with_prune_alphas(nodes_df, "tree_id")))


def test_alphas_are_unchanged_with_per_level_fallback(spark, small_dir, monkeypatch):
    node_paths_df = with_node_paths(
        read_table(spark, small_dir, "live_nodes"), "model_name"
    )
    nodes_df = materialize(node_paths_df.where("depth <= 8"))
    calls = []
    alphas_of_level = pruning._alphas_of_level
    monkeypatch.setattr(
        pruning,
        "_alphas_of_level",
        lambda *args: calls.append(1) or alphas_of_level(*args),
    )
    with limits(spark, tree_nodes=15):
        actual = records(with_prune_alphas(nodes_df, "model_name"))
    assert calls
    assert_same_rows(actual, records(with_prune_alphas(nodes_df, "model_name")))


def test_pruned_tree_sizes_match_brute_force_across_alpha_grid(
    spark, awkward_dir, stored
):
    expected = []
    for root, tree, _ in stored:
        for order, alpha in enumerate(ALPHAS):
            sizes = brute_force.prune(tree, root["criterion"], alpha).sizes()
            reduction = 1 - sizes["leaves"] / tree.sizes()["leaves"]
            expected.append(
                {
                    "tree_id": root["tree_id"],
                    "candidate_order": order,
                    "ccp_alpha": alpha,
                    **sizes,
                    "leaf_reduction": reduction,
                }
            )
    assert_same_rows(records(archive.pruned_tree_sizes(spark, awkward_dir)), expected)


@pytest.mark.parametrize(
    "tables, most",
    [("medium_dir", 40), ("awkward_dir", 40), ("awkward_dir", 6), ("awkward_dir", 2)],
)
def test_alpha_path_sample(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    positive_alphas = defaultdict(list)
    for row in records(
        archive.prune_alphas(spark, data_dir)
        .where("prune_alpha > 0")
        .orderBy("prune_alpha")
    ):
        positive_alphas[row["tree_id"]].append(row["prune_alpha"])
    expected = []
    for tree_id in {node["tree_id"] for node in read_records(data_dir, "tree_nodes")}:
        alphas = positive_alphas[tree_id]
        path = [
            alpha
            for prev_alpha, alpha in zip([0.0, *alphas], alphas)
            if alpha - prev_alpha > 1e-9 * alpha
        ]
        path = path[:-1] if len(path) > 1 else path
        if len(path) >= most:
            path = [
                path[round(Fraction(i * (len(path) - 1), max(most - 2, 1)))]
                for i in range(most - 1)
            ]
        expected += [
            {"tree_id": tree_id, "candidate_order": order, "ccp_alpha": alpha}
            for order, alpha in enumerate([0.0, *path])
        ]
    assert_same_rows(
        records(archive.alpha_path_sample(spark, data_dir, most)), expected
    )


def test_alpha_path_sample_requires_at_least_two_candidates(spark, small_dir):
    with pytest.raises(ValueError, match="two candidates"):
        archive.alpha_path_sample(spark, small_dir, most=1)
