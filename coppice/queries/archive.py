"""Jobs that truncate, prune and explain archived trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import cuts, drawing, explain, pruning
from coppice.operators.structure import with_node_paths, get_top_nodes_with_paths
from coppice.settings import ALPHAS, SEARCH_SPACE, grid_candidates
from coppice.sources.scratch import materialize
from coppice.sources.tables import read_table
from coppice.spec import CALLS

TREE = "tree_id"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def _load_nodes_with_paths(
    spark: SparkSession, data_dir: str, with_rules: bool = False
) -> DataFrame:
    return with_node_paths(_nodes(spark, data_dir), TREE, with_rules)


def truncated_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's size when truncated at every depth and split limit in the search grid."""
    candidates = grid_candidates({**SEARCH_SPACE, "min_samples_leaf": (1,)})
    return cuts.compute_truncated_sizes(
        _load_nodes_with_paths(spark, data_dir), TREE, candidates
    )


def prune_alphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost-complexity alpha at which each split is pruned."""
    return pruning.compute_split_alphas(_nodes(spark, data_dir), TREE)


def pruned_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much pruning shrinks each tree at every value in the fixed alpha grid."""
    return pruning.compute_pruned_sizes(_nodes(spark, data_dir), TREE, ALPHAS)


def alpha_path_sample(
    spark: SparkSession, data_dir: str, most: int = len(ALPHAS)
) -> DataFrame:
    """Sample up to ``most`` evenly spaced candidate alphas from each tree's pruning path."""
    return pruning.sample_alpha_paths(_nodes(spark, data_dir), TREE, most)


def tree_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and root split of each tree."""
    return explain.describe_trees(_load_nodes_with_paths(spark, data_dir), TREE)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all encoded features by their share of each tree's impurity decrease."""
    return explain.rank_features(
        _load_nodes_with_paths(spark, data_dir),
        TREE,
        [feature.name for feature in CALLS.features],
    )


def early_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three levels of splits in each tree in human-readable form."""
    return explain.top_splits(
        get_top_nodes_with_paths(_nodes(spark, data_dir), TREE, max_depth=2), TREE
    )


def tree_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the top levels of each tree as an indented outline."""
    return explain.outline(_load_nodes_with_paths(spark, data_dir), TREE)


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rule, support and purity of every leaf."""
    return explain.rules_of_leaves(
        _load_nodes_with_paths(spark, data_dir, with_rules=True), TREE
    )


def representative_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two well-supported, reasonably short rules per tree and predicted class."""
    nodes_with_paths = materialize(_load_nodes_with_paths(spark, data_dir))
    selected_rules = explain.pick_rules(
        explain.rules_of_leaves(nodes_with_paths, TREE), TREE
    )
    return explain.with_rule_text(selected_rules, nodes_with_paths, TREE).select(
        TREE, *explain.RULE_COLUMNS
    )


def tree_graphviz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each full tree as lines of Graphviz source for detailed inspection."""
    return drawing.graphviz_lines(_load_nodes_with_paths(spark, data_dir), TREE)


def tree_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node coordinates for plotting the shape of trees too large to label."""
    return drawing.layout(_load_nodes_with_paths(spark, data_dir), TREE)
