"""Jobs that score data with the live (deployed) trees, without retraining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import explain, scoring
from coppice.operators.metrics import CONFUSION_CELLS, TREE_SIZE_METRICS, TEST_METRICS
from coppice.operators.routing import Scorer
from coppice.operators.selection import FOLD_METRICS
from coppice.operators.structure import with_node_paths
from coppice.queries.inputs import (
    load_held_out_contacts,
    load_contacts_with_split,
    load_live_trees,
    load_precall_tree,
    valid_contacts,
)
from coppice.sources.tables import read_table

TREE = "model_name"


def score_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf, score and prediction for each valid contact and live tree."""
    return Scorer(load_live_trees(spark, data_dir)).score(
        valid_contacts(spark, data_dir), ["row_id"]
    )


def evaluate_live_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test metrics, size and training accuracy of each live tree."""
    return scoring.evaluate_stored_trees(
        load_contacts_with_split(spark, data_dir), load_live_trees(spark, data_dir)
    ).select(
        TREE,
        *CONFUSION_CELLS,
        *TEST_METRICS,
        "train_accuracy",
        "accuracy_gap",
        *TREE_SIZE_METRICS,
    )


def branch_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live tree's metrics per ``branch_id`` and flag the best model for each branch."""
    return scoring.evaluate_per_group(
        valid_contacts(spark, data_dir), load_live_trees(spark, data_dir), "branch_id"
    ).select("branch_id", TREE, "n_rows", "yes_rows", *FOLD_METRICS.values(), "is_best")


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live trees' representative rules on the test set."""
    trees = load_live_trees(spark, data_dir)
    rules = explain.pick_rules(
        explain.rules_of_leaves(with_node_paths(trees, TREE, with_rules=True), TREE),
        TREE,
    )
    test_leaf_counts = scoring.count_per_leaf(
        load_held_out_contacts(spark, data_dir), trees
    )
    return explain.audit_rules(
        rules.select(TREE, *explain.RULE_COLUMNS).drop("depth"), test_leaf_counts
    )


def precall_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked list of prospects to call for each branch, with the rule that selected each prospect."""
    return scoring.build_call_list(
        read_table(spark, data_dir, "prospects"), load_precall_tree(spark, data_dir)
    )
