"""Evaluate stored trees on labelled rows and use them to score prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coppice.functions.literals import custom_order_key
from coppice.functions.nodes import IS_LEAF, PREDICTION, SCORE
from coppice.operators.fitting import evaluate_leaves
from coppice.operators.metrics import (
    CONFUSION_CELLS,
    area_under_roc,
    confusion_cell_exprs,
    with_rate_metrics,
)
from coppice.operators.relational import aggregate, extend, with_running_totals
from coppice.operators.routing import Scorer, precall_scorer
from coppice.operators.structure import with_node_paths
from coppice.settings import OFFICIAL_MODELS
from coppice.sources.scratch import materialize
from coppice.spec import CALLS, LABEL, DataSpec


def count_per_leaf(
    rows: DataFrame, nodes: DataFrame, spec: DataSpec = CALLS
) -> DataFrame:
    """Count rows by class for each leaf that at least one row reaches.

    Training counts are in ``train_no`` and ``train_yes``, test counts in ``held_no`` and ``held_yes``.
    """
    count_exprs = [
        f"count_if(side = '{side}' AND {LABEL} = '{label}') AS {prefix}_{label}"
        for prefix, side in (("train", "train"), ("held", "test"))
        for label in ("no", "yes")
    ]
    return aggregate(
        Scorer(nodes, spec).score(rows, ["side", LABEL]), ["leaf_id"], *count_exprs
    )


def evaluate_stored_trees(
    rows: DataFrame, nodes: DataFrame, spec: DataSpec = CALLS
) -> DataFrame:
    """Compute test metrics, training accuracy and size for each stored tree. ``rows`` must have a ``side`` column."""
    leaves = (
        with_node_paths(nodes, "model_name")
        .where(IS_LEAF)
        .selectExpr(
            "model_name",
            "node_id AS leaf_id",
            "depth",
            f"{SCORE} AS score",
            f"{PREDICTION} AS y_pred",
        )
    )
    leaf_counts = leaves.join(
        count_per_leaf(rows, nodes, spec), "leaf_id", "left"
    ).fillna(0)
    return evaluate_leaves(leaf_counts, ["model_name"], most_scores=nodes.count())


def evaluate_per_group(
    rows: DataFrame, nodes: DataFrame, group_col: str, spec: DataSpec = CALLS
) -> DataFrame:
    """Compute metrics for each stored tree within each group; ``is_best`` marks the group's highest F1."""
    keys = [group_col, "model_name"]
    scored = Scorer(nodes, spec).score(
        extend(rows, yes_rows=f"int({LABEL} = 'yes')"), [group_col, "yes_rows"]
    )
    counts = aggregate(
        scored,
        [*keys, "score", "y_pred"],
        "sum(yes_rows) AS yes_rows",
        "sum(1 - yes_rows) AS no_rows",
    )
    confusion = counts.selectExpr(
        "*", *confusion_cell_exprs("y_pred", "no_rows", "yes_rows")
    )
    window = f"PARTITION BY {group_col} ORDER BY f1_score DESC, {custom_order_key('model_name', OFFICIAL_MODELS)}"
    return extend(
        with_rate_metrics(
            area_under_roc(
                confusion,
                keys,
                dict.fromkeys(CONFUSION_CELLS, "sum"),
                most_scores=nodes.count(),
            )
        ),
        n_rows="no_rows + yes_rows",
        is_best=f"row_number() OVER ({window}) = 1",
    )


def build_call_list(prospects: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return prospects predicted positive by a single pre-call tree, ranked per branch by descending score."""
    scored = precall_scorer(nodes).score(prospects, ["prospect_id", "branch_id"])
    positives = extend(
        scored.where("y_pred = 1").drop("model_name", "y_pred").distinct(),
        priority="-score",
    )
    ranked = with_running_totals(
        positives, ["branch_id"], ["priority", "prospect_id"], {"calls": "1"}
    )
    rules = with_node_paths(nodes, "model_name", with_rules=True).where(
        f"{IS_LEAF} AND {PREDICTION} = 1"
    )
    return ranked.join(
        materialize(rules.selectExpr("node_id AS leaf_id", "rule_text")), "leaf_id"
    ).selectExpr(
        "prospect_id",
        "branch_id",
        "calls_before + 1 AS call_order",
        "leaf_id",
        "score",
        "rule_text",
    )
