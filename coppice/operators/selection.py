"""Summarise cross-validation scores and select the best candidates for many hyperparameter searches at once.

The ranking functions expect one row per candidate, with ``run_id`` identifying its search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coppice.functions.json_values import as_number, member, parse_document
from coppice.functions.literals import custom_order_key
from coppice.functions.rates import descending_score_key
from coppice.operators.relational import (
    aggregate,
    extend,
    first_by,
    with_running_totals,
)
from coppice.settings import CRITERIA, FOLDS
from coppice.sources.scratch import materialize

# Metric name used in summaries -> column name in the per-fold scores.
FOLD_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
    "roc_auc": "roc_auc",
}
STATISTICS = [
    f"{statistic}_{name}" for name in FOLD_METRICS for statistic in ("mean", "std")
]
BEST_SCORES_FIRST = [
    descending_score_key("mean_f1"),
    descending_score_key("mean_recall"),
]


def filter_valid_folds(fold_scores: DataFrame) -> DataFrame:
    """Keep folds whose six scores are all in [0, 1], deduplicated by candidate and fold."""
    in_range = " AND ".join(
        f"{name} BETWEEN 0 AND 1" for name in (*FOLD_METRICS.values(), "train_f1")
    )
    return fold_scores.where(in_range).dropDuplicates(["candidate_id", "fold"])


def summarise_folds(scores: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Compute each metric's mean and population standard deviation, plus ``f1_<fold>``, per ``candidate_id``."""
    stat_exprs = []
    for name, column in FOLD_METRICS.items():
        stat_exprs.append(f"avg({column}) AS mean_{name}")
        stat_exprs.append(
            f"IF(stddev_pop({column}) < 1e-12, 0D, stddev_pop({column})) AS std_{name}"
        )
    return aggregate(
        scores,
        ["candidate_id"],
        "int(count(*)) AS cv_folds",
        *stat_exprs,
        "1 - avg(accuracy) AS cv_error_rate",
        "avg(train_f1) - avg(f1_score) AS train_cv_f1_gap",
        *(
            f"max(IF(fold = {fold}, f1_score, NULL)) AS f1_{fold}"
            for fold in range(folds)
        ),
    )


def _nulls_last(column: str) -> list[str]:
    return [f"{column} IS NULL", column]


def rank_grid(candidates: DataFrame, max_candidates: int | None = None) -> DataFrame:
    """Add ``f1_rank``, ``list_position`` (ordered by rank, then by tree size limits) and ``selected``.

    Candidates with equal mean F1 share a rank, and null means sort last. The rank-1 candidate with the
    lowest ``candidate_order`` is selected. ``max_candidates`` is a known upper bound on candidates per search.
    """
    keyed = extend(
        candidates,
        f1_key=f"coalesce({descending_score_key('mean_f1')}, 1)",
        is_unlimited="max_depth IS NULL",
    )
    order_by = [
        "f1_key",
        "is_unlimited",
        "max_depth",
        "min_samples_split",
        "min_samples_leaf",
        "candidate_id",
    ]
    ordered = with_running_totals(
        keyed, ["run_id"], order_by, {"listed": "1"}, max_candidates
    )
    ranks = aggregate(
        ordered,
        ["run_id", "f1_key"],
        "int(min(listed_before)) + 1 AS f1_rank",
        "min(struct(candidate_order, candidate_id)).candidate_id AS earliest",
    )
    return ordered.join(
        ranks if max_candidates else materialize(ranks), ["run_id", "f1_key"]
    ).selectExpr(
        *candidates.columns,
        "f1_rank",
        "int(listed_before) + 1 AS list_position",
        "f1_rank = 1 AND candidate_id = earliest AS selected",
    )


def choose_pruning(candidates: DataFrame) -> DataFrame:
    """Return the best candidate with a positive alpha per run and criterion; ``selected`` marks the best criterion.

    Candidates are ranked by highest F1, then highest recall, then smallest tree.
    """
    sort_keys = [*BEST_SCORES_FIRST, *_nulls_last("leaves"), *_nulls_last("nodes")]
    eligible = candidates.where("ccp_alpha > 0 AND ccp_alpha < double('inf')")
    best_candidates = first_by(
        eligible, ["run_id", "criterion"], [*sort_keys, "ccp_alpha", "candidate_id"]
    )
    order_by = ", ".join([*sort_keys, custom_order_key("criterion", CRITERIA)])
    return extend(
        best_candidates,
        selected=f"row_number() OVER (PARTITION BY run_id ORDER BY {order_by}) = 1",
    )


def choose_class_weight(candidates: DataFrame) -> DataFrame:
    """Return each run's best candidate by highest F1, then highest recall, then lowest ``candidate_order``."""
    return first_by(
        candidates, ["run_id"], [*BEST_SCORES_FIRST, "candidate_order", "candidate_id"]
    )


def with_list_position(selected: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each selected candidate's zero-based position within its run; ``candidate_order`` may have gaps."""
    sort_key = "struct(candidate_order, candidate_id)"
    selected = materialize(selected)
    joined = candidates.join(
        selected.selectExpr("run_id", f"{sort_key} AS winner"), "run_id"
    )
    return selected.join(
        aggregate(
            joined, ["run_id"], f"int(count_if({sort_key} < winner)) AS list_position"
        ),
        "run_id",
    )


def with_weight_label(candidates: DataFrame) -> DataFrame:
    """Add a readable label for the JSON in ``class_weight``, or null if its format is not recognised."""
    yes_weight = f"format_number({as_number(member('weight', '1'))}, '0.{'#' * 30}')"
    label = f"""CASE to_json(weight) WHEN 'null' THEN 'None' WHEN '"balanced"' THEN 'balanced'
                ELSE concat('no=1, yes=', {yes_weight}) END"""
    return extend(
        extend(candidates, weight=parse_document("class_weight")), weight_label=label
    ).drop("weight")
