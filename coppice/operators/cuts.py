"""Truncated and pruned trees as views of a base tree.

A *cut* is a combination of ``max_depth``, ``min_samples_split`` and ``ccp_alpha``. Joined to a node, it
determines whether the node is retained and whether it becomes a leaf, so the trees for any number of
settings are filters on one node table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coppice.functions.literals import literal
from coppice.functions.nodes import IS_LEAF, WEIGHT
from coppice.kernels.forest import ALPHA_MARGIN
from coppice.operators.relational import aggregate
from coppice.settings import TreeSettings

# Row counts and alphas never increase along a path, so checking the parent covers all ancestors.
# An alpha of 0 disables pruning, even for zero-gain splits.
RETAINED_BY_LIMITS = "(depth <= coalesce(max_depth, depth) AND coalesce(parent_rows >= min_samples_split, true))"
IS_LEAF_UNDER_LIMITS = (
    f"({IS_LEAF} OR depth <=> max_depth OR n_rows < min_samples_split)"
)
RETAINED_BY_ALPHA = (
    f"(ccp_alpha = 0 OR parent_alpha > ccp_alpha * {literal(ALPHA_MARGIN)})"
)
IS_LEAF_UNDER_ALPHA = f"({IS_LEAF} OR ccp_alpha > 0 AND prune_alpha <= ccp_alpha * {literal(ALPHA_MARGIN)})"

TREE_SIZE_AGGREGATES = (
    "max(depth) AS depth",
    "count(*) AS leaves",
    "2 * count(*) - 1 AS nodes",
)


def cut_list(cuts: dict[int, TreeSettings]) -> str:
    """Build a SQL array of the indexed settings, to be expanded against each node with ``inline``."""
    records = [
        {
            "candidate_order": index,
            "max_depth": settings.max_depth,
            "min_samples_split": settings.min_samples_split,
            "ccp_alpha": float(settings.ccp_alpha),
        }
        for index, settings in cuts.items()
    ]
    fields = "candidate_order: int, max_depth: int, min_samples_split: int, ccp_alpha: double"
    return f"CAST({literal(records)} AS array<struct<{fields}>>)"


def compute_truncated_sizes(
    nodes: DataFrame, tree_key: str, cuts: Sequence[TreeSettings]
) -> DataFrame:
    """Compute the size and training accuracy of each stored tree under each depth and split limit."""
    candidate_nodes = nodes.selectExpr(
        "*", f"inline({cut_list(dict(enumerate(cuts)))})"
    )
    return aggregate(
        candidate_nodes.where(f"{RETAINED_BY_LIMITS} AND {IS_LEAF_UNDER_LIMITS}"),
        [tree_key, "candidate_order", "max_depth", "min_samples_split"],
        *TREE_SIZE_AGGREGATES,
        f"sum(greatest(weight_no, weight_yes)) / sum({WEIGHT}) AS fit_accuracy",
    )
