"""Root split analysis: score every candidate and find the best split for each tree setting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from coppice.functions.literals import array_of
from coppice.functions.nodes import (
    FEATURE_NAME,
    FEATURE_THRESHOLD,
    entropy_cost,
    gini_cost,
)
from coppice.functions.validity import encode_predictors
from coppice.operators.relational import aggregate, extend
from coppice.operators.split_search import (
    find_best_splits,
    split_candidates,
    with_tree_settings,
    with_split_names,
)
from coppice.settings import TreeSettings
from coppice.spec import CALLS, LABEL, TARGET_MAPPING, DataSpec

_FEATURE_EXPRS = (
    f"{FEATURE_NAME} AS feature_name",
    f"{FEATURE_THRESHOLD} AS threshold",
)
_LEFT_ROWS, _RIGHT_ROWS = (
    f"{side}_no + {side}_yes AS {side}_rows" for side in ("left", "right")
)


def _build_root_candidates(rows: DataFrame, spec: DataSpec) -> DataFrame:
    unpivoted = rows.selectExpr(
        LABEL, f"posexplode({array_of(encode_predictors(spec))}) AS (predictor, value)"
    )
    count_exprs = [
        f"count_if({LABEL} = '{label}') AS {label}_rows" for label in TARGET_MAPPING
    ]
    return split_candidates(
        extend(aggregate(unpivoted, ["predictor", "value"], *count_exprs), node="0L"),
        spec,
    )


def score_root_splits(rows: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Return every root split with two non-empty children, with its post-split Gini impurity and entropy."""
    n_rows = "(left_no + left_yes + right_no + right_yes)"
    impurity_exprs = [
        f"({cost_fn('left_no', 'left_yes')} + {cost_fn('right_no', 'right_yes')}) / {n_rows} AS {name}_after"
        for name, cost_fn in (("gini", gini_cost), ("entropy", entropy_cost))
    ]
    candidates = with_split_names(_build_root_candidates(rows, spec), spec)
    return candidates.selectExpr(
        *_FEATURE_EXPRS,
        _LEFT_ROWS,
        "left_yes",
        _RIGHT_ROWS,
        "right_yes",
        *impurity_exprs,
    )


def choose_root_splits(
    rows: DataFrame, settings: Sequence[TreeSettings], spec: DataSpec = CALLS
) -> DataFrame:
    """Return the best root split for each ``setting`` (an index into ``settings``) that allows one.

    All settings share a single aggregation of the input rows.
    """
    candidates = _build_root_candidates(rows, spec)
    total_exprs = [
        f"max(left_{label} + right_{label}) AS {label}_rows" for label in TARGET_MAPPING
    ]
    trees = with_tree_settings(
        aggregate(candidates, ["node"], *total_exprs), settings, spec
    )
    # Repartition because scoring each candidate once per setting costs far more than the input size suggests.
    repartitioned = candidates.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "predictor", "low"
    )
    best_splits = with_split_names(
        find_best_splits(repartitioned, broadcast(trees)), spec
    )
    return best_splits.selectExpr(
        "setting", *_FEATURE_EXPRS, _LEFT_ROWS, _RIGHT_ROWS, "impurity_after"
    )
