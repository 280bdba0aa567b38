"""Exact search for a node's best binary split, using aggregations and window functions.

Predictors are identified by their index in ``spec.model_columns``. A split sends a row right if
its numeric value or category code lies between ``low`` and ``high``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coppice.functions.literals import literal
from coppice.functions.nodes import impurity_cost, row_weight_exprs
from coppice.kernels.local_search import TIE_TOLERANCE
from coppice.kernels.subtree import MAX_INT64
from coppice.operators.relational import extend, with_running_totals
from coppice.settings import TreeSettings
from coppice.spec import CALLS, DataSpec

_IS_SPLIT = "(left_no + left_yes > 0)"
# Higher than any impurity, so the leaf option is chosen only when no split is allowed.
_LEAF_SCORE = 2.0
_SETTINGS_TYPE = (
    "array<struct<setting: int, criterion: string, max_depth: int, min_samples_split: int, "
    "min_samples_leaf: int, fixed_yes_weight: double, dropped: array<bigint>>>"
)


def split_candidates(
    counts: DataFrame,
    spec: DataSpec = CALLS,
    most_values: int | None = None,
    with_leaf_option: bool = False,
) -> DataFrame:
    """Generate every split with two non-empty children from class counts per node, predictor and value.

    Numeric features split at the midpoint of adjacent values; categorical splits send one level right.
    ``with_leaf_option`` also keeps the candidates that send every row right, which represent not splitting.
    """
    measures = {"no": "no_rows", "yes": "yes_rows"}
    cumulative = with_running_totals(
        counts, ["node", "predictor"], ["value"], measures, most_values
    )
    is_categorical = f"predictor < {len(spec.categories)}"
    # The mean of two integers, rounded down, without overflow.
    midpoint = "((preceding & value) + shiftright(preceding ^ value, 1))"
    right_counts = {
        label: f"IF({is_categorical}, {label}_rows, {label}_total - {label}_before)"
        for label in measures
    }
    candidates = cumulative.selectExpr(
        *(name for name in counts.columns if name not in ("value", *measures.values())),
        f"IF({is_categorical}, value, {midpoint} + 1) AS low",
        f"IF({is_categorical}, value, {MAX_INT64}) AS high",
        f"IF({is_categorical}, 0.5D, {midpoint} + 0.5D * ((preceding ^ value) & 1)) AS threshold",
        *(
            f"{label}_total - {count} AS left_{label}"
            for label, count in right_counts.items()
        ),
        *(f"{count} AS right_{label}" for label, count in right_counts.items()),
    )
    return candidates if with_leaf_option else candidates.where(_IS_SPLIT)


def with_tree_settings(
    roots: DataFrame, settings: Sequence[TreeSettings], spec: DataSpec = CALLS
) -> DataFrame:
    """Return one row per root and setting, with the setting's limits and row weights from the root's class counts."""
    records = []
    for setting_id, setting in enumerate(settings):
        included_cols = spec.without(*setting.dropped).model_columns
        dropped_indices = [
            index
            for index, name in enumerate(spec.model_columns)
            if name not in included_cols
        ]
        records.append(
            {
                "setting": setting_id,
                "criterion": setting.criterion,
                **setting.limits,
                "fixed_yes_weight": setting.fixed_yes_weight,
                "dropped": dropped_indices,
            }
        )
    trees = roots.selectExpr(
        "*", f"inline(CAST({literal(records)} AS {_SETTINGS_TYPE}))"
    )
    return (
        trees.selectExpr("*", *row_weight_exprs())
        .drop("fixed_yes_weight")
        .fillna(1.0, ["no_weight", "yes_weight"])
    )


def find_best_splits(candidates: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the allowed candidate with the lowest ``impurity_after`` for each node and setting in ``trees``.

    Ties within the tolerance are broken by lowest predictor index, then lowest threshold.
    A null ``min_samples_leaf`` disallows all splits. ``predictor`` is null when the leaf option is chosen.
    """
    is_allowed = """least(left_no + left_yes, right_no + right_yes) >= min_samples_leaf
                    AND NOT array_contains(dropped, predictor)"""
    left, right = (
        impurity_cost(f"{side}_no * no_weight", f"{side}_yes * yes_weight")
        for side in ("left", "right")
    )
    total_weight = (
        "((left_no + right_no) * no_weight + (left_yes + right_yes) * yes_weight)"
    )
    scored = (
        candidates.join(trees, "node")
        .where(f"NOT {_IS_SPLIT} OR {is_allowed}")
        .selectExpr(
            *(name for name in candidates.columns if name != "predictor"),
            "setting",
            f"IF({_IS_SPLIT}, predictor, NULL) AS predictor",
            f"IF({_IS_SPLIT}, ({left} + {right}) / {total_weight}, {literal(_LEAF_SCORE)}) AS impurity_after",
        )
    )
    # All tied candidates fall in the two lowest impurity bands. Spark also applies the rank limit before
    # the shuffle, so each task sends only a few candidates to a window partition.
    banded = extend(
        scored, band=f"floor(impurity_after / {literal(2 * TIE_TOLERANCE)})"
    )
    window = "OVER (PARTITION BY node, setting ORDER BY band ROWS UNBOUNDED PRECEDING)"
    tied = extend(
        banded, band_no=f"dense_rank() {window}", lowest=f"min(impurity_after) {window}"
    ).where(f"band_no <= 2 AND impurity_after <= lowest + {literal(TIE_TOLERANCE)}")
    ranked = extend(
        tied,
        place="row_number() OVER (PARTITION BY node, setting ORDER BY predictor, low)",
    )
    return ranked.where("place = 1").drop("band", "band_no", "lowest", "place")


def with_split_names(splits: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Add each split's ``feature`` and ``category``, keeping ``threshold`` only for numeric features."""
    levels = literal([column.levels for column in spec.categories] or [[""]])
    return extend(
        splits,
        feature=f"get({literal(spec.model_columns)}, int(predictor))",
        category=f"IF(predictor < {len(spec.categories)}, {levels}[int(predictor)][int(low) - 1], NULL)",
        threshold=f"IF(predictor >= {len(spec.categories)}, threshold, NULL)",
    )
