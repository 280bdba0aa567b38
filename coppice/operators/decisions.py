"""Probability calibration and decision threshold selection, fitted on out-of-fold scores only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from coppice.functions.literals import literal
from coppice.functions.nodes import IS_LEAF, SCORE
from coppice.operators.metrics import CONFUSION_CELLS, confusion_cell_exprs
from coppice.operators.relational import (
    aggregate,
    extend,
    first_by,
    with_running_totals,
)


def get_held_out_scores(nodes: DataFrame) -> DataFrame:
    """Aggregate held-out ``no_rows`` and ``yes_rows`` by leaf ``score``, without rescoring any rows."""
    leaves = nodes.where(f"{IS_LEAF} AND held_no + held_yes > 0")
    return aggregate(
        leaves,
        [f"{SCORE} AS score"],
        "sum(held_no) AS no_rows",
        "sum(held_yes) AS yes_rows",
    )


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from ``score`` to ``probability``, interpolating linearly between scores."""
    positive_rates = extend(
        scores,
        label="yes_rows / (no_rows + yes_rows)",
        n_rows="double(no_rows + yes_rows)",
    )
    return IsotonicRegression(
        featuresCol="score", weightCol="n_rows", predictionCol="probability"
    ).fit(positive_rates)


def find_min_cost_thresholds(scores: DataFrame, miss_costs: Sequence[int]) -> DataFrame:
    """Return the minimum-cost ``threshold`` and its ``cv_cost`` for each ``miss_cost``.

    Scores at or above the threshold are predicted positive; a null ``threshold`` predicts no positives.
    A false positive costs 1 and a false negative costs ``miss_cost``. Ties go to the fewest predicted positives.
    """
    count_columns = {"no": "no_rows", "yes": "yes_rows"}
    cumulative = with_running_totals(
        extend(scores, curve="0", turn="-score"), ["curve"], ["turn"], count_columns
    )
    thresholds = cumulative.selectExpr("""stack(2,
        score, no_before + no_rows, yes_total - yes_before - yes_rows,
        NULL, 0L, yes_total) AS (threshold, called_no, missed_yes)""")
    costs = thresholds.selectExpr(
        "*", f"explode({literal(miss_costs)}) AS miss_cost"
    ).selectExpr(
        "miss_cost", "threshold", "called_no + miss_cost * missed_yes AS cv_cost"
    )
    return first_by(costs, ["miss_cost"], ["cv_cost", "-threshold"])


def evaluate_threshold_costs(
    scores: DataFrame, thresholds: Sequence[Mapping]
) -> DataFrame:
    """Evaluate the output of ``find_min_cost_thresholds`` on test scores: confusion counts, cost and cost at 0.5."""
    threshold_array = f"CAST({literal(thresholds)} AS array<struct<miss_cost: int, threshold: double, cv_cost: bigint>>)"
    zero_count_row = scores.sparkSession.sql(
        "SELECT 0D AS score, 0L AS no_rows, 0L AS yes_rows"
    )
    confusion_counts = (
        scores.unionByName(zero_count_row)
        .selectExpr("*", f"inline({threshold_array})")
        .selectExpr(
            "*",
            *confusion_cell_exprs(
                "int((score >= threshold) IS TRUE)", "no_rows", "yes_rows"
            ),
        )
    )
    return aggregate(
        confusion_counts,
        ["miss_cost", "threshold", "cv_cost"],
        *(f"sum({cell}) AS {cell}" for cell in CONFUSION_CELLS),
        "sum(fp + miss_cost * fn) AS test_cost",
        "sum(IF(score > 0.5, no_rows, miss_cost * yes_rows)) AS default_cost",
    )
