"""Uncertainty stage: paired bootstrap confidence intervals for saved trees on the test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from coppice.errors import DataError
from coppice.functions.literals import is_in
from coppice.operators.bootstrap import (
    draw_replicates,
    percentile_intervals,
    count_vote_patterns,
)
from coppice.operators.routing import Scorer
from coppice.plans.experiment import Design
from coppice.session import run_concurrently
from coppice.settings import OFFICIAL_MODELS
from coppice.sources.results import ResultStore
from coppice.sources.scratch import materialize, materialize_with_metrics
from coppice.spec import LABEL

NAME = "uncertainty"


def run_uncertainty(
    test_rows: DataFrame,
    trees: DataFrame,
    result_store: ResultStore,
    design: Design = Design(),
    model_names: Sequence[str] = OFFICIAL_MODELS,
    experiment_identity: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Score the test set with the named trees and write confidence intervals for accuracy, F1 and F1 differences."""
    test_rows, test_stats = materialize_with_metrics(
        test_rows.selectExpr(
            "row_id",
            *design.spec.predictor_names,
            f"int({LABEL} = 'yes') AS y_true",
            "0L AS run_id",
        ),
        n_rows="count(*)",
        has_both="min(y_true) < max(y_true)",
    )
    scorer = Scorer(trees.where(is_in("model_name", model_names)), design.spec)
    predictions = scorer.score(test_rows, ["run_id", "row_id", "y_true"])
    patterns = count_vote_patterns(predictions)
    (prediction_count,) = patterns.counts.selectExpr(
        "sum(n_rows * size(models))"
    ).first()
    if test_stats["has_both"] and prediction_count != test_stats["n_rows"] * len(
        model_names
    ):
        raise DataError(
            f"Each of {list(model_names)} must predict all {test_stats['n_rows']} test rows"
        )

    replicates = draw_replicates(patterns, design.resamples, design.seed)
    intervals = materialize(
        percentile_intervals(replicates, confidence=design.confidence).selectExpr(
            "model_name",
            "metric",
            "reference_model",
            "n_rows AS test_rows",
            "point_estimate",
            "ci_lower",
            "ci_upper",
            "includes_zero",
        )
    )
    interval_rows, *_ = run_concurrently(
        result_store.spark,
        intervals.collect,
        lambda: result_store.write_report(
            f"{NAME}/intervals", intervals.where("metric != 'f1_difference'")
        ),
        lambda: result_store.write_report(
            f"{NAME}/paired_differences", intervals.where("metric = 'f1_difference'")
        ),
    )
    result_store.write_json(
        NAME,
        {
            "experiment_identity": experiment_identity,
            "confidence_level": design.confidence,
            "resamples": design.resamples,
            "reference_model": (
                interval_rows[0].reference_model if interval_rows else None
            ),
            "intervals": [row.asDict() for row in sorted(interval_rows)],
        },
    )
    return intervals
