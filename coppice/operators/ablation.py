"""What a tree loses when a predictor is taken away."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from coppice.errors import LeakageError
from coppice.functions.literals import literal
from coppice.operators.fitting import evaluate_fitted, fit_trees
from coppice.operators.metrics import TREE_SIZE_METRICS, TEST_METRICS
from coppice.operators.relational import extend
from coppice.operators.samples import SplitRows
from coppice.settings import TreeSettings
from coppice.sources.scratch import materialize_with_metrics

BASELINE_LABEL = "none"


def ablate_each_predictor(rows: SplitRows, settings: TreeSettings) -> DataFrame:
    """Test metrics with all predictors and without each one in turn, all trees growing in the same jobs."""
    names = rows.spec.predictor_names
    fitted = fit_trees(
        rows.train_and_test(),
        [settings, *(replace(settings, dropped=(name,)) for name in names)],
    )
    nodes, found = materialize_with_metrics(
        extend(
            fitted,
            dropped_column=f"{literal([BASELINE_LABEL, *names])}[candidate_order]",
        ),
        leaked="max(IF(feature = dropped_column, feature, NULL))",
    )
    if found["leaked"]:
        raise LeakageError(
            f"{found['leaked']} reached the model that must do without it"
        )
    scores, whole = materialize_with_metrics(
        evaluate_fitted(nodes, ["dropped_column"], rows.n_rows),
        f1=f"max(IF(dropped_column = '{BASELINE_LABEL}', f1_score, NULL))",
    )
    return scores.selectExpr(
        "dropped_column",
        *TEST_METRICS,
        "train_accuracy",
        "accuracy_gap",
        *TREE_SIZE_METRICS,
        f"f1_score - {literal(whole['f1'])} AS f1_change",
    )
