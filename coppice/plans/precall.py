"""Pre-call stage: measure the performance lost by dropping columns that are only known after the call."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from coppice.errors import LeakageError
from coppice.functions.literals import literal
from coppice.operators.metrics import TREE_SIZE_METRICS, TEST_METRICS
from coppice.operators.routing import require_features_unused
from coppice.operators.search import Validation, selected_candidate
from coppice.plans.models import Study
from coppice.settings import BASELINE, LIMITS, TreeSettings, grid_candidates

NAME = "precall"


def run_precall(study: Study) -> DataFrame:
    """Drop post-call columns, refit the baseline and tuned trees, rerun the grid search and compare all five models."""
    baseline, tuned = study.models("baseline", "tuned")
    post_call_cols = study.design.after_call
    grid = grid_candidates(
        study.design.search_space, replace(BASELINE, dropped=post_call_cols)
    )
    settings_by_model = {
        "precall_baseline": replace(baseline.settings, dropped=post_call_cols),
        "precall_tuned": replace(tuned.settings, dropped=post_call_cols),
    }
    with study.trees([*grid, *settings_by_model.values()]) as grown_trees:
        validation = Validation(study.rows, grid, grown=grown_trees)
        best_settings = selected_candidate(
            study.results.write_report(f"{NAME}/search", validation.grid(grid)), grid
        )
        settings_by_model["precall_retuned"] = best_settings
        feature_names = _common_features(study, settings_by_model.values())
        precall_baseline, precall_tuned, retuned = study.fit(
            settings_by_model, grown_trees
        )
    require_features_unused(study.load_trees(list(settings_by_model)), post_call_cols)

    models = [baseline, precall_baseline, tuned, precall_tuned, retuned]
    predictor_counts = [
        len(study.design.spec.without(*model.settings.dropped).predictors)
        for model in models
    ]
    comparison = study.table(models).selectExpr(
        "replace(model_name, 'precall_') AS model_name",
        f"IF(startswith(model_name, 'precall_'), '{NAME}', 'all') AS feature_set",
        f"{literal(predictor_counts)}[place] AS predictors",
        "test_rows",
        *LIMITS,
        *TEST_METRICS,
        "train_accuracy",
        "accuracy_gap",
        *TREE_SIZE_METRICS,
    )
    study.results.write_report(f"{NAME}/comparison", comparison)
    study.experiment.write_document(
        NAME,
        {
            **retuned.record(),
            "dropped_columns": list(post_call_cols),
            "feature_names": feature_names,
            "best_parameters": best_settings.limits,
            "mean_cv_f1": validation.mean_f1(best_settings),
        },
    )
    return comparison


def _common_features(study: Study, model_settings: Iterable[TreeSettings]) -> list[str]:
    features = study.experiment.encoder.features
    feature_sets = {
        tuple(
            feature.name
            for feature in features
            if feature.column not in settings.dropped
        )
        for settings in model_settings
    }
    if len(feature_sets) != 1:
        raise LeakageError("The pre-call models must all see the same features")
    return list(feature_sets.pop())
