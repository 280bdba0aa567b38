"""Cross-validation and feature ablation jobs on the saved split."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from coppice.operators.ablation import ablate_each_predictor
from coppice.operators.estimators import cross_validate_classifier
from coppice.operators.fitting import to_linked_trees, fit_trees
from coppice.operators.samples import SplitRows
from coppice.operators.search import (
    Validation,
    class_weights_per_fold,
    fold_scores,
    selected_candidate,
)
from coppice.operators.selection import FOLD_METRICS
from coppice.queries.inputs import load_contacts_with_split, load_train_contacts
from coppice.settings import (
    CURVE_SPACE,
    TUNED,
    curve_candidates,
    grid_candidates,
    pruning_candidates,
    weight_candidates,
)
from coppice.sources.results import ResultStore
from coppice.sources.saved_trees import save_tree


def _load_folds(spark: SparkSession, data_dir: str) -> SplitRows:
    return SplitRows(load_train_contacts(spark, data_dir))


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective sample weights for each class weight candidate and fold."""
    return class_weights_per_fold(
        load_train_contacts(spark, data_dir), weight_candidates()
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics for the tuned tree."""
    return fold_scores(_load_folds(spark, data_dir), [TUNED]).selectExpr(
        "fold",
        "train_rows AS fitting_rows",
        "held_rows AS validation_rows",
        *FOLD_METRICS.values(),
        "train_f1",
        "leaves",
    )


def validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation F1 while varying one of the three growth limits at a time."""
    return Validation(_load_folds(spark, data_dir), curve_candidates()).curves(
        CURVE_SPACE
    )


def grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all 216 growth limit combinations. Refit the best on all training rows and save it as ``trees/tuned``."""
    folds = _load_folds(spark, data_dir)
    grid = grid_candidates()
    store = ResultStore(spark, output_dir, "grid-search")
    ranked_df = store.write_report("search", Validation(folds, grid).grid(grid))
    best_tree_df = fit_trees(folds.train_only(), [selected_candidate(ranked_df, grid)])
    save_tree(store, to_linked_trees(best_tree_df, ["tuned"]), "tuned")
    return ranked_df


def pruning_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation scores and tree sizes for 40 ``ccp_alpha`` values per criterion."""
    candidates = pruning_candidates()
    return Validation(
        _load_folds(spark, data_dir), candidates, with_full_train=True
    ).pruning(candidates)


def class_weight_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate seven class weights with the tuned growth limits and flag the best one."""
    candidates = weight_candidates()
    return Validation(_load_folds(spark, data_dir), candidates).class_weights(
        candidates
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tuned tree, dropping one predictor at a time, and return the test metrics."""
    return ablate_each_predictor(
        SplitRows(load_contacts_with_split(spark, data_dir)), TUNED
    )


def custom_estimator_validation(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Return per-fold metrics for any Spark ML classifier on the encoded features. Defaults to logistic regression."""
    classifier = classifier or LogisticRegression()
    return cross_validate_classifier(
        load_train_contacts(spark, data_dir), classifier
    ).selectExpr(
        f"'{type(classifier).__name__}' AS estimator",
        "fold",
        "fitting_rows",
        "validation_rows",
        *FOLD_METRICS.values(),
    )
