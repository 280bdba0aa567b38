"""Metrics and bootstrap uncertainty estimates for stored predictions from past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import bootstrap, metrics
from coppice.queries.inputs import load_held_out_contacts
from coppice.settings import CONFIDENCE, RESAMPLES
from coppice.sources.tables import read_table

MODEL = ["run_id", "model_name"]
IS_TEST = "side = 'test'"
AUC_BINS = 1024


def _load_valid_predictions(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    valid_predictions = read_table(spark, data_dir, "predictions").where(
        f"{metrics.HAS_VALID_LABELS} AND {condition}"
    )
    return valid_predictions.select(*MODEL, "row_id", "y_true", *columns).distinct()


def _compute_test_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _load_valid_predictions(spark, data_dir, IS_TEST, "y_pred"), MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four test set confusion matrix counts for each run and model."""
    return metrics.unpivot_confusion_counts(
        _compute_test_confusion_counts(spark, data_dir), MODEL
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy, precision, recall and F1 alongside a majority-class baseline."""
    return metrics.with_majority_baseline(
        metrics.with_rate_metrics(_compute_test_confusion_counts(spark, data_dir))
    ).selectExpr(
        *MODEL,
        "tn + fp + fn + tp AS n_rows",
        *metrics.RATE_METRICS,
        "majority_class",
        "majority_accuracy",
        "majority_gap",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five-row classification report for each run and model."""
    return metrics.build_classification_report(
        _compute_test_confusion_counts(spark, data_dir), MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test set ROC AUC, accounting for tied scores."""
    return metrics.prediction_auc(
        _load_valid_predictions(
            spark, data_dir, f"{IS_TEST} AND {metrics.HAS_VALID_SCORE}", "score"
        ),
        MODEL,
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for each ``side`` of the split, using score bins narrower than 0.001."""
    predictions = _load_valid_predictions(
        spark, data_dir, metrics.HAS_VALID_SCORE, "side", "score"
    )
    return metrics.prediction_auc(
        predictions, [*MODEL, "side"], AUC_BINS
    ).withColumnRenamed("roc_auc", "auc_estimate")


def train_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test accuracy and flag overfitted models."""
    return metrics.accuracy_gap(
        _load_valid_predictions(
            spark, data_dir, "side IN ('train', 'test')", "side", "y_pred"
        ),
        MODEL,
    )


def prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all models in a run cover the same test rows with the same valid labels."""
    return metrics.check_alignment(
        read_table(spark, data_dir, "predictions").where(IS_TEST)
    )


def stratified_resamples(
    spark: SparkSession, data_dir: str, resamples: int = 100
) -> DataFrame:
    """Draw class-stratified bootstrap resamples of the test contacts, for use with any statistic."""
    return bootstrap.resample_rows(load_held_out_contacts(spark, data_dir), resamples)


def _draw_bootstrap_replicates(
    spark: SparkSession, data_dir: str, resamples: int
) -> DataFrame:
    patterns = bootstrap.count_vote_patterns(
        read_table(spark, data_dir, "predictions").where(IS_TEST)
    )
    return bootstrap.draw_replicates(patterns, resamples)


def bootstrap_replicates(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES
) -> DataFrame:
    """Compute accuracy and F1 per model and resample. Models in the same run share their resamples."""
    return _draw_bootstrap_replicates(spark, data_dir, resamples).select(
        *MODEL, "resample_no", "yes_rows", "no_rows", "tp", "fp", "accuracy", "f1_score"
    )


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute percentile confidence intervals for the accuracy and F1 of each run and model."""
    replicates = _draw_bootstrap_replicates(spark, data_dir, resamples)
    return bootstrap.percentile_intervals(
        replicates, ["accuracy", "f1_score"], confidence
    ).select(
        *MODEL,
        "metric",
        "n_rows",
        "point_estimate",
        "ci_lower",
        "ci_upper",
        "confidence_level",
        "resamples",
    )


def paired_f1_differences(
    spark: SparkSession,
    data_dir: str,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Use a paired bootstrap to check whether each model's F1 is significantly below the best in its run."""
    replicates = _draw_bootstrap_replicates(spark, data_dir, resamples)
    return bootstrap.percentile_intervals(
        replicates, ["f1_difference"], confidence
    ).selectExpr(
        *MODEL,
        "reference_model",
        "point_estimate AS point_difference",
        "ci_lower",
        "ci_upper",
        "includes_zero",
    )
