"""Cross-validation summaries and best candidates for stored hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import selection
from coppice.settings import FOLDS, LIMITS
from coppice.sources.tables import read_table


def _load_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.summarise_folds(
        selection.filter_valid_folds(read_table(spark, data_dir, "fold_scores"))
    )


def _load_candidates(spark: SparkSession, data_dir: str, study: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates").where(f"study = '{study}'")


def _load_scored_candidates(
    spark: SparkSession, data_dir: str, study: str
) -> DataFrame:
    return _load_candidates(spark, data_dir, study).join(
        _load_fold_summary(spark, data_dir), "candidate_id"
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cross-validation metrics per stored candidate, aggregated over its valid folds."""
    summary_df = read_table(spark, data_dir, "candidates").join(
        _load_fold_summary(spark, data_dir), "candidate_id", "left"
    )
    return summary_df.fillna(0, ["cv_folds"]).select(
        "candidate_id",
        "run_id",
        "study",
        "cv_folds",
        *selection.STATISTICS,
        "cv_error_rate",
        "train_cv_f1_gap",
    )


def search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored grid search candidates within each run."""
    columns = [
        "candidate_id",
        "run_id",
        *LIMITS,
        *(f"f1_{fold}" for fold in range(FOLDS)),
        "mean_f1",
    ]
    candidates_df = _load_scored_candidates(spark, data_dir, "grid").select(
        *columns, "candidate_order"
    )
    return selection.rank_grid(candidates_df).drop("candidate_order")


def select_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best ``ccp_alpha`` per criterion, then the best criterion, for each stored search."""
    return selection.choose_pruning(
        _load_scored_candidates(spark, data_dir, "pruning").select(
            "run_id",
            "criterion",
            "candidate_id",
            "ccp_alpha",
            "mean_f1",
            "mean_recall",
            "leaves",
            "nodes",
        )
    )


def select_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best class weight for each stored search, with its label and position in the candidate list."""
    scored_df = _load_scored_candidates(spark, data_dir, "weight").select(
        "run_id",
        "candidate_id",
        "candidate_order",
        "class_weight",
        "mean_f1",
        "mean_recall",
    )
    best_df = selection.with_weight_label(selection.choose_class_weight(scored_df))
    return selection.with_list_position(
        best_df, _load_candidates(spark, data_dir, "weight")
    ).select(
        "run_id",
        "candidate_id",
        "candidate_order",
        "list_position",
        "weight_label",
        "mean_f1",
        "mean_recall",
    )
