"""Per-group classification metrics. Yes (1) is the positive class and rows are unweighted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coppice.functions import rates
from coppice.limits import WINDOW_ROWS
from coppice.operators.relational import aggregate, extend

CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
RATE_METRICS = ("accuracy", "error_rate", "precision_score", "recall_score", "f1_score")
TEST_METRICS = (*RATE_METRICS, "roc_auc")
TREE_SIZE_METRICS = ("depth", "leaves", "nodes")
HAS_VALID_LABELS = "y_true IN (0, 1) AND y_pred IN (0, 1)"
HAS_VALID_SCORE = "score BETWEEN 0 AND 1"

# A model is flagged as overfit when its training accuracy and train-test gap both reach these thresholds.
OVERFIT_ACCURACY = 0.99
OVERFIT_GAP = 0.05

# Scores are grouped into fine, then coarse, log-scale buckets. Regardless of skew, this limits
# each window partition to a few million distinct scores, fine buckets or coarse buckets.
_SCORE_BUCKET_EXPRS = (f"floor(log2(score) * {2**30})", "shiftright(score, 20)")


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_exprs = [
        f"count_if(y_true = {y_true} AND y_pred = {y_pred}) AS {cell}"
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]
    return aggregate(predictions, keys, *count_exprs)


def confusion_cell_exprs(
    prediction: str, no_rows: str, yes_rows: str, prefix: str = ""
) -> list[str]:
    """Build the four confusion matrix expressions for a group of rows with the same prediction."""
    return [
        f"IF({prediction} = {y_pred}, {yes_rows if y_true else no_rows}, 0) AS {prefix}{cell}"
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]


def with_rate_metrics(counts: DataFrame) -> DataFrame:
    """Add the ``RATE_METRICS`` columns; precision, recall and F1 are 0 where undefined."""
    return extend(
        counts,
        accuracy=rates.ACCURACY,
        error_rate=f"1 - {rates.ACCURACY}",
        precision_score=rates.precision(),
        recall_score=rates.recall(),
        f1_score=rates.f1(),
    )


def with_majority_baseline(counts: DataFrame) -> DataFrame:
    """Add the majority-class baseline accuracy and the model's improvement over it."""
    baseline_accuracy = "greatest(tp + fn, tn + fp) / (tp + fn + tn + fp)"
    return extend(
        counts,
        majority_class="IF(tp + fn > tn + fp, 'yes', 'no')",
        majority_accuracy=baseline_accuracy,
        majority_gap=f"{rates.ACCURACY} - {baseline_accuracy}",
    )


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the confusion matrix into four rows per group, including zero counts."""
    stack_expr = (
        "stack(4, 'no', 'no', tn, 'no', 'yes', fp, 'yes', 'no', fn, 'yes', 'yes', tp)"
    )
    return counts.selectExpr(
        *keys, f"{stack_expr} AS (true_label, predicted_label, n_rows)"
    )


def build_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per group: metrics for each class, accuracy, and macro and weighted averages."""
    no_metrics = [
        rates.precision("tn", "fn"),
        rates.recall("tn", "fp"),
        rates.f1("tn", "fn", "fp"),
    ]
    yes_metrics = [rates.precision(), rates.recall(), rates.f1()]
    total = "(tn + fp + fn + tp)"
    report_rows = {
        "no": [*no_metrics, "tn + fp"],
        "yes": [*yes_metrics, "tp + fn"],
        "accuracy": ["NULL", "NULL", rates.ACCURACY, total],
        "macro avg": [
            *(f"({a} + {b}) / 2" for a, b in zip(no_metrics, yes_metrics)),
            total,
        ],
        "weighted avg": [
            *(
                f"({a} * (tn + fp) + {b} * (tp + fn)) / {total}"
                for a, b in zip(no_metrics, yes_metrics)
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{label}', {order}, {', '.join(exprs)}"
        for order, (label, exprs) in enumerate(report_rows.items(), 1)
    )
    output_cols = (
        "row_label, row_order, precision_score, recall_score, f1_score, support"
    )
    return counts.selectExpr(
        *keys, f"stack({len(report_rows)}, {stack_args}) AS ({output_cols})"
    )


def area_under_roc(
    score_counts: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
    most_scores: int | None = None,
) -> DataFrame:
    """Compute exact ROC-AUC from ``no_rows`` and ``yes_rows`` counts at each ``score`` in [0, 1].

    AUC is the fraction of (yes, no) pairs in which yes scores higher, with ties counting half; it is
    null unless both classes are present. Pairs are counted at equal scores, then within each bucket,
    then across buckets, which avoids sorting an entire group. ``extra_aggs`` maps additional
    columns to the aggregate function (``sum``, ``min`` or ``max``) applied at each step.
    Bucketing is skipped if ``most_scores``, an upper bound on distinct scores per group, is within ``WINDOW_ROWS``.
    """
    fits_in_window = most_scores is not None and most_scores <= WINDOW_ROWS.get(
        score_counts.sparkSession
    )
    bucket_exprs = () if fits_in_window else _SCORE_BUCKET_EXPRS
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in (extra_aggs or {}).items()
    ]
    agg_exprs += ["sum(yes_rows) AS yes_rows", "sum(no_rows) AS no_rows"]
    pair_counts = extend(
        aggregate(score_counts, [*keys, "score"], *agg_exprs),
        pairs="0.5D * yes_rows * no_rows",
    )
    for bucket_expr in bucket_exprs:
        buckets = _aggregate_concordant_pairs(
            extend(pair_counts, bucket=bucket_expr), [*keys, "bucket"], agg_exprs
        )
        pair_counts = buckets.withColumnRenamed("bucket", "score")
    pair_counts = _aggregate_concordant_pairs(pair_counts, keys, agg_exprs)
    return extend(
        pair_counts, roc_auc="try_divide(pairs, double(yes_rows) * no_rows)"
    ).drop("pairs")


def _aggregate_concordant_pairs(
    pair_counts: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Sum pair counts per group, adding a pair for each yes row and each lower-scoring no row."""
    cumulative_no_rows = f"sum(no_rows) OVER (PARTITION BY {', '.join(keys)} ORDER BY score ROWS UNBOUNDED PRECEDING)"
    updated_counts = extend(
        pair_counts,
        pairs=f"pairs + double(yes_rows) * ({cumulative_no_rows} - no_rows)",
    )
    return aggregate(updated_counts, keys, *agg_exprs, "sum(pairs) AS pairs")


def prediction_auc(
    predictions: DataFrame, keys: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute ROC-AUC from row-level predictions. With ``bins``, scores in the same equal-width bin are tied."""
    score_expr = f"floor(score * {bins}) / {bins}" if bins else "score"
    score_counts = predictions.selectExpr(
        *keys, f"{score_expr} AS score", "y_true AS yes_rows", "1 - y_true AS no_rows"
    )
    return area_under_roc(score_counts, keys, most_scores=bins and bins + 1)


def accuracy_gap(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute train and test accuracy, the gap between them, and an overfitting flag."""
    sides = ("train", "test")
    accuracies = aggregate(
        predictions,
        keys,
        *(f"count_if(side = '{side}') AS {side}_rows" for side in sides),
        *(
            f"avg(IF(side = '{side}', int(y_true = y_pred), NULL)) AS {side}_accuracy"
            for side in sides
        ),
    )
    is_overfit = f"round(accuracy_gap, 12) >= {OVERFIT_GAP}D AND round(train_accuracy, 12) >= {OVERFIT_ACCURACY}D"
    return extend(
        extend(accuracies, accuracy_gap="train_accuracy - test_accuracy"),
        is_overfit=f"({is_overfit}) IS TRUE",
    )


def check_alignment(predictions: DataFrame) -> DataFrame:
    """Report whether each model predicts the same rows, with the same valid labels, as the others in its run."""
    deduplicated = predictions.dropDuplicates(
        ["run_id", "model_name", "row_id"]
    ).selectExpr(
        "run_id",
        "model_name",
        "row_id",
        f"coalesce(bigint(y_true), {2**32}) AS label",
        f"({HAS_VALID_LABELS}) IS NOT TRUE AS bad_label",
        f"({HAS_VALID_SCORE}) IS NOT TRUE AS bad_score",
    )
    row_window = "OVER (PARTITION BY run_id, row_id)"
    flagged = extend(
        deduplicated,
        in_conflict=f"min(label) {row_window} < max(label) {row_window}",
        is_first=f"model_name = min(model_name) {row_window}",
    )
    per_model = aggregate(
        flagged,
        ["run_id", "model_name"],
        "count(*) AS n_rows",
        "count_if(is_first) AS first_rows",
        "count_if(bad_label) AS bad_label_rows",
        "count_if(in_conflict) AS conflict_rows",
        "count_if(bad_score) AS bad_score_rows",
        "bool_or(label = 0) AND bool_or(label = 1) AS has_both",
    )
    violation_cols = [
        "missing_rows",
        "bad_label_rows",
        "conflict_rows",
        "bad_score_rows",
    ]
    return extend(
        per_model, missing_rows="sum(first_rows) OVER (PARTITION BY run_id) - n_rows"
    ).selectExpr(
        "run_id",
        "model_name",
        "n_rows",
        *violation_cols,
        f"has_both AND {' + '.join(violation_cols)} = 0 AS is_aligned",
    )
