"""Paired, class-stratified bootstrap.

Accuracy and F1 depend only on the number of sampled rows with each pattern of model votes, and
sampling rows with replacement is a multinomial draw over those patterns. Predictions are therefore
reduced to pattern counts in one aggregation, making the cost of a resample independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coppice.functions import rates
from coppice.functions.literals import array_of, custom_order_key, literal, map_values
from coppice.kernels.resampling import (
    DRAW_COLUMNS,
    REPLICATE_COLUMNS,
    resample_block,
    resample_patterns,
)
from coppice.limits import streaming_task_count
from coppice.operators.metrics import HAS_VALID_LABELS
from coppice.operators.quality import with_target
from coppice.operators.relational import aggregate, extend, with_running_totals
from coppice.settings import CONFIDENCE, OFFICIAL_MODELS, RESAMPLES, SEED
from coppice.sources.scratch import materialize_with_metrics
from coppice.spec import LABEL, TARGET_MAPPING

METRICS = ("accuracy", "f1_score", "f1_difference")
DRAWS_PER_BLOCK = 400_000
BLOCKS_PER_TASK = 64
# Number of counts a task samples at once (vote patterns times resamples).
CELLS_PER_BLOCK = 4_000_000


def _require_resamples(resamples: int) -> None:
    if resamples < 2:
        raise ValueError("A bootstrap needs at least two resamples")


@dataclass(frozen=True)
class VotePatterns:
    """Row counts by run, true class and vote pattern. ``at_most`` bounds the number of patterns per run and class."""

    counts: DataFrame
    at_most: int


def count_vote_patterns(predictions: DataFrame) -> VotePatterns:
    """Count each run's paired rows by true class and by the ``votes`` of its sorted ``models``.

    A row is paired if every model in the run has a prediction for it with the same true class. Runs
    whose paired rows are missing a class are excluded. Duplicate predictions are counted once.
    """
    votes_per_row = aggregate(
        predictions.where(HAS_VALID_LABELS),
        ["run_id", "row_id"],
        "sort_array(collect_set(struct(model_name, y_pred))) AS ballot",
        "IF(min(y_true) = max(y_true), min(y_true), NULL) AS y_true",
    )
    keys = ["run_id", "y_true", "ballot.model_name AS models", "ballot.y_pred AS votes"]
    patterns, stats = materialize_with_metrics(
        aggregate(votes_per_row, keys, "count(*) AS n_rows"),
        at_most="bigint(least(count(*), pow(2, max(size(models)))))",
    )
    valid_runs = aggregate(
        patterns.selectExpr(
            "run_id",
            "y_true",
            "size(models) AS n_voting",
            "explode(models) AS model_name",
        ),
        ["run_id"],
        "size(collect_set(model_name)) AS n_models",
        *(
            f"max(IF(y_true = {code}, n_voting, 0)) AS voting_on_{label}"
            for label, code in TARGET_MAPPING.items()
        ),
    ).where("least(voting_on_no, voting_on_yes) = n_models")
    paired_patterns = patterns.join(valid_runs, "run_id").where(
        "size(models) = n_models AND y_true IS NOT NULL"
    )
    return VotePatterns(paired_patterns.select(*patterns.columns), **stats)


def draw_replicates(
    patterns: VotePatterns, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return accuracy and F1 per run, model and resample, with their ``observed_`` values on the original rows.

    With many models, nearly every row has a unique pattern, so patterns are resampled in blocks.
    """
    _require_resamples(resamples)
    patterns_per_block = max(CELLS_PER_BLOCK // resamples, 1)
    sum_exprs = {"rows": "n_rows", "patterns": "1"}
    ranked = with_running_totals(
        patterns.counts, ["run_id", "y_true"], ["votes"], sum_exprs, patterns.at_most
    )
    blocks = extend(ranked, block_no=f"patterns_before div {patterns_per_block}").drop(
        "preceding"
    )
    replicates = blocks.groupBy("run_id", "block_no").applyInArrow(
        lambda block: resample_patterns(block, resamples, seed),
        f"run_id bigint, {REPLICATE_COLUMNS}",
    )
    if patterns.at_most > patterns_per_block:
        replicates = aggregate(
            replicates,
            ["run_id", "model_name", "resample_no"],
            *(f"max({name}) AS {name}" for name in ("yes_rows", "no_rows")),
            *(
                f"sum({name}) AS {name}"
                for name in ("tp", "fp", "observed_tp", "observed_fp")
            ),
        )
    metric_exprs = {}
    for prefix in ("", "observed_"):
        tp, fp = f"{prefix}tp", f"{prefix}fp"
        metric_exprs[f"{prefix}accuracy"] = (
            f"({tp} + no_rows - {fp}) / (yes_rows + no_rows)"
        )
        metric_exprs[f"{prefix}f1_score"] = rates.f1(tp, fp, f"(yes_rows - {tp})")
    return extend(replicates, **metric_exprs)


def percentile_intervals(
    replicates: DataFrame,
    metrics: Sequence[str] = METRICS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the point estimate and percentile confidence interval per run, model and metric.

    ``f1_difference`` is computed within each resample against ``reference_model``, the model with
    the highest observed F1.
    """
    if not 0 < confidence < 1:
        raise ValueError(
            f"The confidence level must lie strictly between 0 and 1, not {confidence}"
        )
    order_by = (
        f"observed_f1_score DESC, {custom_order_key('model_name', OFFICIAL_MODELS)}"
    )
    window = f"OVER (PARTITION BY run_id, resample_no ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    paired = extend(
        replicates.repartition("run_id"),
        reference_model=f"first(model_name) {window}",
        f1_difference=f"f1_score - first(f1_score) {window}",
        observed_f1_difference=f"observed_f1_score - first(observed_f1_score) {window}",
    )
    quantiles = literal([(1 - confidence) / 2, (1 + confidence) / 2])
    estimates = array_of(
        f"struct('{name}' AS metric, max(observed_{name}) AS point_estimate, percentile({name}, {quantiles}) AS bounds)"
        for name in metrics
    )
    per_model = aggregate(
        paired,
        ["run_id", "model_name"],
        "max(reference_model) AS reference_model",
        "max(yes_rows + no_rows) AS n_rows",
        "int(count(*)) AS resamples",
        f"{estimates} AS estimates",
    )
    return extend(
        per_model.selectExpr("* EXCEPT (estimates)", "inline(estimates)"),
        ci_lower="bounds[0]",
        ci_upper="bounds[1]",
        includes_zero="bounds[0] <= 0 AND 0 <= bounds[1]",
        confidence_level=literal(float(confidence)),
    ).drop("bounds")


def resample_rows(rows: DataFrame, resamples: int, seed: int = SEED) -> DataFrame:
    """Return how many times each ``row_id`` is drawn in each resample, for bootstrapping any statistic.

    Each class is sampled with replacement to exactly its original size. The result is empty if
    either class is missing.
    """
    _require_resamples(resamples)
    labelled, class_counts = materialize_with_metrics(
        with_target(rows.select("row_id", LABEL)),
        no="count_if(target = 0)",
        yes="count_if(target = 1)",
    )
    if not min(class_counts.values()):
        labelled = labelled.where("false")
    block_rows = max(DRAWS_PER_BLOCK // resamples, 1)
    blocks = with_running_totals(
        labelled, ["target"], ["row_id"], {"rank": "1"}, max(class_counts.values())
    ).selectExpr(
        "row_id",
        "target",
        f"rank_before div {block_rows} AS block_no",
        "rank_total AS class_rows",
    )
    # Draws far outnumber input rows, so size tasks by draw count rather than shuffle bytes.
    n_tasks = streaming_task_count(
        rows.sparkSession, sum(class_counts.values()), BLOCKS_PER_TASK * block_rows
    )
    resampled = (
        blocks.repartition(n_tasks, "target", "block_no")
        .groupBy("target", "block_no")
        .applyInArrow(
            lambda block: resample_block(block, block_rows, resamples, seed),
            f"row_id {dict(rows.dtypes)['row_id']}, target int, {DRAW_COLUMNS}",
        )
    )
    label_expr = map_values(
        "target", {code: label for label, code in TARGET_MAPPING.items()}
    )
    return resampled.selectExpr(
        "resample_no", "row_id", f"{label_expr} AS {LABEL}", "times_drawn"
    )
