"""Pre-deployment jobs: probability calibration, call threshold selection and backtesting on later campaigns."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import decisions
from coppice.operators.fitting import to_linked_trees, evaluate_fitted, fit_trees
from coppice.operators.metrics import CONFUSION_CELLS
from coppice.operators.quality import with_target
from coppice.operators.routing import Scorer, require_features_unused
from coppice.operators.samples import Samples, SplitRows
from coppice.operators.selection import FOLD_METRICS
from coppice.queries.inputs import load_contacts_with_split, valid_contacts
from coppice.session import run_concurrently
from coppice.settings import MISS_COSTS, PRECALL_TUNED, WEIGHTED, TreeSettings
from coppice.sources.results import ResultStore
from coppice.sources.saved_trees import load_trees, save_tree
from coppice.sources.scratch import materialize, materialize_result, scratch_scope
from coppice.sources.tables import create_small_table
from coppice.spec import POST_CALL_COLUMNS, PRECALL


def _cross_fit(
    rows: SplitRows, settings: TreeSettings, model_name: str
) -> list[DataFrame]:
    """Return out-of-fold training scores and a tree fitted on the full training set, with per-node test counts."""
    builders = (
        lambda: decisions.get_held_out_scores(fit_trees(rows.by_fold(), [settings])),
        lambda: to_linked_trees(
            fit_trees(rows.train_and_test(), [settings]), [model_name]
        ),
    )
    return run_concurrently(
        rows.spark,
        *(partial(materialize_result, rows.spark, builder) for builder in builders),
    )


def calibration_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the weighted tree's inflated scores and return the score and probability of each test row.

    Writes the tree, its calibration map (``trees/weighted_calibration``) and the Brier scores before and after.
    Returns an empty DataFrame if there are fewer than two non-empty folds, as calibration cannot be fitted.
    """
    rows = materialize(load_contacts_with_split(spark, data_dir))
    result_store = ResultStore(spark, output_dir, "calibration")
    oof_scores, tree = _cross_fit(SplitRows(rows), WEIGHTED, "weighted")
    if oof_scores.isEmpty():
        return create_small_table(
            spark, [], "row_id bigint, target int, score double, probability double"
        )
    calibrator = decisions.fit_calibration(oof_scores)
    save_tree(result_store, tree, "weighted")
    result_store.write_table(
        "trees/weighted_calibration", calibrator.transform(oof_scores)
    )
    test_rows = with_target(rows.where("side = 'test'"))
    scored = Scorer(load_trees(result_store, ["weighted"])).score(
        test_rows, ["row_id", "target"]
    )
    calibrated = result_store.write_table(
        "probabilities",
        calibrator.transform(scored.select("row_id", "target", "score")),
    )
    brier_scores = calibrated.selectExpr(
        "avg(pow(score - target, 2)) AS squared_error_before",
        "avg(pow(probability - target, 2)) AS squared_error_after",
    )
    result_store.write_json("calibration", brier_scores.first().asDict())
    return calibrated


def call_threshold_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a pre-call score threshold for each false negative cost and evaluate its cost on the test set.

    Writes the tree and ``trees/precall_thresholds``. Returns no rows if there are fewer than two non-empty folds.
    """
    result_store = ResultStore(spark, output_dir, "call-threshold")
    oof_scores, tree = _cross_fit(
        SplitRows(load_contacts_with_split(spark, data_dir), PRECALL),
        PRECALL_TUNED,
        "precall",
    )
    require_features_unused(tree, POST_CALL_COLUMNS)
    save_tree(result_store, tree, "precall")
    thresholds = [
        row.asDict()
        for row in decisions.find_min_cost_thresholds(oof_scores, MISS_COSTS).collect()
    ]
    threshold_costs = decisions.evaluate_threshold_costs(
        decisions.get_held_out_scores(tree), thresholds
    )
    return result_store.write_report("trees/precall_thresholds", threshold_costs)


def campaign_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the weighted and pre-call trees on each quarter, refitting on the calls known before it."""
    quarter_exprs = (
        f"year({name}) * 4 + quarter({name}) - 1"
        for name in ("called_at", "received_at")
    )
    samples = Samples.per_period(
        valid_contacts(spark, data_dir).where("called_at IS NOT NULL"), *quarter_exprs
    )
    with scratch_scope(spark):
        nodes = materialize(
            fit_trees(
                samples, [WEIGHTED, replace(PRECALL_TUNED, dropped=POST_CALL_COLUMNS)]
            )
        )
        require_features_unused(nodes.where("candidate_order = 1"), POST_CALL_COLUMNS)
        backtest = evaluate_fitted(
            nodes, ["sample", "candidate_order"], samples.largest
        ).selectExpr(
            "make_date(int(sample div 4), int(sample % 4) * 3 + 1, 1) AS quarter_start",
            "array('weighted', 'precall')[candidate_order] AS model_name",
            "train_rows AS fitting_rows",
            "held_rows AS later_rows",
            "leaves",
            *CONFUSION_CELLS,
            *FOLD_METRICS.values(),
        )
        return ResultStore(spark, output_dir, "backtest").write_table(
            "backtest", backtest
        )
