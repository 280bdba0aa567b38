"""Test calibration, call thresholds, backtesting and tree export against individually fitted reference trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from coppice.queries import deployment, trees
from coppice.settings import BASELINE, MISS_COSTS, PRECALL_TUNED, PRUNED, WEIGHTED
from coppice.sources.results import ResultStore
from coppice.spec import POST_CALL_COLUMNS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    limits,
    run_job_and_check_schema,
    run_named_sql,
    read_records,
    write_with_reference_schema,
)

PRECALL_SETTINGS = replace(PRECALL_TUNED, dropped=POST_CALL_COLUMNS)


def fit_and_score(train: pd.DataFrame, holdout: pd.DataFrame, settings) -> pd.DataFrame:
    leaves = map(brute_force.grow(train, settings).leaf_for, holdout.to_dict("records"))
    scores = [leaf.weight_yes / (leaf.weight_no + leaf.weight_yes) for leaf in leaves]
    return holdout[["row_id"]].assign(
        target=(holdout["y"] == "yes").astype(int), score=scores
    )


def score_out_of_fold_and_test(
    rows: pd.DataFrame, settings
) -> tuple[pd.DataFrame, pd.DataFrame]:
    train = rows[rows["side"] == "train"]
    fold_scores = [
        fit_and_score(train[train["fold"] != fold], holdout, settings)
        for fold, holdout in train.groupby("fold")
    ]
    return pd.concat(fold_scores), fit_and_score(
        train, rows[rows["side"] == "test"], settings
    )


def test_calibration_matches_isotonic_regression(
    spark, awkward_dir, listed_rows, tmp_path
):
    train, test = score_out_of_fold_and_test(listed_rows, WEIGHTED)
    counts_by_score = train.groupby("score")["target"].agg(["sum", "size"])
    cum_positives, cum_rows = (
        np.append(0, counts_by_score[name].cumsum()) for name in counts_by_score
    )
    isotonic_values = [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_rows[i + 1 :] - cum_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(counts_by_score))
    ]
    test["probability"] = np.interp(
        test["score"], counts_by_score.index, isotonic_values
    )
    actual = run_job_and_check_schema(
        deployment.calibration_study, spark, awkward_dir, str(tmp_path)
    )
    assert_same_rows(actual, test.to_dict("records"))
    store = ResultStore(spark, str(tmp_path))
    assert store.read_table("trees/weighted_calibration").count() == len(
        counts_by_score
    )
    brier_score = ((test["probability"] - test["target"]) ** 2).mean()
    assert store.read_json("calibration")["squared_error_after"] == pytest.approx(
        brier_score
    )


def test_call_thresholds_minimize_cross_validation_cost(
    spark, awkward_dir, listed_rows
):
    def compute_cost(rows: pd.DataFrame, should_call: pd.Series, miss_cost: int) -> int:
        return np.where(
            should_call, 1 - rows["target"], miss_cost * rows["target"]
        ).sum()

    (train, test), expected = (
        score_out_of_fold_and_test(listed_rows, PRECALL_SETTINGS),
        [],
    )
    for miss_cost in MISS_COSTS:
        cv_cost, neg_threshold = min(
            (compute_cost(train, train["score"] >= threshold, miss_cost), -threshold)
            for threshold in {2, *train["score"]}
        )
        should_call = test["score"] >= -neg_threshold
        expected.append(
            {
                "miss_cost": miss_cost,
                "threshold": -neg_threshold if neg_threshold > -2 else None,
                "cv_cost": int(cv_cost),
                **dict(
                    zip(
                        ("tn", "fp", "fn", "tp"),
                        np.bincount(
                            2 * test["target"] + should_call, minlength=4
                        ).tolist(),
                    )
                ),
                "test_cost": int(compute_cost(test, should_call, miss_cost)),
                "default_cost": int(compute_cost(test, test["score"] > 0.5, miss_cost)),
            }
        )
    assert_same_rows(
        run_job_and_check_schema(deployment.call_threshold_study, spark, awkward_dir),
        expected,
    )


@pytest.mark.parametrize(
    "job", [deployment.calibration_study, deployment.call_threshold_study]
)
def test_single_fold_returns_no_rows(spark, small_dir, tmp_path, job):
    write_with_reference_schema(
        small_dir, tmp_path, "contacts", read_records(small_dir, "contacts")
    )
    entries = [{**entry, "fold": 3} for entry in read_records(small_dir, "saved_split")]
    assert (
        run_job_and_check_schema(
            job,
            spark,
            write_with_reference_schema(small_dir, tmp_path, "saved_split", entries),
        )
        == []
    )


@pytest.mark.parametrize("bounds", [{}, {"task_rows": 1000}])
def test_backtest_matches_reference(spark, awkward_dir, bounds):
    rows = pd.DataFrame(run_named_sql(awkward_dir, "valid_contacts")).dropna(
        subset="called_at"
    )
    expected = []
    for quarter, holdout in rows.groupby(rows["called_at"].dt.to_period("Q")):
        train = rows[
            rows[["called_at", "received_at"]].max(axis=1) < quarter.start_time
        ]
        for name, settings in (
            {"weighted": WEIGHTED, "precall": PRECALL_SETTINGS}.items()
            if len(train)
            else ()
        ):
            tree = brute_force.grow(train, settings)
            expected.append(
                {
                    "quarter_start": quarter.start_time.date(),
                    "model_name": name,
                    "fitting_rows": len(train),
                    "later_rows": len(holdout),
                    "leaves": tree.sizes()["leaves"],
                    **{
                        key: value
                        for key, value in brute_force.evaluate_tree(
                            tree, holdout
                        ).items()
                        if key != "error_rate"
                    },
                }
            )
    with limits(spark, **bounds):
        assert_same_rows(
            run_job_and_check_schema(deployment.campaign_backtest, spark, awkward_dir),
            expected,
        )


def test_tree_export_assigns_node_numbers_and_x_positions(
    spark, awkward_dir, train_rows
):
    expected = []
    for name, settings in {"baseline": BASELINE, "pruned": PRUNED}.items():
        nodes = list(brute_force.grow(train_rows, settings).walk())
        node_numbers = {node.path: index for index, node in enumerate(nodes)}
        x_positions = {
            node.path: float(index)
            for index, node in enumerate(node for node in nodes if not node.children)
        }
        for node in reversed(nodes):
            x_positions.setdefault(
                node.path, sum(x_positions[child.path] for child in node.children) / 2
            )
            expected.append(
                {
                    "model_name": name,
                    "node_no": node_numbers[node.path],
                    "parent_no": node_numbers.get(node.path[:-1]),
                    "x_position": x_positions[node.path],
                    "n_rows": node.n_rows,
                }
            )
    assert_same_rows(
        run_job_and_check_schema(trees.study_tree_export, spark, awkward_dir), expected
    )
