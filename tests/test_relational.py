"""Skew-resistant relational operators match their naive equivalents."""

from __future__ import annotations

import numpy as np
import pytest

from coppice.limits import task_count
from coppice.operators.metrics import prediction_auc
from coppice.operators.relational import with_running_totals, salted_join
from tests import brute_force
from tests.helpers import assert_same_rows, limits, records


@pytest.mark.parametrize("window_rows", [50, 10_000])
def test_running_totals_with_skewed_key(spark, window_rows):
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, id % 40) AS team", "hash(id) AS turn", "id % 7 AS points"
    )
    expected = []
    for team in range(40):
        team_rows = sorted(
            (row for row in records(df.where(f"team = {team}"))),
            key=lambda row: row["turn"],
        )
        for i, row in enumerate(team_rows):
            expected.append(
                {
                    **row,
                    "sum_before": sum(team_row["points"] for team_row in team_rows[:i]),
                    "sum_total": sum(team_row["points"] for team_row in team_rows),
                    "preceding": team_rows[i - 1]["turn"] if i else None,
                }
            )
    with limits(spark, window_rows=window_rows):
        assert_same_rows(
            records(with_running_totals(df, ["team"], ["turn"], {"sum": "points"})),
            expected,
        )


def test_auc_distinguishes_scores_at_every_scale(spark):
    rng = np.random.default_rng(0)
    scores = np.concatenate(
        [
            0.5 + rng.integers(0, 40, 300) * step
            for step in (2.0**-53, 2.0**-33, 2.0**-14, 0.01)
        ]
    )
    scores = np.concatenate([scores, 10.0 ** -rng.integers(0, 320, 300), np.zeros(20)])
    labels = rng.random(len(scores)) < 0.3
    predictions_df = spark.createDataFrame(
        [(1, float(score), int(label)) for score, label in zip(scores, labels)],
        "run int, score double, y_true int",
    )
    assert prediction_auc(predictions_df, ["run"]).first().roc_auc == pytest.approx(
        brute_force.pairwise_auc(scores, labels), abs=1e-14
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 7)) AS team", "id"
    )
    lookup_df = spark.range(100).selectExpr("id AS team", "id * id AS points")
    assert_same_rows(
        records(salted_join(skewed_df, lookup_df, "team", "id", how)),
        records(skewed_df.join(lookup_df, "team", how)),
    )


def test_task_size_limit_holds_regardless_of_core_count(spark):
    assert task_count(spark, 10**12, 10**6) >= 10**6
