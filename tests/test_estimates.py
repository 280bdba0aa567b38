"""Test that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from coppice.operators.profile import estimate_cardinality, estimate_quantiles
from coppice.queries import predictions, profile
from coppice.spec import DataSpec, NumericColumn
from tests.helpers import records, run_named_sql, read_records


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    values = defaultdict(list)
    for cell in run_named_sql(data_dir, "number_cells"):
        values[cell["branch_id"], cell["column_name"]].append(cell["amount"])
    estimates = records(profile.approx_numeric_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(values)
    for row in estimates:
        sorted_values = sorted(values[row["branch_id"], row["column_name"]])
        quantile = row["percentile_no"] / 100
        assert row["n_rows"] == len(sorted_values) and row["estimate"] in sorted_values
        assert (
            bisect_left(sorted_values, row["estimate"])
            <= (quantile + 0.001) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, row["estimate"])
            >= (quantile - 0.001) * len(sorted_values) - 1
        )


def test_quantiles_of_large_integers_are_input_values_within_rank_error_bound(spark):
    min_value, n_rows = 2**62 + 1, 2_000_000
    df = spark.range(n_rows).selectExpr("0 AS team", f"{min_value} + 2 * id AS balance")
    for row in records(
        estimate_quantiles(df, "team", DataSpec((NumericColumn("balance"),)))
    ):
        rank, remainder = divmod(row["estimate"] - min_value, 2)
        assert remainder == 0 and rank / n_rows == pytest.approx(
            row["percentile_no"] / 100, abs=0.001
        )


def test_cardinality_is_within_five_percent(spark, data_dir):
    contacts = read_records(data_dir, "contacts")
    estimates = records(profile.approx_cardinality(spark, data_dir))
    assert len(estimates) == 18
    for row in estimates:
        values = [contact[row["column_name"]] for contact in contacts]
        assert row["null_rows"] == values.count(None)
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.05)


def test_cardinality_is_invariant_to_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 300_000, 1, 1)
    duplicated_df = spark.range(0, 900_000, 1, 7).selectExpr("id % 300000 AS id")
    unique_estimate, duplicated_estimate = (
        estimate_cardinality(df, ["id"]).first().distinct_estimate
        for df in (unique_df, duplicated_df)
    )
    assert unique_estimate == duplicated_estimate == pytest.approx(300_000, rel=0.05)


def test_binned_auc_error_is_limited_to_near_ties(spark, data_dir):
    scores = defaultdict(lambda: ([], []))
    for row in run_named_sql(data_dir, "usable_predictions"):
        if row["score"] is not None and 0 <= row["score"] <= 1:
            scores[row["run_id"], row["model_name"], row["side"]][row["y_true"]].append(
                row["score"]
            )
    estimates = records(predictions.approx_roc_auc(spark, data_dir))
    assert len(estimates) == len(scores)
    for row in estimates:
        negative_scores, positive_scores = scores[
            row["run_id"], row["model_name"], row["side"]
        ]
        assert (row["no_rows"], row["yes_rows"]) == (
            len(negative_scores),
            len(positive_scores),
        )
        if not (negative_scores and positive_scores):
            assert row["auc_estimate"] is None
            continue
        margins = np.subtract.outer(positive_scores, negative_scores)
        tie_correction = (margins == 0).mean() / 2
        lower_bound = (margins > 0.001).mean() + tie_correction
        upper_bound = (margins >= -0.001).mean() - tie_correction
        assert lower_bound - 1e-12 <= row["auc_estimate"] <= upper_bound + 1e-12
