"""Test the bootstrap against its theoretical distributions and a row-level reference implementation."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from coppice.operators import bootstrap
from coppice.operators.bootstrap import (
    draw_replicates,
    resample_rows,
    count_vote_patterns,
)
from coppice.queries import predictions
from coppice.session import session_settings
from coppice.settings import OFFICIAL_MODELS
from tests.helpers import (
    assert_same_rows,
    limits,
    records,
    run_named_sql,
    read_records,
    write_with_reference_schema,
)


def f1_score(y_true: np.ndarray, y_pred: np.ndarray) -> np.ndarray:
    return (
        2
        * (y_true & y_pred).sum(axis=-1)
        / np.maximum(y_true.sum(axis=-1) + y_pred.sum(axis=-1), 1)
    )


def reference_bootstrap_metrics(
    y_true: np.ndarray, preds_by_model: dict[str, np.ndarray]
) -> tuple[str, dict]:
    """Return the best model by F1 and, per model and metric, the observed value followed by 8,000 row-level replicates."""
    rng = np.random.default_rng(1)
    class_indices = [
        np.flatnonzero(y_true == label).astype(np.int32) for label in (False, True)
    ]
    sample_indices = np.hstack(
        [
            np.vstack([indices, rng.choice(indices, (8000, len(indices)))])
            for indices in class_indices
        ]
    )
    model_names = [name for name in OFFICIAL_MODELS if name in preds_by_model] + sorted(
        set(preds_by_model) - set(OFFICIAL_MODELS)
    )
    scores = {
        name: f1_score(y_true[sample_indices], preds_by_model[name][sample_indices])
        for name in model_names
    }
    best_model = max(model_names, key=lambda name: scores[name][0])
    metrics = {}
    for name in model_names:
        metrics[name, "accuracy"] = (y_true == preds_by_model[name])[
            sample_indices
        ].mean(axis=1)
        metrics[name, "f1_score"], metrics[name, "f1_difference"] = (
            scores[name],
            scores[name] - scores[best_model],
        )
    return best_model, metrics


def assert_plausible_interval(
    row: dict, point_estimate: float, reference_values: np.ndarray
) -> None:
    assert point_estimate == pytest.approx(reference_values[0])
    q01, q05, q95, q99 = np.quantile(reference_values[1:], [0.01, 0.05, 0.95, 0.99])
    assert (
        q01 - 1e-12 <= row["ci_lower"] <= q05 + 1e-12
        and q95 - 1e-12 <= row["ci_upper"] <= q99 + 1e-12
    )


@pytest.fixture(scope="module")
def common_rows(awkward_dir) -> dict:
    """Return labels and per-model predictions on the test rows shared by all models, for each run with both classes."""
    runs = defaultdict(lambda: defaultdict(dict))
    for row in run_named_sql(awkward_dir, "usable_predictions"):
        if row["side"] == "test":
            runs[row["run_id"]][row["model_name"]][row["row_id"], row["y_true"]] = row[
                "y_pred"
            ]
    common_by_run = {}
    for run_id, preds_by_model in runs.items():
        common_keys = sorted(set.intersection(*map(set, preds_by_model.values())))
        y_true = np.array([label == 1 for _, label in common_keys])
        if 0 < y_true.sum() < len(y_true):
            common_by_run[run_id] = y_true, {
                name: np.array([preds[key] == 1 for key in common_keys])
                for name, preds in preds_by_model.items()
            }
    return common_by_run


def test_replicates_are_binomial_and_paired(spark, awkward_dir, common_rows):
    replicates = (
        predictions.bootstrap_replicates(spark, awkward_dir)
        .toPandas()
        .sort_values("resample_no")
    )
    groups = dict(list(replicates.groupby(["run_id", "model_name"])))
    assert set(groups) == {
        (run_id, name)
        for run_id, (_, preds_by_model) in common_rows.items()
        for name in preds_by_model
    }
    for (run_id, name), group in groups.items():
        y_true, preds_by_model = common_rows[run_id]
        assert group["resample_no"].tolist() == list(range(2000))
        for count_col, size_col, y_pred in (
            ("tp", "yes_rows", preds_by_model[name][y_true]),
            ("fp", "no_rows", preds_by_model[name][~y_true]),
        ):
            variance = len(y_pred) * y_pred.var()
            assert set(group[size_col]) == {len(y_pred)}
            assert group[count_col].mean() == pytest.approx(
                y_pred.sum(), abs=6 * (variance / 2000) ** 0.5
            )
            assert group[count_col].var() == pytest.approx(variance, rel=0.3)
        assert np.allclose(
            group["f1_score"],
            2 * group["tp"] / (group["tp"] + group["fp"] + group["yes_rows"]),
        )
    assert groups[-4, "alpha"]["tp"].tolist() == groups[-4, "zeta"]["tp"].tolist()


def test_intervals_and_paired_differences_match_reference(
    spark, awkward_dir, common_rows
):
    reference = {
        run_id: reference_bootstrap_metrics(*run) for run_id, run in common_rows.items()
    }
    intervals = records(predictions.bootstrap_intervals(spark, awkward_dir))
    differences = records(predictions.paired_f1_differences(spark, awkward_dir))
    assert (
        len(intervals)
        == 2 * len(differences)
        == 2 * sum(len(preds_by_model) for _, preds_by_model in common_rows.values())
    )
    for row in intervals:
        assert (row["n_rows"], row["confidence_level"], row["resamples"]) == (
            len(common_rows[row["run_id"]][0]),
            0.95,
            2000,
        )
        assert_plausible_interval(
            row,
            row["point_estimate"],
            reference[row["run_id"]][1][row["model_name"], row["metric"]],
        )
    for row in differences:
        best_model, metrics = reference[row["run_id"]]
        assert (row["reference_model"], row["includes_zero"]) == (
            best_model,
            row["ci_lower"] <= 0 <= row["ci_upper"],
        )
        assert_plausible_interval(
            row, row["point_difference"], metrics[row["model_name"], "f1_difference"]
        )


def test_intervals_are_invariant_to_row_order_and_duplicates(
    spark, awkward_dir, tmp_path
):
    reordered_dir = write_with_reference_schema(
        awkward_dir,
        tmp_path,
        "predictions",
        read_records(awkward_dir, "predictions")[::-1] * 2,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = records(predictions.bootstrap_intervals(spark, reordered_dir))
    assert_same_rows(
        actual, records(predictions.bootstrap_intervals(spark, awkward_dir))
    )


def test_row_resamples_preserve_class_sizes_across_blocks(spark):
    df = spark.range(24_000).selectExpr(
        "id * 7 AS row_id", "IF(id % 8 = 0, 'yes', 'no') AS y"
    )
    resamples = resample_rows(df, 100).toPandas()
    assert not resamples.duplicated(["resample_no", "row_id"]).any()
    assert ((resamples["row_id"] % 56 == 0) == (resamples["y"] == "yes")).all()
    for label, size in (("yes", 3000), ("no", 21_000)):
        class_rows = resamples[resamples["y"] == label]
        assert (
            class_rows.groupby("resample_no")["times_drawn"].sum().tolist()
            == [size] * 100
        )
        assert 1 - len(class_rows) / 100 / size == pytest.approx(
            (1 - 1 / size) ** size, abs=0.2 / size**0.5
        )
        assert class_rows.groupby("row_id")["times_drawn"].sum().var() == pytest.approx(
            100, rel=0.1
        )
    with limits(spark, window_rows=5000):
        rerun_checksum = (
            resample_rows(df.repartition(5), 100)
            .selectExpr("sum(row_id * resample_no * times_drawn)")
            .first()[0]
        )
    assert (
        rerun_checksum
        == (
            resamples["row_id"] * resamples["resample_no"] * resamples["times_drawn"]
        ).sum()
    )


def test_row_resamples_cover_test_set_and_require_both_labels(
    spark, awkward_dir, listed_rows
):
    sampled_df = (
        predictions.stratified_resamples(spark, awkward_dir)
        .select("row_id", "y")
        .distinct()
    )
    assert_same_rows(
        records(sampled_df),
        listed_rows.loc[listed_rows["side"] == "test", ["row_id", "y"]].to_dict(
            "records"
        ),
    )
    assert resample_rows(sampled_df.where("y = 'no'"), 10).count() == 0


@pytest.mark.parametrize(
    "arguments", [{"resamples": 1}, {"confidence": 0}, {"confidence": 1}]
)
def test_rejects_invalid_bootstrap_arguments(spark, small_dir, arguments):
    with pytest.raises(ValueError):
        predictions.bootstrap_intervals(spark, small_dir, **arguments)


def test_draws_replicates_in_blocks_for_many_models(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "CELLS_PER_BLOCK", 100 * 2000)
    predictions_df = (
        spark.range(1500 * 30)
        .selectExpr("id div 30 AS row_id", "id % 30 AS model")
        .selectExpr(
            "1L AS run_id",
            "string(model) AS model_name",
            "row_id",
            "int(row_id % 5 = 0) AS y_true",
            "IF(model = 0, 1, int(hash(row_id, greatest(model, 2)) % 3 = 0)) AS y_pred",
        )
    )
    with limits(spark, window_rows=200):
        replicates = (
            draw_replicates(count_vote_patterns(predictions_df))
            .toPandas()
            .sort_values(["model_name", "resample_no"])
        )
    rerun_replicates = (
        draw_replicates(count_vote_patterns(predictions_df))
        .toPandas()
        .sort_values(["model_name", "resample_no"])
    )
    assert replicates.to_numpy().tolist() == rerun_replicates.to_numpy().tolist()
    replicates_by_model = dict(list(replicates.groupby("model_name")))
    assert set(zip(replicates_by_model["0"]["tp"], replicates_by_model["0"]["fp"])) == {
        (300, 1200)
    }
    assert (
        replicates_by_model["1"]["fp"].tolist()
        == replicates_by_model["2"]["fp"].tolist()
    )
    for group in replicates_by_model.values():
        for count_col, size in (("tp", 300), ("fp", 1200)):
            observed = group[f"observed_{count_col}"].iloc[0]
            variance = observed * (1 - observed / size)
            assert group[count_col].mean() == pytest.approx(
                observed, abs=6 * (variance / 2000) ** 0.5
            )
            assert group[count_col].var() == pytest.approx(variance, rel=0.3)
