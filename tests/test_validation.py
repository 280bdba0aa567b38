"""Check cross-validation, hyperparameter search and ablation against individually fitted reference trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.ml.linalg import SparseVector

from coppice.operators.estimators import (
    EncoderModel,
    build_classifier_pipeline,
    cross_validate_classifier,
)
from coppice.operators.selection import FOLD_METRICS
from coppice.queries import validation
from coppice.queries.inputs import load_train_contacts
from coppice.settings import LIMITS, TUNED, TreeSettings, weight_candidates
from coppice.sources.results import ResultStore
from coppice.spec import CALLS, CategoricalColumn, DataSpec
from tests import brute_force
from tests.awkward_tables import make_contact
from tests.helpers import assert_same_rows, records, write_with_reference_schema


def reference_cv_statistics(train_rows, settings: TreeSettings) -> dict:
    folds = brute_force.cross_validate(train_rows, settings)
    summary = {f"f1_{fold['fold']}": fold["f1_score"] for fold in folds}
    for name, column in FOLD_METRICS.items():
        values = [fold[column] for fold in folds]
        summary |= {
            f"mean_{name}": float(np.mean(values)),
            f"std_{name}": float(np.std(values)),
        }
    summary["train_cv_f1_gap"] = (
        float(np.mean([fold["train_f1"] for fold in folds])) - summary["mean_f1"]
    )
    return summary


def assert_cv_matches_brute_force(
    row: dict, train_rows, settings: TreeSettings
) -> None:
    assert_same_rows(
        [row],
        [
            {
                name: value
                for name, value in reference_cv_statistics(train_rows, settings).items()
                if name in row
            }
        ],
    )


def test_fold_metrics_match_brute_force(spark, awkward_dir, train_rows):
    assert_same_rows(
        records(validation.cross_validation_folds(spark, awkward_dir)),
        brute_force.cross_validate(train_rows, TUNED),
    )


def test_only_folds_with_training_and_validation_rows_are_scored(
    spark, small_dir, tmp_path
):
    write_with_reference_schema(
        small_dir,
        tmp_path,
        "contacts",
        [make_contact(1), make_contact(2, y="yes"), make_contact(3)],
    )
    split_rows = [
        {"row_id": row_id, "side": "train", "fold": fold}
        for row_id, fold in ((1, 0), (2, 0), (3, 3))
    ]
    data_dir = write_with_reference_schema(
        small_dir, tmp_path, "saved_split", split_rows
    )
    assert_same_rows(
        records(validation.cross_validation_folds(spark, data_dir)),
        [
            {"fold": 0, "accuracy": 0.5, "f1_score": 0.0, "roc_auc": 0.5, "leaves": 1},
            {"fold": 3, "accuracy": 1.0, "f1_score": 0.0, "roc_auc": None, "leaves": 1},
        ],
    )


def test_grid_search(spark, awkward_dir, train_rows, tmp_path):
    grid = sorted(
        records(validation.grid_search(spark, awkward_dir, str(tmp_path))),
        key=lambda row: row["candidate_order"],
    )
    settings = [TreeSettings(**{name: row[name] for name in LIMITS}) for row in grid]
    assert len(set(settings)) == 216
    assert [settings[index] for index in (1, 6, 36)] == [
        TreeSettings(max_depth=5, min_samples_split=5),
        TreeSettings(max_depth=5, min_samples_leaf=2),
        TreeSettings(max_depth=7),
    ]
    f1_means = [round(row["mean_f1"], 9) for row in grid]
    assert [row["f1_rank"] for row in grid] == [
        1 + sum(other > mean for other in f1_means) for mean in f1_means
    ]
    (best_index,) = [row["candidate_order"] for row in grid if row["selected"]]
    assert best_index == f1_means.index(max(f1_means))
    for index in (best_index, 0, 47, 88, 129, 170, 180, 215):
        assert_cv_matches_brute_force(grid[index], train_rows, settings[index])
    refitted_df = ResultStore(spark, str(tmp_path)).read_table("trees/tuned")
    assert_same_rows(
        records(refitted_df),
        brute_force.grow(train_rows, settings[best_index]).records(),
    )


def test_validation_curves(spark, awkward_dir, train_rows):
    curves = records(validation.validation_curves(spark, awkward_dir))
    rows_by_param = {
        (row["parameter_name"], row["parameter_value"]): row for row in curves
    }
    assert len(rows_by_param) == 19
    assert (
        len(
            {rows_by_param[param]["mean_f1"] for param in TreeSettings().limits.items()}
        )
        == 1
    )
    for name, index, value in (
        ("max_depth", 0, 3),
        ("min_samples_split", 4, 50),
        ("min_samples_leaf", 5, 50),
    ):
        assert rows_by_param[name, value]["candidate_order"] == index
        assert_cv_matches_brute_force(
            rows_by_param[name, value], train_rows, TreeSettings(**{name: value})
        )


def test_pruning_validation(spark, awkward_dir, train_rows):
    rows_by_candidate = {
        (row["criterion"], row["candidate_order"]): row
        for row in records(validation.pruning_validation(spark, awkward_dir))
    }
    assert len(rows_by_candidate) == 80
    for criterion, index in (
        ("gini", 0),
        ("gini", 31),
        ("gini", 39),
        ("entropy", 33),
        ("entropy", 38),
    ):
        row = rows_by_candidate[criterion, index]
        assert row["ccp_alpha"] == pytest.approx(
            index and 1e-6 * 5000 ** ((index - 1) / 38)
        )
        settings = TreeSettings(criterion=criterion, ccp_alpha=row["ccp_alpha"])
        assert_cv_matches_brute_force(row, train_rows, settings)
        refit_tree = brute_force.grow(train_rows, settings)
        assert_same_rows(
            [row],
            [
                {
                    **refit_tree.sizes(),
                    "full_train_f1": brute_force.evaluate_tree(refit_tree, train_rows)[
                        "f1_score"
                    ],
                }
            ],
        )


def test_class_weight_validation(spark, awkward_dir, train_rows):
    rows = sorted(
        records(validation.class_weight_validation(spark, awkward_dir)),
        key=lambda row: row["candidate_order"],
    )
    assert [row["weight_label"] for row in rows[:4]] == [
        "None",
        "balanced",
        "no=1, yes=1.5",
        "no=1, yes=2",
    ]
    for row, settings in zip(rows, weight_candidates(), strict=True):
        assert_cv_matches_brute_force(row, train_rows, settings)
    best_row = max(
        rows, key=lambda row: (round(row["mean_f1"], 9), round(row["mean_recall"], 9))
    )
    assert [row for row in rows if row["selected"]] == [best_row]


def test_feature_ablation(spark, awkward_dir, listed_rows):
    expected = [
        {"dropped_column": "none", **brute_force.fit_and_evaluate(listed_rows, TUNED)}
    ]
    for name in CALLS.predictor_names:
        expected.append(
            {
                "dropped_column": name,
                **brute_force.fit_and_evaluate(
                    listed_rows, replace(TUNED, dropped=(name,))
                ),
            }
        )
    for row in expected:
        row["f1_change"] = row["f1_score"] - expected[0]["f1_score"]
    assert_same_rows(records(validation.feature_ablation(spark, awkward_dir)), expected)


@pytest.mark.parametrize(
    "make_classifier", [lambda: None, lambda: LinearSVC(maxIter=5)]
)
def test_custom_classifier_beats_chance_on_held_out_folds(
    spark, small_dir, make_classifier
):
    folds = records(
        validation.custom_estimator_validation(spark, small_dir, make_classifier())
    )
    n_rows = load_train_contacts(spark, small_dir).count()
    assert sorted(row["fold"] for row in folds) == [0, 1, 2, 3, 4]
    assert sum(row["validation_rows"] for row in folds) == n_rows
    assert all(
        row["fitting_rows"] + row["validation_rows"] == n_rows and row["roc_auc"] > 0.7
        for row in folds
    )


def test_custom_decision_stump_matches_hand_computed_metrics(
    spark, small_dir, tmp_path
):
    # In each fold, 3 of the 4 contacts with a loan subscribe, as do 2 of the 12 without one.
    loan_labels = (
        [("yes", "yes")] * 3
        + [("yes", "no")]
        + [("no", "yes")] * 2
        + [("no", "no")] * 10
    )
    contacts = [
        make_contact(row_id, loan=loan, y=label)
        for row_id, (loan, label) in enumerate(loan_labels * 5)
    ]
    write_with_reference_schema(small_dir, tmp_path, "contacts", contacts)
    split_rows = [
        {"row_id": row_id, "side": "train", "fold": row_id // 16}
        for row_id in range(80)
    ]
    data_dir = write_with_reference_schema(
        small_dir, tmp_path, "saved_split", split_rows
    )
    expected = {
        "accuracy": 13 / 16,
        "precision_score": 3 / 4,
        "recall_score": 3 / 5,
        "f1_score": 2 / 3,
    }
    assert_same_rows(
        records(
            validation.custom_estimator_validation(
                spark, data_dir, DecisionTreeClassifier(maxDepth=1)
            )
        ),
        [
            {"fold": fold, **expected, "roc_auc": (3 / 5 + 10 / 11) / 2}
            for fold in range(5)
        ],
    )


def test_encoder_stage_uses_training_vocabulary_and_supports_save_and_load(
    spark, small_dir, tmp_path
):
    df = load_train_contacts(spark, small_dir).selectExpr(
        "*", "double(y = 'yes') AS label"
    )
    model = build_classifier_pipeline(DecisionTreeClassifier(maxDepth=2)).fit(
        df.where("job != 'retired'")
    )
    assert "job_retired" not in model.stages[0].encoder.feature_names
    encoded_row = model.stages[0].encoder.transform(model.transform(df)).first()
    assert isinstance(encoded_row.features, SparseVector)
    assert encoded_row.features == SparseVector(
        encoded_row.n_features, encoded_row.indices, encoded_row.amounts
    )
    model.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        *(
            records(fitted.transform(df).select("row_id", "prediction"))
            for fitted in (reloaded, model)
        )
    )
    with pytest.raises(ValueError, match="estimator"):
        build_classifier_pipeline(None)


def test_rows_are_encoded_once_per_distinct_vocabulary(spark, monkeypatch):
    df = spark.range(100).selectExpr(
        "int(id % 5) AS fold",
        "IF(id = 0, 'rare', string(id % 2)) AS job",
        "IF(id % 2 = 1, 'yes', 'no') AS y",
    )
    transform_calls = []
    n_features_by_fold = {}
    transform = EncoderModel._transform
    monkeypatch.setattr(
        EncoderModel,
        "_transform",
        lambda *args: transform_calls.append(args) or transform(*args),
    )

    class SpyClassifier(DecisionTreeClassifier):
        def _fit(self, dataset):
            train_rows = dataset.collect()
            (held_out_fold,) = set(range(5)) - {row.fold for row in train_rows}
            n_features_by_fold[held_out_fold] = train_rows[0].features.size
            return super()._fit(dataset)

    scores_df = cross_validate_classifier(
        df, SpyClassifier(), DataSpec((CategoricalColumn("job", ("0", "1", "rare")),))
    )
    assert [row["validation_rows"] for row in records(scores_df)] == [20] * 5
    assert n_features_by_fold == {0: 2, 1: 3, 2: 3, 3: 3, 4: 3}
    assert len(transform_calls) == 2
