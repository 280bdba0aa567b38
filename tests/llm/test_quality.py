"""Tests that the hinge-loss solver converges to the optimum and the quality classifier generalises to held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from coppice.llm import queries
from coppice.llm.kernels.calibration import Calibration, sigmoid
from coppice.llm.kernels.svm import (
    BIAS_FEATURE,
    dual_coordinate_descent,
    extract_binary_features,
    log_count_ratios,
)
from coppice.llm.quality import fit_quality, with_quality
from tests.helpers import records, read_records, write_with_reference_schema
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    make_labelled_examples,
    generate_text,
    with_conflicting_columns,
)


def test_solver_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3)) / 2
    labels = np.sign(points @ [1, -2, 0.5] + 0.3 + rng.normal(size=60) / 2)
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], labels, 2.0, 1e-9, 5000
    )

    def loss(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 2
            * np.maximum(
                1 - labels * (points @ params[:3] + params[3] * BIAS_FEATURE), 0
            ).sum()
        )

    solution = np.append(weights[:3], bias / BIAS_FEATURE)
    assert (
        loss(solution)
        <= min(
            loss(solution + perturbation)
            for perturbation in rng.normal(size=(500, 4)) * 1e-3
        )
        + 1e-7
    )


def test_log_count_ratios_and_calibration():
    ratios = log_count_ratios(
        np.array([0, 100, 0, 100]), np.array([0, 0, 300, 300]), 0.75
    )
    assert (
        ratios[0] == ratios[3] == 0
        and ratios[2] == pytest.approx(-ratios[1])
        and ratios[2] > 2
    )
    margins = np.linspace(-2, 2, 40_000)
    calibration = Calibration.fit(
        margins,
        np.random.default_rng(0).random(len(margins)) < sigmoid(3 * margins - 1),
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((3, -1), abs=0.1)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["ba ko ko", "ko", "", "ko | Mi!! 12", generate_text(1, 50)]
    text_indices, feature_ids = extract_binary_features(texts)
    assert [feature_ids[text_indices == i].tolist() for i in range(5)] == [
        extract_binary_features([text])[1].tolist() for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (
            (generate_text(seed, 40), 1)
            if seed < 100
            else (generate_text(seed, 30) + " buy now", 0)
        )
        for seed in range(150)
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, generate_text(500, 40)),
                (2, generate_text(501, 40) + " buy now"),
            ],
        )
    )
    scored = records(
        with_quality(docs, fit_quality(make_labelled_examples(spark, rows)))
    )
    assert_extra_columns_unchanged(scored, "score")
    assert (
        all(0 <= row["score"] <= 1 for row in scored)
        and scored[0]["score"] == scored[1]["score"]
    )
    assert scored[-2]["score"] > 0.5 > scored[-1]["score"]
    untrained_model = fit_quality(make_labelled_examples(spark, []))
    assert {row["score"] for row in records(with_quality(docs, untrained_model))} == {
        0.5
    }
    assert (
        min(
            row["score"]
            for row in records(
                with_quality(
                    docs, fit_quality(make_labelled_examples(spark, rows[:20]))
                )
            )
        )
        > 0.5
    )
    assert with_quality(docs.limit(0), untrained_model).count() == 0


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = {
        row["doc_id"]: row for row in records(queries.quality_scores(spark, medium_dir))
    }
    labels = read_records(medium_dir, "labels")
    held_out_labels = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                row["quality"] == scored[row["doc_id"]]["predicted"]
                for row in held_out_labels
            ]
        )
        > 0.97
    )
    write_with_reference_schema(
        medium_dir, tmp_path, "documents", read_records(medium_dir, "documents")
    )
    flipped_labels = [
        {**row, "quality": row["quality"] ^ scored[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    rescored = records(
        queries.quality_scores(
            spark,
            write_with_reference_schema(medium_dir, tmp_path, "labels", flipped_labels),
        )
    )
    assert {row["doc_id"]: row for row in rescored} == scored
