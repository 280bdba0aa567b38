"""Tests for how audits of stored results report the results they exclude."""

from __future__ import annotations

from coppice.queries import run_records
from coppice.settings import OFFICIAL_MODELS
from coppice.sources.results import ResultStore
from tests.helpers import assert_same_rows, records, run_named_sql


def test_unreadable_artifacts_are_reported(spark, awkward_dir, tmp_path):
    run_records.artifact_metrics(spark, awkward_dir, str(tmp_path))
    expected = [
        {"artifact_id": row["artifact_id"]}
        for row in run_named_sql(awkward_dir, "current_documents")
        if row["document"] is None and row["artifact_name"] in OFFICIAL_MODELS
    ]
    assert expected
    assert_same_rows(
        records(ResultStore(spark, str(tmp_path)).read_table("unreadable")), expected
    )


def test_every_run_is_either_compared_or_rejected_with_a_reason(
    spark, awkward_dir, tmp_path
):
    compared_run_ids = {
        row["run_id"]
        for row in records(
            run_records.gated_model_comparison(spark, awkward_dir, str(tmp_path))
        )
    }
    rejected_rows = records(ResultStore(spark, str(tmp_path)).read_table("refused"))
    reasons = {
        (row["run_id"], row["model_name"]): row["reason"] for row in rejected_rows
    }
    all_run_ids = {
        row["run_id"] for row in run_named_sql(awkward_dir, "current_documents")
    }
    assert {run_id for run_id, _ in reasons} == all_run_ids - compared_run_ids
    assert {"absent", "missing_figures"} < set(reasons.values())
    for row in run_named_sql(awkward_dir, "identity_mismatches"):
        assert (
            row["verdict"] == "ok"
            or reasons[row["run_id"], row["artifact_name"]] == row["verdict"]
        )


def test_artifact_store_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        records(run_records.artifact_store_merge(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(second, first)
