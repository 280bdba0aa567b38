"""Tests for stratified splits, the leakage audit and experiment identities."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.errors import DataError, LeakageError
from coppice.operators.splitting import compute_part_sizes, stratify
from coppice.queries import splits
from coppice.session import session_settings
from coppice.sources.results import ResultStore
from tests.helpers import (
    assert_same_rows,
    limits,
    records,
    run_job_and_check_schema,
    run_named_sql,
    read_records,
    write_with_reference_schema,
)


@settings(database=None, deadline=None)
@given(st.integers(1, 10**12), st.integers(1, 500), st.integers(2, 9))
def test_split_sizes_are_exact_and_folds_are_balanced(no_count, yes_count, n_folds):
    sizes = compute_part_sizes({"no": no_count, "yes": yes_count}, 0.2, n_folds)
    test_count = -(-(no_count + yes_count) // 5)
    assert sizes["no"][0] + sizes["yes"][0] == test_count
    assert sizes["yes"][0] == math.floor(
        Fraction(test_count * yes_count, no_count + yes_count) + Fraction(1, 2)
    )
    assert (sum(sizes["no"]), sum(sizes["yes"])) == (no_count, yes_count)
    for fold_sizes in (
        sizes["no"][1:],
        sizes["yes"][1:],
        [a + b for a, b in zip(sizes["no"], sizes["yes"])][1:],
    ):
        assert min(fold_sizes) >= 0 and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_and_folds_match_target_sizes(spark, medium_dir, tmp_path):
    assignments = run_job_and_check_schema(
        splits.stratified_folds, spark, medium_dir, str(tmp_path)
    )
    assert_same_rows(
        assignments,
        [
            {"row_id": row["row_id"], "y": row["y"]}
            for row in run_named_sql(medium_dir, "valid_contacts")
        ],
    )
    assert_same_rows(
        assignments,
        run_job_and_check_schema(splits.stratified_split, spark, medium_dir),
    )
    assert_same_rows(
        records(ResultStore(spark, str(tmp_path)).read_table("membership")), assignments
    )
    counts = Counter((row["y"], row["side"], row["fold"]) for row in assignments)
    for label, sizes in compute_part_sizes(
        Counter(row["y"] for row in assignments), 0.2, 5
    ).items():
        assert [
            counts[label, "test", None],
            *(counts[label, "train", fold] for fold in range(5)),
        ] == sizes
    lowest_id_rows = sorted(assignments, key=lambda row: row["row_id"])[:3000]
    assert sum(row["side"] == "test" for row in lowest_id_rows) / 3000 == pytest.approx(
        0.2, abs=0.03
    )


def test_split_depends_only_on_the_valid_contacts_and_the_seed(
    spark, awkward_dir, tmp_path
):
    assignments = run_job_and_check_schema(splits.stratified_folds, spark, awkward_dir)
    clean_dir = write_with_reference_schema(
        awkward_dir, tmp_path, "contacts", run_named_sql(awkward_dir, "valid_contacts")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}), limits(
        spark, window_rows=2
    ):
        assert_same_rows(
            run_job_and_check_schema(splits.stratified_folds, spark, clean_dir),
            assignments,
        )
    reseeded = records(splits.stratified_folds(spark, awkward_dir, seed=7))
    assert Counter((row["y"], row["fold"]) for row in reseeded) == Counter(
        (row["y"], row["fold"]) for row in assignments
    )
    assert {(row["row_id"], row["side"]) for row in reseeded} != {
        (row["row_id"], row["side"]) for row in assignments
    }


def test_split_rejects_invalid_arguments_and_labels(spark):
    df = spark.range(10).selectExpr("id AS row_id", "'no' AS y")
    for kwargs in (
        {"test_size": 0},
        {"test_size": 1},
        {"test_size": float("nan")},
        {"folds": 1},
    ):
        with pytest.raises(ValueError):
            stratify(df, **kwargs)
    for invalid_df in (
        df,
        df.limit(0),
        df.selectExpr("row_id", "array('no', 'yes', 'maybe')[int(row_id % 3)] AS y"),
    ):
        with pytest.raises(DataError, match="both labels"):
            stratify(invalid_df)


def test_strict_audit_raises_on_overlap_but_still_writes_its_record(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(LeakageError, match="is_disjoint"):
        splits.leakage_audit(spark, awkward_dir, str(tmp_path), strict=True)
    record = ResultStore(spark, str(tmp_path)).read_json("split_audit")
    assert (
        record["overlap_ids"] > 0
        and record["label_not_in_encoded_features"]
        and record["sides_share_columns"]
    )


def test_equivalent_inputs_produce_identical_manifests(
    spark, awkward_dir, listed_rows, tmp_path
):
    write_with_reference_schema(
        awkward_dir,
        tmp_path / "tidy",
        "contacts",
        run_named_sql(awkward_dir, "valid_contacts"),
    )
    clean_dir = write_with_reference_schema(
        awkward_dir,
        tmp_path / "tidy",
        "saved_split",
        read_records(awkward_dir, "saved_split") * 2,
    )
    first, second = (
        splits.experiment_identity(spark, data_dir, str(tmp_path / name)).first()
        for name, data_dir in (("a", awkward_dir), ("b", clean_dir))
    )
    assert first == second
    assert (tmp_path / "a/split_manifest.json").read_bytes() == (
        tmp_path / "b/split_manifest.json"
    ).read_bytes()
    split_counts = Counter(listed_rows["side"])
    n_features = len(run_named_sql(awkward_dir, "onehot_vocabulary"))
    assert first[:7] == (
        len(listed_rows),
        split_counts["train"],
        split_counts["test"],
        n_features,
        0.2,
        42,
        '{"no":0,"yes":1}',
    )
