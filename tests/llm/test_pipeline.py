"""Tests that each pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import records, read_records, write_with_reference_schema
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def test_drops_injected_documents_at_expected_stage_and_keeps_clean_ones(
    spark, medium_dir, tmp_path
):
    benchmark_text = read_records(medium_dir, "benchmark")[0]["text"]
    # Synthetic cases: toxic text, a shared footer, a duplicate exposed by footer removal, and benchmark contamination.
    injected_docs = {
        5000 + n: f"{generate_text(n, 60)}\nSubscribe to our newsletter"
        for n in range(10)
    }
    injected_docs |= {
        6000: f"{generate_text(20, 50)} you stupid idiot",
        6001: generate_text(0, 60).upper(),
        6002: f"{generate_text(21, 50)} {benchmark_text}",
    }
    extra_docs = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in [*injected_docs.items(), *EDGE_CASE_ROWS]
    ]
    for table, extra_rows in (
        ("documents", extra_docs),
        ("labels", []),
        ("benchmark", []),
    ):
        input_dir = write_with_reference_schema(
            medium_dir,
            tmp_path / "in",
            table,
            read_records(medium_dir, table) + extra_rows,
        )
    packed = records(corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")))
    stage_outputs = [
        records(spark.read.parquet(str(tmp_path / "out" / name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    dropped_ids = [
        injected_docs.keys() - {row["doc_id"] for row in rows} for rows in stage_outputs
    ]
    assert dropped_ids == [{6000}, {6000}, {6000, 6001}, {6000, 6001, 6002}]
    assert all(
        list(rows[0]) == list(read_records(medium_dir, "documents")[0])
        for rows in stage_outputs
    )
    assert (
        len(stage_outputs[0]) == len(stage_outputs[1]) and len(stage_outputs[3]) > 750
    )
    assert all(
        row["n_chars"] == len(row["text"] or "")
        and "Subscribe" not in (row["text"] or "")
        for row in stage_outputs[3]
    )
    assert Counter(row["doc_id"] for row in packed if not row["piece"]) == Counter(
        row["doc_id"] for row in stage_outputs[3]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_extra_columns(spark, small_dir, stage):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *((n, f"footer\n{generate_text(n, 9)}") for n in range(10)),
            ],
        )
    )
    output_docs = stage(spark, docs, small_dir)
    assert output_docs.dtypes == docs.dtypes
    assert_extra_columns_unchanged(records(output_docs))


def test_handles_empty_input(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        input_dir = write_with_reference_schema(small_dir, tmp_path, table, [])
    assert corpus_pipeline.run(spark, input_dir).count() == 0
