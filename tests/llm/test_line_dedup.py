"""Tests that line deduplication matches an exact-count reference regardless of Bloom filter size."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import duckdb
import pytest

from coppice.llm import queries
from coppice.llm.line_dedup import FILTER_BYTES, drop_shared_lines, find_candidate_lines
from coppice.session import session_settings
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_frames import NO_BROADCAST

LINES = [
    "Menu",
    " MENU\t\r",
    "",
    "  ",
    "é",
    "É",
    " menu",
    "ok",
    *(generate_text(seed, 4) for seed in range(40)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (None, "Menu"),
    (70, "solo\nsolo\nsolo"),
    *[(71, "twin\nmenu")] * 3,
]
ROWS += [
    (doc_id, "\n".join(Random(doc_id).choices(LINES, k=doc_id % 7)))
    for doc_id in range(50)
]


def reference_line_dedup(min_docs: int, min_chars: int, keep_first: bool) -> Counter:
    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0])):
        for line_no, line in enumerate((text or "").split("\n")):
            docs_by_line[normalise(line)].add((doc_id, text))
            first_occurrence.setdefault(normalise(line), (doc_id, line_no))
    results = Counter()
    for doc_id, text in ROWS:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if len(normalise(line)) < min_chars
            or len(docs_by_line[normalise(line)]) < min_docs
            or keep_first
            and first_occurrence[normalise(line)] == (doc_id, line_no)
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    "arguments, settings",
    [
        ((3, 1, False), {}),
        ((2, 2, True), {}),
        ((2, 0, False), {}),
        (
            (3, 1, True),
            NO_BROADCAST
            | {
                FILTER_BYTES.key: "8",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            },
        ),
    ],
)
def test_drop_shared_lines_matches_reference(spark, arguments, settings):
    with session_settings(spark, settings):
        rows = records(
            drop_shared_lines(
                with_conflicting_columns(make_documents(spark, ROWS)).repartition(5),
                *arguments,
            )
        )
    assert_extra_columns_unchanged(rows, "n_lines")
    actual = Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    )
    assert actual == reference_line_dedup(*arguments)


@pytest.mark.parametrize("settings", [{}, {FILTER_BYTES.key: "64"}])
def test_candidate_lines_have_few_false_positives(spark, settings):
    docs = make_documents(
        spark, ((n, f"line {n}" + "\nfooter" * (n % 100 == 0)) for n in range(20_000))
    )
    with session_settings(spark, settings):
        assert 200 <= find_candidate_lines(docs).count() < 400


def test_handles_empty_input_and_rejects_invalid_min_docs(spark):
    assert drop_shared_lines(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        drop_shared_lines(make_documents(spark, []), min_docs=1)


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(queries.SHARED_LINE_REMOVAL_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(records(queries.shared_line_removal(spark, medium_dir)), expected)
