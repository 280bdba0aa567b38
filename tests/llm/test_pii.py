"""Tests that strict PII spans match a regex reference and the tree model detects ambiguous spans.

All addresses and numbers are synthetic test data.
"""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import queries
from coppice.llm.kernels.pii_spans import KINDS, find_strict_spans
from coppice.llm.kernels.surrogates import generate_annotated_snippet
from coppice.llm.pii import (
    fit_detector,
    redact,
    generate_synthetic_annotations,
    with_pii,
)
from tests.helpers import records, read_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_pii_spans(text: str) -> list[tuple[int, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        weighted_digits = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(number - 9 * (number > 9) for number in weighted_digits) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_annotations(
            make_documents(spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 3000))])
        )
    )


TEXT_FRAGMENTS = [
    *"a_@.+- ()0719é",
    "b@c.d",
    "255",
    "256",
    "0001",
    "1.2.3",
    "4111111111111111",
    "+1 555 0100 ",
    "000000",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference(text):
    assert sorted(find_strict_spans(text)) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("é😀 write to kim.lee@example.org.", "é😀 write to [EMAIL]."),
        ("kim [at] example [dot] org answers", "[EMAIL] answers"),
        ("Please call (202) 555-0143 today", "Please call [PHONE] today"),
        ("SSN: 219-09-9999, thanks", "SSN: [NATIONAL_ID], thanks"),
        ("pay into GB82 WEST 1234 5698 7654 32 now", "pay into [IBAN] now"),
        ("from 2001:db8::8a2e:370 or 192.0.2.44", "from [IP] or [IP]"),
        ("card 4111.1111.1111.1111 expires", "card [CARD] expires"),
        ("phone 2025550143 please", "phone [PHONE] please"),
        *(
            (text, text)
            for text in (
                "order 2025550143 shipped",
                "on 2021-03-14 at 12:30:05",
                "about 1 250 000 people",
                "pi is 3.1415926 roughly",
                "ISBN 978-3-161-48410-0",
                "std::vector and look at this.Then",
                "from 1999-2004 on",
            )
        ),
    ],
)
def test_redaction_depends_on_format_and_context(detector, text, redacted):
    assert detector.redact([text]).to_pylist() == [redacted]


def test_detector_is_accurate_and_calibrated_on_held_out_snippets(detector):
    snippets = [
        generate_annotated_snippet(seed, generate_text(2, 500).split())
        for seed in range(50_000, 51_500)
    ]
    predictions = detector.spans([snippet["text"] for snippet in snippets]).to_pylist()
    expected_spans = {
        (i, span["start"], span["end"])
        for i, snippet in enumerate(snippets)
        for span in snippet["spans"]
    }
    predicted_spans = {
        (i, span["start"], span["end"]): span
        for i, spans in enumerate(predictions)
        for span in spans
    }
    model_probabilities = {
        span_key: span["probability"]
        for span_key, span in predicted_spans.items()
        if not span["certain"]
    }
    assert len(expected_spans & predicted_spans.keys()) > 0.95 * len(expected_spans)
    precision = len(expected_spans & model_probabilities.keys()) / len(
        model_probabilities
    )
    assert precision > 0.95 and sum(model_probabilities.values()) / len(
        model_probabilities
    ) == pytest.approx(precision, abs=0.03)


def test_detector_runs_in_linear_time_on_adversarial_input(detector):
    start = time.process_time()
    detector.spans(
        [
            fragment * 100_000 + "@"
            for fragment in ("a", "1", "a.", "+1", "a@", ":", " at ")
        ]
        + ["1 " * 5000]
    )
    assert time.process_time() - start < 60


def test_handles_edge_case_rows_and_empty_input(spark, detector):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_ROWS, (1, generate_text(3, 30_000) + " kim@example.org")]
        )
    )
    rows = records(with_pii(docs, detector))
    assert_extra_columns_unchanged(rows, "spans")
    assert [len(row["spans"]) for row in rows] == [0] * len(EDGE_CASE_ROWS) + [1]
    assert [row["text"] for row in records(redact(docs, detector))][:-1] == [
        text for _, text in EDGE_CASE_ROWS
    ]
    assert (
        with_pii(
            docs.limit(0),
            fit_detector(generate_synthetic_annotations(docs.limit(0), 200)),
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no candidate"):
        fit_detector(generate_synthetic_annotations(docs, 0))


def test_job_reports_strict_spans(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(medium_dir, "documents")
    }
    rows = records(queries.pii_spans(spark, medium_dir))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = reference_pii_spans(texts[row["doc_id"]])
        spans.sort(key=lambda span: span[::2])
        serialised_spans = ",".join(
            f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans
        )
        assert (row["spans"], row["base_sha256"]) == (
            serialised_spans,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in KINDS[:4]] == [
            serialised_spans.count(kind) for kind in KINDS[:4]
        ]
