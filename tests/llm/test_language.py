"""Tests for forward-backward against brute-force enumeration, and for language identification on synthetic languages."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coppice.llm import queries
from coppice.llm.kernels.crf import forward_backward
from coppice.llm.language import fit_language, with_language
from tests.helpers import records, read_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ei ba keit zu ö st".split(),
    "cc": "ção lh ba qu em ã ês".split(),
}


def test_forward_backward_matches_brute_force():
    rng, lengths = np.random.default_rng(0), [4, 1, 5]
    scores = rng.normal(size=(3, 10))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((3, 10))
    expected_transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.cumsum([0, *lengths])):
        paths = list(product(range(3), repeat=end - start))
        emission_scores = [scores[path, range(start, end)].sum() for path in paths]
        weights = np.exp(
            np.add(
                emission_scores,
                [sum(map(transitions.item, pairwise(path))) for path in paths],
            )
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[path, range(start, end)] += probability
            for transition in pairwise(path):
                expected_transition_counts[transition] += probability
    actual = forward_backward(scores, np.repeat([0, 2, 3], lengths), transitions)
    assert np.allclose(actual[0], expected_marginals) and np.allclose(
        actual[1], expected_transition_counts
    )


def test_evidence_propagates_across_entire_chain():
    scores = np.zeros((2, 1000))
    scores[1, 500] = 3
    marginals, _ = forward_backward(scores, np.zeros(1000, int), 40 * np.eye(2))
    assert np.allclose(marginals[1], 1 / (1 + np.exp(-3)))


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 300, "bb": 30, "cc": 10}
    rows = [
        (generate_text(seed, 60, LANGUAGES[lang]), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [(None, "aa"), ("", "bb"), ("unlabelled", None)]
    return fit_language(
        with_conflicting_columns(
            spark.createDataFrame(rows, "text string, lang string")
        )
    )


def test_detects_code_switch_boundaries(spark, model):
    parts = [
        (lang, generate_text(1000 + size, size, LANGUAGES[lang]))
        for lang, size in (("bb", 15), ("aa", 70), ("cc", 15))
    ]
    text = " ".join(part for _, part in parts)
    row = with_language(make_documents(spark, [(1, text)]), model).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.7, abs=0.04))
    for segment, (lang, part) in zip(row.segments, parts, strict=True):
        start = text.index(part)
        assert tuple(segment) == (
            pytest.approx(start, abs=8),
            pytest.approx(start + len(part), abs=8),
            lang,
        )


def test_learns_every_language_when_languages_exceed_max_rows(spark):
    # Each synthetic language uses three unique ideographs.
    scripts = {
        f"l{n:03}": [chr(0x4E00 + 3 * n + offset) for offset in range(3)]
        for n in range(205)
    }
    train_rows, test_rows = (
        [(generate_text(seed, 12, script), lang) for lang, script in scripts.items()]
        for seed in (1, 2)
    )
    model = fit_language(
        spark.createDataFrame(train_rows, "text string, lang string"), max_rows=190
    )
    assert model.label([text for text, _ in test_rows]).field(
        "lang_pred"
    ).to_pylist() == list(scripts)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3"), (2, "́")])
    )
    rows = records(with_language(docs, model))
    assert_extra_columns_unchanged(rows, "score")
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] in LANGUAGES
                and 1 / 3 <= row["score"] <= 1
                and row["segments"]
            )
        else:
            assert (row["lang_pred"], row["score"], row["segments"]) == ("und", 0, [])
    untrained_model = fit_language(docs.limit(0).withColumn("lang", lit("aa")))
    assert {
        row["lang_pred"] for row in records(with_language(docs, untrained_model))
    } == {"und"}
    assert with_language(docs.limit(0), model).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(medium_dir, "documents")
    }
    rows = records(queries.language_labels(spark, medium_dir))
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
