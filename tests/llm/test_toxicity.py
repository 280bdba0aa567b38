"""Test fuzzy matching against a reference edit distance, and the toxicity model on synthetic data."""

from __future__ import annotations

from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import queries
from coppice.llm.kernels.levenshtein import LexiconTrie, allowed_edits
from coppice.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    learn_lexicon,
    with_toxicity,
)
from coppice.session import session_settings
from tests.helpers import records, read_records, write_with_reference_schema
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    make_labelled_examples,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_frames import NO_BROADCAST

INSULTS = ("nitwit", "blockhead", "dunce")


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return min(
        costs + [edit_distance(a[2:], b[2:]) + 1] * (len(a) > 1 and a[:2] == b[1::-1])
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=12, unique=True),
    st.lists(st.text("abéx", min_size=1, max_size=11), min_size=1, max_size=30),
    st.sampled_from(["", "ab" * 3, "b" * 19]),
)
def test_lexicon_trie_finds_nearest_term(terms, words, suffix):
    terms, words = [term + suffix for term in terms], [word + suffix for word in words]
    lengths = np.array([len(word) for word in words])
    matches = LexiconTrie(terms).nearest(
        np.array([*map(ord, "".join(words))]), np.cumsum(lengths) - lengths, lengths
    )
    for word, term_index, edits in zip(words, *matches):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            (distance, index)
            for distance, index in distances
            if distance <= allowed_edits(terms[index])
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed, 40), 0) for seed in range(400)]
    rows += [
        (
            f"{generate_text(seed, 20)} {Random(seed).choice(INSULTS)} {generate_text(-seed, 20)}",
            1,
        )
        for seed in range(400, 460)
    ]
    rows += [(f"{generate_text(seed, 20)} dance", 0) for seed in range(5)] + [
        (f"zebra nitwit copy{n}", 1) for n in range(30)
    ]
    return fit_toxicity(make_labelled_examples(spark, rows), terms=["Scoundrel"])


def test_lexicon_includes_insults_but_not_benign_words_from_near_duplicates(model):
    assert {
        term for term, weight in zip(model.terms, model.weights) if weight > 0.9
    } == {*INSULTS, "scoundrel"}


@pytest.mark.parametrize("n_changed", [0, 2])
def test_recall_is_robust_to_heavily_duplicated_toxic_text(spark, n_changed):
    # Synthetic data: exact or near duplicates of one toxic text make up a third of the examples.
    rows = [(generate_text(seed, 80), 0) for seed in range(300)]
    rows += [
        (f"{generate_text(300 + n, 80)} {insult}", 1)
        for n, insult in enumerate(INSULTS * 2)
    ]
    for copy_index in range(len(rows) // 2):
        words = generate_text(999, 80).split()
        for position in Random(copy_index).sample(range(80), n_changed):
            words[position] = f"copy{copy_index}"
        rows.append((" ".join([*words, INSULTS[0]]), 1))
    unseen_texts = [
        f"{generate_text(2000 + n, 5)} {word}"
        for n, word in enumerate([*INSULTS, "zebra"])
    ]
    filtered_df = drop_toxic(
        make_documents(spark, enumerate(unseen_texts)),
        fit_toxicity(make_labelled_examples(spark, rows).repartition(3)),
    )
    assert [row.text for row in filtered_df.collect()] == unseen_texts[-1:]


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST])
def test_learns_rare_insult_despite_many_higher_ranked_candidates(spark, limits):
    filler = [f"w{n}" for n in range(10_500)]
    rows = [(generate_text(seed, 1000), 0) for seed in range(400)]
    rows += [
        (" ".join(Random(seed).sample(filler, len(filler))), 1) for seed in range(12)
    ]
    rows += [(f"{generate_text(seed, 20)} nitwit", 1) for seed in range(400, 410)]
    with session_settings(spark, limits):
        lexicon = learn_lexicon(make_labelled_examples(spark, rows))
    assert lexicon.get("nitwit", 0) > 0.9 and len(lexicon.keys() & filler) == 1


def test_flags_misspelled_insults_and_ignores_quotations(spark, model):
    abusive = [
        "you nitwit",
        "what a NITWIT!",
        "ba,dunce/ko",
        "you nitwiit",
        "such a nitiwt",
        "n1twit",
        "bl*ckhed",
        "a scoundrle",
        '"fine" you dunce "fine"',
        "it's a nitwit, isn't it",
        generate_text(1, 30_000) + " nitwit",
    ]
    harmless = [
        "let us dance",
        "zebra",
        'she wrote "you nitwit" on it',
        "the word nitwit means fool",
        "> you dunce\nplease stop",
        "«blockhead» " * 50,
        "nit wit",
    ]
    docs_df = make_documents(spark, enumerate(abusive + harmless))
    scores = dict(with_toxicity(docs_df, model).select("text", "score").collect())
    assert {text for text, score in scores.items() if score >= THRESHOLD} == set(
        abusive
    )


def test_mentions_have_correct_offsets_and_context_does_not_cross_documents(
    spark, model
):
    _, row = with_toxicity(
        make_documents(spark, [(1, 'he said "'), (2, 'é😀 Nitwt "')]).coalesce(1), model
    ).collect()
    assert [tuple(mention)[:5] for mention in row.mentions] == [
        (3, 8, "nitwit", 1, 0.0)
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (None, "you dunce")])
    )
    rows = records(with_toxicity(docs_df, model))
    assert_extra_columns_unchanged(rows, "score")
    assert rows[0]["score"] == rows[1]["score"] == pytest.approx(model.background)
    untrained_model = fit_toxicity(make_labelled_examples(spark, []), terms=["dunce"])
    assert records(drop_toxic(docs_df, untrained_model)) == records(docs_df)[:-1]
    assert drop_toxic(
        docs_df, fit_toxicity(make_labelled_examples(spark, [("", 1), ("ba", 1)]))
    ).count() == len(rows)
    assert with_toxicity(docs_df.limit(0), model).count() == 0


def test_held_out_f1_exceeds_threshold_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored_by_id = {
        row["doc_id"]: row
        for row in records(queries.toxicity_scores(spark, medium_dir))
    }
    labels = read_records(medium_dir, "labels")
    pairs = [
        (row["toxic"], scored_by_id[row["doc_id"]]["predicted"])
        for row in labels
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.75
    write_with_reference_schema(
        medium_dir, tmp_path, "documents", read_records(medium_dir, "documents")
    )
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ scored_by_id[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    rerun_rows = records(
        queries.toxicity_scores(
            spark,
            write_with_reference_schema(medium_dir, tmp_path, "labels", flipped_labels),
        )
    )
    assert {row["doc_id"]: row for row in rerun_rows} == scored_by_id
