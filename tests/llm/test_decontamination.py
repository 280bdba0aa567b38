"""Tests that decontamination detects verbatim and reparameterised benchmark items and ignores hard negatives."""

from __future__ import annotations

import pytest

from coppice.llm import decontamination, queries
from coppice.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    tokenize_with_templates,
    with_contamination,
)
from coppice.llm.frames import BROADCAST_BYTES
from coppice.session import session_settings
from tests.helpers import records, read_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_frames import NO_BROADCAST

# The questions and the people in them are fictional.
QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {}. How much farther than {} does {} walk on the way there?"
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 5, "miles", "Alice", "Bob"
)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "Why is the sky so blue?"),
    (3, "Add 17, 4, 250, 9, 31, 8, 77, 12 and 6"),
    (4, None),
    (5, ""),
    (6, "ba ko"),
    (None, generate_text(50, 20)),
]
CONTAMINATED_DOCS = {
    10: (QUESTION, 1),
    11: (
        QUESTION_TEMPLATE.format(
            "Priya", "12.5", "km", "Chen", "seven", "km", "Priya", "Chen"
        ),
        1,
    ),
    12: (QUESTION.upper().replace(" ", " \n| "), 1),
    13: (QUESTION.lower(), 1),
    14: (QUESTION.replace("How much", "Now, how very much"), 1),
    15: ("why is the sky so blue", 2),
    16: (BENCHMARK_ITEMS[3][1], 3),
    17: (generate_text(50, 20), None),
}
HARD_NEGATIVES = {
    20: QUESTION_TEMPLATE.format("Priya", 2, "km", "Chen", 7, "km", "Omar", "Lena"),
    21: QUESTION_TEMPLATE.format("Priya", 2, "km", "Priya", 7, "km", "Priya", "Priya"),
    22: QUESTION_TEMPLATE.format("Priya", 2, "km", "Chen", 7, "hours", "Priya", "Chen"),
    23: "Add 1, 2, 3, 4, 5, 6, 7, 8 and 9",
    24: QUESTION[:45],
}


@pytest.fixture(scope="module")
def tables(spark):
    passages = {
        doc_id: text for doc_id, (text, _) in CONTAMINATED_DOCS.items()
    } | HARD_NEGATIVES
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {text} {generate_text(-doc_id, 40)}")
        for doc_id, text in passages.items()
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-5, QUESTION),
        (None, QUESTION),
        (30, f"{generate_text(30, 30_000)} {QUESTION}"),
        rows[0],
    ]
    return with_conflicting_columns(make_documents(spark, rows)), spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id bigint, text string"
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_flags_contaminated_documents_but_not_hard_negatives(spark, tables, settings):
    with session_settings(spark, settings):
        rows = records(with_contamination(*tables))
    assert len(rows) == tables[0].count()
    assert_extra_columns_unchanged(rows)
    expected = {
        doc_id: item_id for doc_id, (_, item_id) in CONTAMINATED_DOCS.items()
    } | {-5: 1, None: 1, 30: 1}
    flagged = [row for row in rows if row["contaminated"]]
    assert {row["doc_id"]: row["item_id"] for row in flagged} == expected and len(
        flagged
    ) == len(expected) + 1
    assert {row["doc_id"] for row in rows if row["reparameterised"]} == {11}


def test_matches_report_position_and_substitutions(tables):
    matches = {row.doc_id: row for row in find_contamination(*tables).collect()}
    assert (
        matches[10].coverage,
        matches[10].first_token,
        matches[10].substitutions,
    ) == (1, 40, [])
    assert {
        (substitution.was, substitution.now)
        for substitution in matches[11].substitutions
    } == {
        ("alice", "priya"),
        ("bob", "chen"),
        ("3", "12.5"),
        ("5", "seven"),
        ("miles", "km"),
    }


def test_drop_contaminated_preserves_clean_rows(tables, capsys):
    docs, benchmark = tables
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_ROWS
    ) + len(HARD_NEGATIVES)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert with_contamination(docs.limit(0), benchmark).count() == 0
    find_contamination(docs, benchmark).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST | {BROADCAST_BYTES.key: "40000"}]
)
def test_shared_instruction_does_not_cause_join_fanout(spark, monkeypatch, settings):
    instruction = "read the question below and give the letter of the best answer"
    items = [(n, f"{instruction} {generate_text(n, 30)}") for n in range(60)]
    items += [
        (
            100 + n,
            QUESTION_TEMPLATE.format(
                "Alice", n, "miles", "Bob", 50 + n, "miles", "Alice", "Bob"
            ),
        )
        for n in range(20)
    ]
    rows = [
        (
            n,
            f"{generate_text(2000 + n, 20)} {instruction} {generate_text(1000 + n, 20)}",
        )
        for n in range(1, 100)
    ]
    # A ten-word excerpt of an item only matches when combined with the instruction.
    rows += [
        (200, items[3][1]),
        (201, f"{instruction} {generate_text(4, 10)}"),
        (202, generate_text(5, 10)),
        (None, QUESTION),
    ]
    docs = make_documents(spark, rows)
    benchmark = make_documents(spark, items).toDF("item_id", "text")
    captured_pairs = []
    results = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda pairs: captured_pairs.append(pairs) or original_alignments(pairs),
    )
    for max_items in ("16", "1000"):
        with session_settings(
            spark, settings | {decontamination.WINDOW_ITEMS.key: max_items}
        ):
            results.append(
                find_contamination(docs, benchmark).sort("item_id").collect()
            )
    spurious_pair_counts = [
        pairs.where("document.doc_id < 100 AND item_start = 1").count()
        for pairs in captured_pairs
    ]
    # By chance, a few documents and items have the same first word after the instruction.
    chance_matches = sum(
        generate_text(1000 + doc_id, 1) == generate_text(item_id, 1)
        for doc_id in range(1, 100)
        for item_id in range(60)
    )
    assert results[0] == results[1] and spurious_pair_counts == [
        chance_matches,
        99 * 60,
    ]
    assert [row[:2] for row in results[0]] == [
        (200, 3),
        (201, 4),
        *((None, 100 + n) for n in range(20)),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST | {BROADCAST_BYTES.key: "4000"}])
def test_placeholder_heavy_windows_count_when_a_distinctive_window_matches(
    spark, settings
):
    # The questions and the people in them are fictional.
    format_purchase = (
        "{} buys {} kg for ${} and {} {} for ${}. How much does {} pay?".format
    )
    instruction = "put the following figures in order from least to most"
    story = generate_text(60, 20)
    items = [
        (1, format_purchase("Tom", 3, 5, 2, "kg", 4, "Tom")),
        (2, f"{story} 1 2 3 4 5 6 7 1"),
    ]
    items += [
        (3, f"{instruction} {list(range(30))}"),
        *((n, f"{instruction} {generate_text(n, 30)}") for n in range(10, 30)),
    ]
    rows = [
        (1, format_purchase("Ana", 6, 9, 7, "kg", 8, "Ana")),
        (2, f"{story} 11 12 13 14 15 16 17 18"),
        (3, f"{instruction} {list(range(50, 80))}"),
        (4, format_purchase("Ana", 6, 9, 7, "kg", 8, "Omar")),
        (5, format_purchase("Ana", 6, 9, 7, "hours", 8, "Ana")),
        (6, "Ana buys 6 kg for $9 and 7 kg for $8. How odd."),
        (7, str(list(range(50, 150)))),
    ]
    with session_settings(spark, settings):
        matches = find_contamination(
            make_documents(spark, rows),
            make_documents(spark, items).toDF("item_id", "text"),
        ).collect()
    assert sorted(row[:4] for row in matches) == [
        (1, 1, 1, 0),
        (2, 2, 24 / 28, 0),
        (3, 3, 1, 0),
    ]


def test_templates_replace_names_numbers_and_units(spark):
    row = tokenize_with_templates(
        make_documents(
            spark, [(1, "If Émile pays $1,200.50 for TWO kg, 15% is lost $$$ 日本")]
        )
    ).first()
    assert " ".join(row.template) == (
        "if <name> pays <unit> <number> for <number> <unit> <number> <unit> is lost 日 本"
    )


def test_job_flags_all_verbatim_copies_and_few_other_documents(spark, medium_dir):
    items = [row["text"] for row in read_records(medium_dir, "benchmark")]
    verbatim_ids = {
        row["doc_id"]
        for row in read_records(medium_dir, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
