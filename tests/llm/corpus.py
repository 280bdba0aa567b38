"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coppice.sources.tables import create_small_table

SYLLABLES = "ba ko mi tu ren sal po vi da ne gor lu fe".split()

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score label record key value row root first at edge document digest fingerprint dropped stays finding words "
    "template text_hash window item "
    "size start spans hash position example_id lookup_key lookup_value lookup_salt partition_no n_lines Group a.b"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return create_small_table(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id bigint, text string",
    )


def make_labelled_examples(spark, rows: Iterable[tuple[str, int]]) -> DataFrame:
    return create_small_table(
        spark,
        [{"text": text, "label": label} for text, label in rows],
        "text string, label int",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_unchanged(rows: list[dict], *overwritten_cols: str) -> None:
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in overwritten_cols
    )


# Nulls, empty and whitespace-only text, a duplicate row, one ID with two texts, Unicode edge cases and very long text.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\n"),
    (None, generate_text(901, 30)),
    (None, None),
    (-4, generate_text(902, 30)),
    (-4, generate_text(902, 30)),
    (-5, generate_text(903, 30)),
    (-5, generate_text(904, 30)),
    (-6, "İstanbul ΣΟΦΟΣ ẞ 日本語のテキスト 👩‍👩‍👧 é x y\x00z"),
    (-7, generate_text(905, 30_000)),
    (-8, "a" * 50_000),
    (2**63 - 1, "x"),
    (-(2**63), "?!"),
]
