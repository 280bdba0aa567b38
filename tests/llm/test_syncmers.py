"""Tests for closed syncmers against a brute-force reference, and for syncmer-based similarity and passage matching."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from coppice.llm.syncmers import (
    KMER,
    SMER,
    extract_syncmers,
    compute_fingerprints,
    jaccard_similarity,
    find_shared_passages,
)
from tests.helpers import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def signed_hash(text: str) -> int:
    return (xxh64_intdigest(text.encode("utf-32-be"), 42) + 2**63) % 2**64 - 2**63


def reference_syncmers(text: str, k: int, s: int) -> list[tuple[int, int]]:
    smer_hashes = [signed_hash(text[pos : pos + s]) for pos in range(len(text) - s + 1)]
    windows = {
        pos: smer_hashes[pos : pos + k - s + 1] for pos in range(len(text) - k + 1)
    }
    syncmer_positions = {
        pos for pos, window in windows.items() if min(window) in (window[0], window[-1])
    }
    return [
        (pos, signed_hash(text[pos : pos + k]))
        for pos in syncmer_positions | ({0} if len(text) < 2 * k - s - 1 else set())
    ]


@pytest.mark.parametrize("k, s", [(KMER, SMER), (7, 2), (2, 1)])
def test_syncmers_match_brute_force(spark, k, s):
    rows = [
        *EDGE_CASE_ROWS,
        *((size, generate_text(size, 20)[:size]) for size in range(1, 60)),
    ]
    actual = records(
        extract_syncmers(
            with_conflicting_columns(make_documents(spark, rows)), k=k, s=s
        )
    )
    expected = Counter(
        (doc_id, *syncmer)
        for doc_id, text in rows
        for syncmer in reference_syncmers(text or "", k, s)
    )
    assert Counter(tuple(row.values()) for row in actual) == expected
    positions = sorted(row["position"] for row in actual if row["doc_id"] == -7)
    assert max(next_pos - pos for pos, next_pos in pairwise(positions)) <= k - s


def test_texts_sharing_34_code_points_share_a_syncmer(spark):
    rows = [
        (seed, f"{pad_char * 30}{generate_text(seed, 20)[:34]}{pad_char * 30}")
        for seed in range(100)
        for pad_char in "#@"
    ]
    fingerprints = sorted(compute_fingerprints(make_documents(spark, rows)).collect())
    assert (
        sum(
            bool({*left.hashes} & {*right.hashes})
            for left, right in zip(fingerprints[::2], fingerprints[1::2])
        )
        == 100
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    rows = [
        (0, text),
        (1, text),
        (1, text),
        (2, text[: len(text) * 2 // 3] + other_text[: len(text) // 3]),
        (3, other_text),
    ]
    fingerprints_df = compute_fingerprints(
        make_documents(spark, [*rows, (4, None), (None, "")])
    )
    query_row = fingerprints_df.where("doc_id = 0").first()
    similarities = dict(
        fingerprints_df.select(
            "doc_id", jaccard_similarity(col("hashes"), lit(query_row.hashes))
        ).collect()
    )
    assert similarities == {
        0: 1,
        1: 1,
        2: pytest.approx(0.5, abs=0.05),
        3: 0,
        4: 0,
        None: 0,
    }
    digests = dict(fingerprints_df.select("doc_id", "digest").collect())
    assert (
        digests[0] == digests[1]
        and digests[4] == digests[None]
        and len(set(digests.values())) == 4
    )


def test_computes_one_fingerprint_per_distinct_edge_case_row(spark):
    actual = compute_fingerprints(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter((row.doc_id, frozenset(row.hashes)) for row in actual) == Counter(
        (
            doc_id,
            frozenset(
                kmer_hash for _, kmer_hash in reference_syncmers(text or "", KMER, SMER)
            ),
        )
        for doc_id, text in set(EDGE_CASE_ROWS)
    )
    assert compute_fingerprints(make_documents(spark, [])).count() == 0


def test_locates_reordered_shared_passages(spark):
    first_passage = generate_text(3, 80)
    second_passage = generate_text(4, 60)
    left, right = (
        f"{generate_text(5, 30)}#{first_passage}#{generate_text(6, 50)}#{second_passage}",
        f"{second_passage}@é日{generate_text(7, 90)}@{first_passage}",
    )
    pairs = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 3), (1, None), (4, 4)], "left_id bigint, right_id bigint"
    )
    docs = make_documents(
        spark, [(1, left), (2, right), (3, generate_text(8, 50)), (4, "ab" * 20_000)]
    )
    *matches, repetitive_match = sorted(find_shared_passages(pairs, docs).collect())
    for row, passage in zip(matches, (first_passage, second_passage), strict=True):
        matched_text = left[row.left_start : row.left_start + row.length]
        assert matched_text == right[row.right_start : row.right_start + row.length]
        assert matched_text in passage and len(matched_text) > len(passage) - 2 * (
            KMER - SMER
        )
    assert repetitive_match.length >= 39_998


def test_syncmer_plan_has_no_python_udf_or_shuffle(spark, capsys):
    syncmers_df = extract_syncmers(
        spark.range(0).selectExpr("id AS at", "string(id) AS text"), ["at"]
    )
    assert syncmers_df.count() == 0
    extract_syncmers(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    with pytest.raises(ValueError):
        extract_syncmers(syncmers_df, k=4, s=4)
