"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from coppice.llm import queries
from coppice.llm.kernels.hamming import BinaryTrie, fingerprints
from coppice.llm.simhash import (
    MAX_BUCKET_KEYS,
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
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


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(keys: set[int], edges) -> dict[int, frozenset]:
    components = {key: frozenset([key]) for key in keys}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def hamming_components(keys: set[int], max_distance: int = 3) -> dict[int, frozenset]:
    return connected_components(
        keys,
        (
            pair
            for pair in combinations(keys, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def expected_groups(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = hamming_components({key for _, key in doc_fingerprints})
    return Counter(
        (
            doc_id,
            key,
            min(
                (
                    other_id
                    for other_id, other_key in doc_fingerprints
                    if other_key in components[key] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, key in doc_fingerprints
    )


def generate_clustered_keys(seed: int, count: int) -> set[int]:
    rng, keys = Random(seed), [0, 2**64 - 1]
    for _ in range(count):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        )
        keys.append(rng.choice(keys) ^ flip_mask)
    return set(keys[seed % 3 :] or keys)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(0, 120), st.integers(0, 6))
def test_trie_finds_each_close_pair_once(seed, count, max_distance):
    keys = sorted(generate_clustered_keys(seed, count))
    batches = BinaryTrie(np.array(keys, np.uint64)).close_pairs(max_distance)
    actual = sorted(
        tuple(sorted((keys[a], keys[b]))) for batch in batches for a, b in zip(*batch)
    )
    assert actual == [
        pair
        for pair in combinations(keys, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]


def test_fingerprint_includes_shingles_across_chunk_boundaries():
    text = f"{generate_text(1, 3)}{' ' * (1 << 21)}{generate_text(2, 2)} {'x' * (1 << 20)} {generate_text(3, 2)}"
    assert fingerprints([text], 3)[0].as_py() % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "distance, settings",
    [(3, {}), (3, NO_BROADCAST | {MAX_BUCKET_KEYS.key: "25"}), (5, {}), (0, {})],
)
def test_splitting_oversized_buckets_preserves_connectivity(spark, distance, settings):
    keys = generate_clustered_keys(3, 400)
    fingerprints_df = spark.createDataFrame(
        [((key + 2**63) % 2**64 - 2**63,) for key in keys], "fingerprint bigint"
    )
    with session_settings(spark, settings):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in find_fingerprint_edges(fingerprints_df, distance).collect()
        ]
    assert connected_components(keys, edges) == hamming_components(keys, distance)


ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, f"{generate_text(n % 3, 400)} {generate_text(n, n // 6)}")
        for n in range(60)
    ),
    (60, generate_text(0, 400).upper()),
]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_near_duplicate_groups_match_brute_force(spark, settings):
    with session_settings(spark, settings):
        rows = records(
            near_duplicate_groups(with_conflicting_columns(make_documents(spark, ROWS)))
        )
    actual = Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    )
    assert actual == expected_groups(ROWS)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated = records(
        drop_near_duplicates(with_conflicting_columns(make_documents(spark, ROWS)))
    )
    assert_extra_columns_unchanged(deduplicated)
    assert Counter(
        (row["doc_id"], reference_simhash(row["text"])) for row in deduplicated
    ) == Counter(
        (doc_id, key)
        for doc_id, key, component_id in expected_groups(ROWS)
        if doc_id == component_id
    )
    empty_docs = make_documents(spark, [])
    assert (
        drop_near_duplicates(empty_docs).count()
        == near_duplicate_groups(empty_docs).count()
        == 0
    )


def test_job_matches_brute_force(spark, medium_dir):
    expected = expected_groups(
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    )
    actual = queries.near_duplicates(spark, medium_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{key:016x}", component_id) for doc_id, key, component_id in expected
    )
