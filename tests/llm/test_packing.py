"""Tests that sequence packing preserves every document's tokens and bin packing matches a naive best-fit reference."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coppice.llm import queries
from coppice.llm.kernels.bins import OpenBins
from coppice.llm.kernels.token_ids import TextEncoder
from coppice.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tests.helpers import records, read_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(
    rows, tokenizer_name: str = DEFAULT_TOKENIZER, capacity: int = 2048
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            chunk_index,
            start,
            np.array(ids[start : start + capacity], "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for chunk_index, start in enumerate(range(0, len(ids), capacity))
    ]


@many_examples
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bin_packing_uses_best_fit_and_closes_fullest_bin(sizes, max_open):
    bins = OpenBins(12, max_open)
    bin_loads = {}
    n_bins = 0
    for size in sizes:
        candidate_bins = [
            bin_id for bin_id in reversed(bin_loads) if bin_loads[bin_id] + size <= 12
        ]
        best_bin = max(candidate_bins, key=bin_loads.get, default=n_bins)
        if not candidate_bins and size < 12 and len(bin_loads) == max_open:
            del bin_loads[max(reversed(bin_loads), key=bin_loads.get)]
        n_bins = n_bins + (not candidate_bins)
        offset = bin_loads.pop(best_bin, 0)
        if offset + size < 12:
            bin_loads[best_bin] = offset + size
        assert (
            bins.place(size) == (best_bin, offset)
            and bins.n_open == len(bin_loads) <= max_open
        )


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(tokenizer_file().read_text()), Tokenizer.from_file(
        str(tokenizer_file())
    )


TEXT_FRAGMENTS = [
    *map(chr, range(256)),
    "Hello",
    "it's",
    "'LL",
    "ΣΑΣ",
    "J̌",
    "İ",
    " ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "😀",
]


def test_character_encoding_matches_reference_tokenizer(encoders):
    texts = [
        template.format(fragment)
        for fragment in TEXT_FRAGMENTS
        for template in ("{}", "Ab{}", "{}cd", "ab{}.", "ab,{0}{0} x")
    ]
    for text, ids in zip(texts, encoders[0].encode(pa.array(texts)), strict=True):
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == encoders[1].encode(text, add_special_tokens=False).ids
        )


@many_examples
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.just(" "), max_size=12).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoders[0].encode(pa.array(["skipped", *texts])[1:])
    ]
    assert actual == [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_every_chunk_once_without_gaps(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(80)),
        *((100 + n, "a" + " a" * n) for n in (125, 126, 127)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    chunks = pack_documents(
        docs, str(tokenizer_file(name)), capacity=128, open_bins=4
    ).coalesce(1)
    sequences = {row["sequence_id"]: row for row in records(assemble_sequences(chunks))}
    actual = Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            ids[4 * row["offset"] : 4 * (row["offset"] + row["length"])],
        )
        for row in records(chunks)
        for ids in [sequences[row["sequence_id"]]["token_ids"]]
    )
    assert actual == Counter(expected_chunks(rows, name, 128))
    assert all(
        len(row["token_ids"]) == 4 * sum(row["lengths"]) <= 4 * 128
        for row in sequences.values()
    )
    assert pack_documents(docs.limit(0)).count() == 0


def test_job_padding_overhead_is_under_one_percent(spark, medium_dir):
    rows = records(queries.packed_sequences(spark, medium_dir))
    expected = expected_chunks(
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    )
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(
        (*chunk_key, len(ids) // 4, zlib.crc32(ids)) for *chunk_key, ids in expected
    )
    assert len({row["sequence_id"] for row in rows}) * 2048 < 1.01 * sum(
        row["length"] for row in rows
    )
