"""Streaming SHA-256 across rows, which Spark's ``sha2`` does not support."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

DIGEST_COLUMNS = "n_lines bigint, n_bytes bigint, sha256 string"
FILES_PER_BATCH = 10_000


def digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one digest per file. Input chunks must be sorted by file and position."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    digests = (
        _digest_chunks(file_id, file_chunks)
        for file_id, file_chunks in groupby(chunks, itemgetter("file_id"))
    )
    while digest_batch := list(islice(digests, FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch)


def _digest_chunks(file_id: int | str, chunks: Iterator[dict]) -> dict:
    hasher, n_lines, n_bytes = hashlib.sha256(), 0, 0
    for chunk in chunks:
        hasher.update(chunk["content"])
        n_lines += chunk["n_lines"]
        n_bytes += len(chunk["content"])
    return {
        "file_id": file_id,
        "n_lines": n_lines,
        "n_bytes": n_bytes,
        "sha256": hasher.hexdigest(),
    }
