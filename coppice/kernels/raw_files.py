"""Stream raw files on executors, to compute checksums and to read files whose names Spark's readers skip."""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem

CHUNK_BYTES = 8 * 2**20
LINES_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, Hadoop-style (unescaped) URI to an Arrow filesystem and path."""
    base_uri, path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(.*)", re.sub("^s3a:", "s3:", uri), re.DOTALL
    ).groups()
    fs, root = FileSystem.from_uri(f"{base_uri}/")
    return fs, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_path(uri)
    return fs.open_input_file(path)


def digest_stored_files(batches: Batches) -> Batches:
    """Compute the line count, byte count and SHA-256 of each (file_id, address) in constant memory."""
    for file_id, uri in _iter_files(batches):
        hasher = hashlib.sha256()
        n_lines = 0
        n_bytes = 0
        last_byte = b"\n"
        with open_file(uri) as file:
            while chunk := file.read(CHUNK_BYTES):
                hasher.update(chunk)
                n_lines, n_bytes, last_byte = (
                    n_lines + chunk.count(b"\n"),
                    n_bytes + len(chunk),
                    chunk[-1:],
                )
        sizes = {"n_lines": n_lines + (last_byte != b"\n"), "n_bytes": n_bytes}
        yield pa.RecordBatch.from_pylist(
            [{"file_id": file_id, **sizes, "sha256": hasher.hexdigest()}]
        )


def read_lines(batches: Batches) -> Batches:
    """Read the lines of each (file_id, address) as bytes, with 1-based line numbers."""
    for file_id, uri in _iter_files(batches):
        with io.BufferedReader(open_file(uri), CHUNK_BYTES) as file:
            for lines in batched(enumerate(file, 1), LINES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file_id": file_id,
                            "line_no": i,
                            "content": line.removesuffix(b"\n"),
                        }
                        for i, line in lines
                    ]
                )


def _iter_files(batches: Batches) -> Iterator[tuple[str, str]]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())
