"""Versioned tables with idempotent writes that are safe to retry after a failure.

Each write goes to a new subfolder and is committed only when the ``_current.json`` manifest
references it. Readers therefore never see partial writes, reruns replace rows instead of duplicating
them, and finding versions needs no directory listing. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader

from coppice.sources.files import Location
from coppice.sources.tables import create_small_table

_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


# Compact every COMPACT_EVERY versions with the same batch count into one, up to MOST_BATCHES batches per version.
COMPACT_EVERY, MOST_BATCHES = 16, 4096

# Retain superseded versions for this many writes so readers can finish. A writer deletes only its own versions.
GRACE_WRITES = 64


class Version(NamedTuple):
    name: str
    n_batches: int


class VersionedTable:
    """A table consisting of its latest full snapshot and any batches appended since."""

    def __init__(
        self, folder: Location, schema: str | None = None, file_format: str = "parquet"
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self._pointer = folder / "_current.json"
        self._written: set[Version] = set()
        self._superseded: deque[set[Version]] = deque()

    def versions(self) -> list[Version]:
        """Return the table's active versions, oldest first."""
        return [Version(*version) for version in self._current()["versions"]]

    def read(self) -> DataFrame:
        """Read the table. If it was never written but has a declared schema, return an empty DataFrame."""
        return self._read(self.versions())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return it read back from storage."""
        return self._reader().schema(rows.schema).load(self._write(rows, kept=[]))

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self._current()["next_batch"]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless ``batch_id`` has already been committed."""
        if self.has_batch(batch_id):
            return
        versions, n_batches, n_to_compact = self.versions(), 1, COMPACT_EVERY - 1
        while (
            n_batches < MOST_BATCHES
            and [version.n_batches for version in versions[-n_to_compact:]]
            == [n_batches] * n_to_compact
        ):
            rows, versions = (
                rows.unionByName(self._read(versions[-n_to_compact:])),
                versions[:-n_to_compact],
            )
            n_batches *= COMPACT_EVERY
        self._write(rows, versions, batch_id, n_batches)

    def _current(self) -> dict:
        return (
            json.loads(self._pointer.read_text())
            if self._pointer.exists()
            else {"next_batch": 0, "versions": []}
        )

    def _reader(self) -> DataFrameReader:
        reader = self.folder.spark.read.format(self.file_format).options(
            **_OPTIONS[self.file_format]
        )
        return reader.schema(self.schema) if self.schema else reader

    def _read(self, versions: list[Version]) -> DataFrame:
        if versions:
            return self._reader().load(
                [str(self.folder / version.name) for version in versions]
            )
        if self.schema:
            return create_small_table(self.folder.spark, [], self.schema)
        raise FileNotFoundError(f"No table has been written to {self.folder}")

    def _write(
        self,
        rows: DataFrame,
        kept: list[Version],
        batch_id: int | None = None,
        n_batches: int = 1,
    ) -> str:
        version_number = self._current()["next_batch"] if batch_id is None else batch_id
        version = Version(f"v{version_number:010d}-{uuid.uuid4().hex[:8]}", n_batches)
        path = str(self.folder / version.name)
        rows.write.format(self.file_format).options(**_OPTIONS[self.file_format]).save(
            path
        )
        self._pointer.write_text(
            json.dumps({"next_batch": version_number + 1, "versions": [*kept, version]})
        )
        self._superseded.append(self._written.difference(kept))
        self._written = self._written.intersection(kept) | {version}
        if len(self._superseded) > GRACE_WRITES:
            for expired_version in self._superseded.popleft():
                (self.folder / expired_version.name).remove_own_folder()
        return path


class KeyedTable(VersionedTable):
    """A merge-on-read table in which ``combine`` reduces the rows for each key to a single row.

    A merge writes only the incoming batch, so its cost is independent of the table size. The table
    is fully compacted every ``compact_every`` merges to keep reads cheap.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        super().__init__(folder, schema)
        self.combine = combine
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        versions = self.versions()
        df = self._read(versions)
        return self.combine(df) if len(versions) > 1 else df

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows`` by key. If ``batch_id`` is given, the batch is applied at most once."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        versions = self.versions()
        if len(versions) >= self.compact_every:
            rows = rows.unionByName(self._read(versions))
            versions = []
        self._write(self.combine(rows), versions, batch_id)
