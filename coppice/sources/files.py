"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def glob(self, pattern: str) -> Iterator[Location]:
        """Yield the entries in this folder that match ``pattern``, in descending name order."""
        fs, path = (self / pattern)._resolve()
        for status in reversed(fs.globStatus(path) or []):
            yield Location(self.spark, status.getPath().toString())

    def files(self) -> dict[str, str]:
        """Map the name of every file in this folder, including hidden files, to its full URI."""
        fs, path = self._resolve()
        uris = (
            status.getPath().toString()
            for status in fs.listStatus(path)
            if status.isFile()
        )
        return {uri.rpartition("/")[2]: uri for uri in uris}

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. The path must not already exist."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove_own_folder(self) -> None:
        """Delete this folder recursively. Use only on folders named and created by the current run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def move_to(self, target: Location) -> None:
        """Rename to ``target`` in a single operation, overwriting any existing file."""
        (fs, path), target_path = self._resolve_unchecked(), target._resolve()[1]
        if fs.getUri().getScheme() != "file" and fs.exists(target_path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                path, target_path, options
            )
        elif not fs.rename(path, target_path):
            raise OSError(f"Could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so an interruption never leaves this file partially written."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file._resolve_unchecked()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def concatenate(self, parts: Iterable[Location]) -> None:
        """Create this file by concatenating ``parts``, streaming their bytes through a small buffer."""
        fs, path = self._resolve_unchecked()
        with closing(fs.create(path, False)) as output_stream:
            for part in parts:
                part_fs, part_path = part._resolve()
                with closing(part_fs.open(part_path)) as input_stream:
                    self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, 1 << 16
                    )

    def read_text(self) -> str:
        fs, path = self._resolve_unchecked()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def _resolve_unchecked(self):
        """Resolve the path, bypassing Hadoop checksums on local disk because they reject manually edited files."""
        fs, path = self._resolve()
        return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs, path

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
