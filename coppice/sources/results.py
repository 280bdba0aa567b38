"""Storage for a job's output tables and JSON documents."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.scratch import resolve_output_folder
from coppice.sources.versioned import VersionedTable


def to_json_text(document: Mapping[str, Any]) -> str:
    """Serialize to JSON with sorted keys, so equal content produces identical bytes."""
    return json.dumps(document, indent=2, sort_keys=True, allow_nan=False) + "\n"


def _part_file_sort_key(name: str) -> list[int]:
    """Parse a part file's task and file indices as integers, since they can exceed their zero-padded width."""
    return [
        int(index)
        for index in re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt", name).groups()
    ]


class ResultStore:
    """Stores row-level tables as Parquet, small reports as CSV and summaries as JSON.

    If ``output_dir`` is not set, results are written to a new folder, named after ``purpose``,
    in the cluster's shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        purpose: str = "results",
    ) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir, purpose)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table of any size and return it read back from storage."""
        return VersionedTable(self.folder / name).replace(df)

    def read_table(self, name: str) -> DataFrame:
        return VersionedTable(self.folder / name).read()

    def write_report(self, name: str, df: DataFrame, *sort_columns: str) -> DataFrame:
        """Overwrite a report as one CSV file sorted by ``sort_columns``. Its size must not scale with the data."""
        sorted_df = df.repartition(1).sortWithinPartitions(
            *(sort_columns or df.columns[:2])
        )
        return VersionedTable(self.folder / name, file_format="csv").replace(sorted_df)

    def read_report(self, name: str, schema: str | None = None) -> DataFrame:
        return VersionedTable(self.folder / name, schema, "csv").read()

    def write_lines(self, file_name: str, lines_df: DataFrame) -> None:
        """Overwrite a text file from (sort key, line) rows. Sort and write ranges in parallel, then concatenate."""
        sort_column, line_column = lines_df.columns
        staging_folder = self.folder / f"{file_name}.{uuid.uuid4().hex}.draft"
        sorted_df = lines_df.repartitionByRange(sort_column).sortWithinPartitions(
            sort_column
        )
        sorted_df.select(line_column).write.text(
            str(staging_folder), compression="none"
        )
        part_names = sorted(
            (name for name in staging_folder.files() if name.startswith("part-")),
            key=_part_file_sort_key,
        )
        merged_file = staging_folder / "whole"
        merged_file.concatenate(staging_folder / name for name in part_names)
        merged_file.move_to(self.folder / file_name)
        staging_folder.remove_own_folder()

    def write_json(self, name: str, document: Mapping[str, Any]) -> None:
        (self.folder / f"{name}.json").write_text(to_json_text(document))

    def has_json(self, name: str) -> bool:
        return (self.folder / f"{name}.json").exists()

    def read_json(self, name: str) -> dict[str, Any]:
        return json.loads((self.folder / f"{name}.json").read_text())

    def read_documents(self, names: Sequence[str]) -> DataFrame:
        """Read multi-line JSON files as rows of ``artifact_name`` and unparsed ``payload``."""
        paths = [str(self.folder / f"{name}.json") for name in names]
        return self.spark.read.text(paths, wholetext=True).selectExpr(
            "substring_index(_metadata.file_name, '.json', 1) AS artifact_name",
            "value AS payload",
        )
