"""Schemas and readers for the input tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.spec import CALLS, PRECALL, CategoricalColumn, NumericColumn


def build_schema_ddl(columns: Iterable[NumericColumn | CategoricalColumn]) -> str:
    return ", ".join(f"{column.name} {column.sql_type}" for column in columns)


_NODE_SCHEMA = (
    "criterion string, left_id bigint, right_id bigint, feature string, category string, "
    "threshold double, n_rows bigint, weight_no double, weight_yes double"
)

SCHEMAS = {
    "contacts": (
        "row_id bigint, branch_id bigint, called_at timestamp_ntz, received_at timestamp_ntz, "
        + build_schema_ddl(CALLS.columns)
    ),
    "contact_lines": "file_id bigint, line_no bigint, line_text string",
    "prospects": "prospect_id bigint, branch_id bigint, listed_at timestamp_ntz, "
    + build_schema_ddl(PRECALL.predictors),
    "saved_split": "row_id bigint, side string, fold int",
    "live_nodes": "node_id bigint, model_name string, " + _NODE_SCHEMA,
    "tree_nodes": "node_id bigint, tree_id bigint, " + _NODE_SCHEMA,
    "predictions": (
        "run_id bigint, model_name string, row_id bigint, side string, y_true int, y_pred int, score double"
    ),
    "candidates": (
        "candidate_id bigint, run_id bigint, study string, candidate_order int, criterion string, "
        "max_depth int, min_samples_split int, min_samples_leaf int, ccp_alpha double, "
        "class_weight string, leaves int, nodes int"
    ),
    "fold_scores": (
        "candidate_id bigint, fold int, accuracy double, precision_score double, recall_score double, "
        "f1_score double, roc_auc double, train_f1 double"
    ),
    "artifacts": "artifact_id bigint, run_id bigint, artifact_name string, written_at timestamp_ntz, payload string",
    "metric_entries": (
        "entry_id bigint, run_id bigint, model_name string, metric string, written_at timestamp_ntz, "
        "metric_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files, for schema validation jobs."""
    return spark.read.parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few settings or summary records. Keys not in the schema are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
