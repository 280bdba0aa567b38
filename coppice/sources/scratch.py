"""Intermediate tables, stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPE: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the ``spark.checkpoint.dir`` folder. A local session without one gets a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = f"{tempfile.gettempdir()}/coppice-{uuid.uuid4().hex}"
        Location(spark, folder).make_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> Location:
    """Return ``output_dir`` if set, otherwise a unique path in the shared folder."""
    return (
        Location(spark, output_dir)
        if output_dir
        else get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path that is deleted when the current scope exits, or on application exit if there is none."""
    return (
        _SCOPE.get() or _get_scratch_root(spark, str(get_shared_folder(spark)))
    ) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Its result must be written elsewhere before then."""
    folder = new_scratch_folder(spark)
    token = _SCOPE.set(folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        folder.remove_own_folder()


@lru_cache(maxsize=8)
def _get_scratch_root(spark: SparkSession, shared: str) -> Location:
    root = Location(spark, shared) / f"scratch-{uuid.uuid4().hex}"
    root.make_temporary_folder()
    return root


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so a later join
    broadcasts the table only if it is small, and can otherwise split the other side's skewed partitions.
    """
    path = str(new_scratch_folder(rows.sparkSession))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = str(new_scratch_folder(spark))
    with scratch_scope(spark):
        result_df = build()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, is_small: bool = False, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates computed over all rows."""
    # Avoid Observation: in Spark 4.1, a session that has used one can no longer serialize Spark ML models.
    materialized_df = materialize(rows)
    # Aggregate small or single-file tables in one task to avoid a shuffle.
    source_df = (
        materialized_df.coalesce(1)
        if is_small or len(materialized_df.inputFiles()) == 1
        else materialized_df
    )
    (metrics,) = source_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    ).collect()
    return materialized_df, metrics.asDict()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions. Suitable for large binary values."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
