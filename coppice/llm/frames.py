"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    transform,
    xxhash64,
)

from coppice.limits import ConfigLimit
from coppice.llm.kernels.batches import SLICE_BYTES, decode, split_batches
from coppice.sources.scratch import materialize_with_metrics

# Broadcast threshold for lookup tables, in bytes; larger tables use a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.coppice.broadcastBytes", 64 << 20)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with an upper bound on its size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, df: DataFrame, row_bytes: int | str) -> SizedFrame:
        """Materialize ``df`` and measure its size; ``row_bytes`` is the row size, as a constant or SQL expression."""
        materialized, metrics = materialize_with_metrics(
            df, n_bytes=f"coalesce(sum({row_bytes}), 0)"
        )
        return cls(materialized, metrics["n_bytes"])

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.get(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        return broadcast(self.rows) if self.is_small else self.rows


def document_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_col = unused_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup: SizedFrame,
    output_col: str,
    spread: Column | None = None,
) -> DataFrame:
    """Left-join a (key, value) lookup table, adding the value as ``output_col`` (null if unmatched).

    A small lookup table is broadcast. For skewed keys, pass as ``spread`` a column that distinguishes
    rows with the same key; it is used to salt the shuffle join.
    """
    key_col, value_col, salt_col = (
        unused_column_name(df, f"lookup_{suffix}")
        for suffix in ("key", "value", "salt")
    )
    lookup_df = lookup.for_join().toDF(key_col, value_col)
    condition = key == col(key_col)
    if spread is not None and not lookup.is_small:
        salt = pmod(
            xxhash64(spread),
            lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        )
        lookup_df = (
            df.select(key.alias(key_col), salt.alias(salt_col))
            .distinct()
            .join(lookup_df, key_col)
        )
        condition &= salt == col(salt_col)
    return (
        df.join(lookup_df, condition, "left")
        .withColumn(output_col, col(value_col))
        .drop(key_col, value_col, salt_col)
    )


def per_text(
    function: Callable[[list[str]], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised function to the ``text`` column in size-bounded batches of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays([function(decode(batch["text"])) for batch in batches])

    return arrow_udf(apply, result_type)(col("text").cast("string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``; Spark would otherwise re-evaluate each reference inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
