"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task streams through its documents with a fixed number of open sequences. A piece goes to the
fullest sequence it fits in; if there is none, the fullest is closed and a new one opened. Pieces from
the same tokenization batch (two megabytes of text) are placed longest first. There is no shuffle,
and each task ends with little more than one sequence's worth of unused capacity.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    spark_partition_id,
    struct,
)

from coppice.llm.kernels.bins import pack_partition

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    open_bins: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset``, ``token_ids``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text is one token. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. ``start`` is a piece's
    position in its document and ``offset`` its position in its sequence, which has no gaps. ``token_ids``
    holds little-endian unsigned 32-bit integers. Every row is packed, including duplicates and rows with
    a null id; other columns are ignored. Ties between equally full sequences go to the most recently used.

    ``tokenizer_file`` is a ``tokenizers`` library file that must be readable on the driver. It defaults
    to ``DEFAULT_TOKENIZER`` in the directory set by the TOKENIZER_DIR environment variable.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass tokenizer_file or set TOKENIZER_DIR")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    # Sort for determinism, so a retried task builds the same sequences.
    sorted_docs = docs.select(
        col("doc_id").cast("bigint"), "text"
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("partition_no", spark_partition_id()).mapInArrow(
        lambda batches: pack_partition(
            batches, tokenizer.value, capacity, open_bins, end_id
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``token_ids``, plus its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    parts = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
