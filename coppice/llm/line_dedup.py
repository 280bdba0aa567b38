"""Cross-document line deduplication using two Bloom filters.

Each task adds every line to a once-seen filter, and to a twice-seen filter if its bits were already set.
The partial filters are merged on the cluster. Only lines that match the twice-seen filter are then
shuffled, as SHA-256 digests, to compute exact document counts and choose a first occurrence.
A Bloom filter has no false negatives, so its size affects the cost but never the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    isnull,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from coppice.limits import ConfigLimit
from coppice.llm.frames import (
    SizedFrame,
    document_key,
    unused_column_name,
    let,
    lookup_join,
)
from coppice.llm.kernels.bloom import (
    build_filters,
    find_duplicate_candidates,
    merge_filters,
)
from coppice.sources.scratch import materialize

# Maximum broadcast size of the twice-seen filter, in bytes. A larger filter is folded to this size for a
# map-side prefilter, and the lines that pass are joined with the full filter, which stays distributed.
FILTER_BYTES = ConfigLimit("spark.coppice.filterBytes", 64 << 20)

LINES_PER_WORD = 4
_FILTER_SCHEMA = "word bigint, once bigint, twice bigint"
_CANDIDATE_SCHEMA = "document struct<doc_id: bigint, text_hash: bigint>, digest binary, line_nos array<int>, word bigint, bits bigint"


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and
    A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents,
    all its lines are removed; ``keep_first`` retains the first one in the document with the lowest id.

    A null or empty text counts as one empty line, and null stays null. A text with all lines removed becomes
    empty; no row is dropped. Duplicate rows count as one document and get the same result.
    """
    dropped_col = unused_column_name(docs, "dropped")
    joined = lookup_join(
        docs,
        document_key(),
        _lines_to_drop(docs, min_docs, min_chars, keep_first),
        dropped_col,
    )

    def remove_dropped_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), col(dropped_col)
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    is_unchanged = isnull(dropped_col) | isnull("text")
    return joined.withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(
                let(_split_lines(), remove_dropped_lines)
            ),
            "n_lines": size(_split_lines()).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
        }
    ).drop(dropped_col)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def find_candidate_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return (document, digest, line_nos) for every key found in two or more rows, plus a few false positives."""
    spark = docs.sparkSession
    n_lines = docs.select(F.sum(size(_split_lines()))).first()[0] or 0
    n_words = 1 << (n_lines // LINES_PER_WORD).bit_length()
    n_folded = min(n_words, 1 << (FILTER_BYTES.get(spark) // 16).bit_length())
    twice_seen = _build_twice_seen_filter(docs.select("text"), n_words)
    folded_filter = spark.sparkContext.broadcast(
        _fold_filter(twice_seen.rows, n_folded)
    )
    candidates = docs.select(document_key().alias("document"), "text").mapInArrow(
        lambda batches: find_duplicate_candidates(
            batches, folded_filter.value, n_words, min_chars
        ),
        _CANDIDATE_SCHEMA,
    )
    if n_folded < n_words:
        probed = lookup_join(
            materialize(candidates),
            col("word"),
            twice_seen,
            "twice",
            spread=col("document"),
        )
        candidates = probed.where("twice & bits = bits")
    return candidates.select("document", "digest", "line_nos")


def _build_twice_seen_filter(texts: DataFrame, n_words: int) -> SizedFrame:
    """Build the twice-seen filter and return its non-zero words. The once-seen filter is only needed for merging."""
    partial_filters = texts.mapInArrow(
        partial(build_filters, n_words=n_words), _FILTER_SCHEMA
    )
    merged = (
        partial_filters.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(merge_filters, _FILTER_SCHEMA)
    )
    return SizedFrame(
        materialize(merged.where("twice != 0").drop("once")), 16 * n_words
    )


def _fold_filter(twice_seen: DataFrame, n_words: int) -> np.ndarray:
    """Collect a filter into an array of ``n_words`` words, combining them by index modulo ``n_words`` with bitwise OR."""
    words = (
        twice_seen.groupBy((col("word") % n_words).alias("word"))
        .agg(bit_or("twice").alias("bits"))
        .toArrow()
    )
    folded_filter = np.zeros(n_words, np.int64)
    folded_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return folded_filter


def _lines_to_drop(
    docs: DataFrame, min_docs: int, min_chars: int, keep_first: bool
) -> SizedFrame:
    """Return (document, line numbers to drop) for the documents that contain shared lines."""
    if min_docs < 2:
        raise ValueError("A shared line is in at least two documents")
    candidates = materialize(find_candidate_lines(docs, min_chars))
    by_digest = candidates.select("digest", "document").distinct().groupBy("digest")
    doc_counts = by_digest.agg(
        expr("min_by(document, struct(isnull(document.doc_id), document)) AS first"),
        count("*"),
    )
    shared = SizedFrame.store(
        doc_counts.toDF("digest", "first", "n").where(col("n") >= min_docs).drop("n"),
        88,
    )
    confirmed = lookup_join(
        candidates, col("digest"), shared, "first", spread=col("document")
    ).where("first IS NOT NULL")
    if keep_first:
        skip_first_sql = (
            "if(document = first, slice(line_nos, 2, size(line_nos)), line_nos)"
        )
        confirmed = confirmed.withColumn("line_nos", expr(skip_first_sql))
    by_document = confirmed.groupBy("document").agg(
        flatten(collect_set("line_nos")).alias("line_nos")
    )
    return SizedFrame.store(by_document, "64 + 4L * size(line_nos)")
