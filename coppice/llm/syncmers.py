"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer (a sequence of k code points) is a closed syncmer if its first or last s-mer has the minimum
hash. Selection depends only on the k-mer, so a passage has the same anchors regardless of its
position. About 2 in k - s + 1 k-mers are selected, including at least one of any k - s consecutive
k-mers, so two texts with a common substring of 2k - s - 1 code points share an anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    encode,
    explode,
    format_string,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    substring,
    xxhash64,
)

from coppice.llm.frames import unused_column_name

KMER, SMER = 20, 5

# Number of k-mers processed per block of text. This bounds memory usage and does not affect the result.
BLOCK = 4096

# Bytes per code point. UTF-32 is fixed-width, so substring lookup takes constant time.
_WIDTH = 4


def extract_syncmers(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = KMER, s: int = SMER
) -> DataFrame:
    """Return one row per closed syncmer with the ``keys``, its zero-based code point ``position`` and its ``hash``.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text too short to
    guarantee a syncmer is also anchored at its first k-mer, truncated if necessary, so every row has
    an anchor even if its text is null or empty. Duplicate rows produce duplicate anchors. No shuffle
    is required.
    """
    if not 0 < s < k:
        raise ValueError("Syncmers need 0 < s < k")
    df = docs.select(*keys, "text")
    start_col, pos_col, edge_hash_col = (
        unused_column_name(df, name) for name in ("first", "at", "edge")
    )
    n_chars = shiftright(F.length("text"), 2)
    last_kmer_pos = greatest(n_chars - k, lit(0))

    def slice_text(start: Column, length: int) -> Column:
        return substring("text", start * _WIDTH + 1, length * _WIDTH)

    def hash_smer(offset: int) -> Column:
        return xxhash64(slice_text(col(pos_col) + offset, s))

    df = df.withColumn("text", encode(coalesce("text", lit("")), "UTF-32"))
    df = df.withColumn(start_col, explode(sequence(lit(0), last_kmer_pos, lit(BLOCK))))
    df = df.withColumn("text", slice_text(col(start_col), BLOCK + k - 1))
    df = df.withColumn(pos_col, explode(sequence(lit(0), last_kmer_pos)))
    # Use explode so the edge hash is computed only once. Most k-mers are then rejected after one or two inner s-mers.
    df = df.withColumn(
        edge_hash_col, explode(array(least(hash_smer(0), hash_smer(k - s))))
    )
    is_closed = lit(True)
    for offset in range(k - s - 1, 0, -1):
        is_closed = (col(edge_hash_col) <= hash_smer(offset)) & is_closed
    is_short_text_start = (col(start_col) + col(pos_col) == 0) & (
        n_chars < 2 * k - s - 1
    )
    return df.where(is_closed | is_short_text_start).select(
        *keys,
        (col(start_col) + col(pos_col)).alias("position"),
        xxhash64(slice_text(col(pos_col), k)).alias("hash"),
    )


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = KMER, s: int = SMER
) -> DataFrame:
    """Return one row per document with its ``keys``, distinct anchor ``hashes`` and their 32-digit hex ``digest``.

    Identical texts have identical fingerprints. Duplicate rows produce one result, while different
    texts with the same or null keys produce one each. Input already partitioned by a subset of the
    keys is not shuffled.
    """
    text_hash_col = unused_column_name(docs, "text_hash")
    syncmers = extract_syncmers(
        docs.withColumn(text_hash_col, xxhash64("text")), [*keys, text_hash_col], k, s
    )
    doc_hashes = (
        syncmers.groupBy(*keys, text_hash_col)
        .agg(collect_list("hash").alias("hashes"))
        .drop(text_hash_col)
    )
    digest = format_string("%016x%016x", xxhash64("hashes"), xxhash64(lit(1), "hashes"))
    return doc_hashes.withColumn(
        "hashes", sort_array(array_distinct("hashes"))
    ).withColumn("digest", digest)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) between the ``hashes`` of two fingerprints."""
    union_size = size(array_union(left, right))
    return (size(left) + size(right) - union_size) / union_size


def find_shared_passages(
    pairs: DataFrame, docs: DataFrame, k: int = KMER, s: int = SMER
) -> DataFrame:
    """Return each pair's shared passages as ``left_id``, ``right_id``, ``left_start``, ``right_start``, ``length``.

    A passage is a chain of adjacent or overlapping anchors with the same offset between the two
    texts. It is shorter than the true match by fewer than k - s code points at each end. The n-th
    occurrence of a k-mer is joined to the n-th in the other text, so repetitive texts add no extra cost.
    Texts shorter than k and pairs with a null or unknown id produce no passages.
    """
    pair_keys = ["left_id", "right_id"]
    pairs, texts = pairs.select(*pair_keys).distinct(), docs.select(
        "doc_id", "text"
    ).where(F.length("text") >= k)

    def rank_anchors(side: str) -> DataFrame:
        anchors = extract_syncmers(
            pairs.join(texts.withColumnRenamed("doc_id", f"{side}_id"), f"{side}_id"),
            pair_keys,
            k,
            s,
        )
        occurrence_rank = (
            dense_rank()
            .over(Window.partitionBy(*pair_keys, "hash").orderBy("position"))
            .alias("turn")
        )
        return anchors.distinct().select(
            *pair_keys, "hash", occurrence_rank, col("position").alias(side)
        )

    matches = rank_anchors("left").join(
        rank_anchors("right"), [*pair_keys, "hash", "turn"]
    )
    matches = matches.withColumn("shift", col("right") - col("left"))
    shift_window = Window.partitionBy(*pair_keys, "shift").orderBy("left")
    chained = matches.withColumn(
        "gap", col("left") - lag("left").over(shift_window) > k
    )
    chained = chained.withColumn("passage", count_if("gap").over(shift_window))
    return (
        chained.groupBy(*pair_keys, "shift", "passage")
        .agg(
            F.min("left").alias("left_start"),
            F.min("right").alias("right_start"),
            (F.max("left") - F.min("left") + k).alias("length"),
        )
        .drop("shift", "passage")
    )
