"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are sharded so
that every pair within the Hamming distance threshold shares at least one shard. Each shard builds
a trie and self-joins it. The resulting edges are reduced to a spanning forest and grouped into
connected components.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from coppice.limits import ConfigLimit
from coppice.llm.components import find_connected_components
from coppice.llm.frames import (
    SizedFrame,
    document_key,
    unused_column_name,
    lookup_join,
    per_text,
)
from coppice.llm.kernels.hamming import fingerprints, find_spanning_edges
from coppice.operators.relational import union_all
from coppice.sources.scratch import materialize, materialize_with_metrics

# Maximum fingerprints per bucket, which must fit in one trie. Larger buckets are split on additional bits.
MAX_BUCKET_KEYS = ConfigLimit("spark.coppice.bucketKeys", 250_000)

# Target number of fingerprints per shard. Small buckets are combined into one trie.
SHARD_KEYS = 4096


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a signed integer.

    Text is tokenized on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return per_text(partial(fingerprints, shingle_words=shingle_words), "bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_rows`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Null and empty texts have
    fingerprint zero and are matched normally. Rows with null ids are grouped too, but
    ``component_id`` is null only if every id in the group is null.
    """
    members, groups = _assign_groups(docs, shingle_words, max_distance)
    return lookup_join(
        members, col("root"), groups, "group", spread=col("document")
    ).selectExpr(
        "document.doc_id",
        "fingerprint",
        "coalesce(group.keeper, document).doc_id AS component_id",
        "coalesce(group.n_rows, 1) AS component_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the row with the minimum id, unchanged."""
    members, groups = _assign_groups(docs, shingle_words, max_distance)
    grouped = lookup_join(
        members, col("root"), groups, "group", spread=col("document")
    ).where("group IS NOT NULL")
    doc_counts = grouped.groupBy(
        "document", expr("document = group.keeper AS stays")
    ).count()
    keep_flags = SizedFrame.store(
        doc_counts.where("NOT stays OR count > 1").drop("count"), 48
    )
    keep_col = unused_column_name(docs, "stays")
    flagged = lookup_join(docs, document_key(), keep_flags, keep_col)
    unique_docs = flagged.where(col(keep_col).isNull()).drop(keep_col)
    if keep_flags.rows.where("stays").isEmpty():
        return unique_docs
    ties = (
        flagged.where(col(keep_col))
        .drop(keep_col)
        .select(document_key().alias("key"), struct("*").alias("row"))
    )
    return unique_docs.union(
        ties.groupBy("key").agg(expr("min_by(row, string(row)) AS row")).select("row.*")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, SizedFrame]:
    """Return (document, fingerprint, root) for each row and (root, group) for each group with multiple rows."""
    hashed = materialize(
        docs.select(
            document_key().alias("document"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    roots = find_connected_components(find_fingerprint_edges(hashed, max_distance))
    members = lookup_join(
        hashed, col("fingerprint"), roots, "root", spread=col("document")
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    canonical_doc = min_by(
        "document", struct(isnull("document.doc_id"), "document")
    ).alias("keeper")
    groups = members.groupBy("root").agg(
        struct(canonical_doc, count("*").alias("n_rows")).alias("group")
    )
    return members, SizedFrame.store(groups.where("group.n_rows > 1"), 72)


def find_fingerprint_edges(
    fingerprint_df: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges (fingerprint, linked_to) with the same components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    keys, metrics = materialize_with_metrics(
        fingerprint_df.select("fingerprint").distinct(), n_keys="count(*)"
    )
    buckets, n_rows = _assign_buckets(keys, metrics["n_keys"], max_distance + 1)
    n_shards = max(
        n_rows // SHARD_KEYS,
        4 * fingerprint_df.sparkSession.sparkContext.defaultParallelism,
    )
    shards = buckets.select(
        pmod(xxhash64("bucket"), lit(n_shards)).alias("shard"), "fingerprint"
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        return find_spanning_edges(shard, max_distance)

    return shards.groupBy("shard").applyInArrow(
        find_shard_edges, "fingerprint bigint, linked_to bigint"
    )


def _assign_buckets(
    keys: DataFrame, n_keys: int, n_bands: int
) -> tuple[DataFrame, int]:
    """Return (bucket, fingerprint) rows that co-locate similar fingerprints, and an upper bound on the row count.

    By the pigeonhole principle, fingerprints that differ in fewer than ``n_bands`` bits match on
    at least one of any ``n_bands`` disjoint sets of bits. This also holds for a bucket's unmasked
    bits, so oversized buckets can be split recursively without missing a pair.
    """
    limit = max(MAX_BUCKET_KEYS.get(keys.sparkSession), 1 << n_bands)
    pending, masks = keys.withColumn("mask", lit(0).cast("bigint")), [0]
    finished, n_rows = [], 0
    while n_keys:
        mask_map = create_map(
            *(
                item
                for mask in masks
                for item in (lit(mask), lit(_extend_mask(mask, n_bands)))
            )
        )
        bucketed = pending.select(
            explode(mask_map.cast("map<bigint, array<bigint>>")[col("mask")]),
            "fingerprint",
        )
        bucketed = bucketed.selectExpr(
            "named_struct('mask', col, 'bits', col & fingerprint) AS bucket",
            "fingerprint",
        )
        n_rows += n_keys * n_bands
        if n_keys <= limit:
            return union_all([*finished, bucketed]), n_rows
        oversized_buckets = SizedFrame.store(
            bucketed.groupBy("bucket").count().where(col("count") > limit), 48
        )
        bucketed = lookup_join(
            bucketed,
            col("bucket"),
            oversized_buckets,
            "crowd",
            spread=col("fingerprint"),
        )
        finished.append(bucketed.where("crowd IS NULL").drop("crowd"))
        pending, metrics = materialize_with_metrics(
            bucketed.where("crowd IS NOT NULL").select("fingerprint", "bucket.mask"),
            n="count(*)",
            masks="collect_set(mask)",
        )
        n_keys, masks = metrics["n"], metrics["masks"]
    return (
        union_all(finished) if finished else keys.withColumn("bucket", lit(0))
    ), n_rows


def _extend_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into ``n_bands`` disjoint bands and return the mask plus each."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not mask & bit
    ]
    return [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]
