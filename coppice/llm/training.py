"""Labelled examples, holdout splits and bounded samples for the trainable operators.

An *examples* DataFrame has non-null ``text`` and ``label`` columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)

from coppice.llm.components import find_connected_components
from coppice.llm.frames import SizedFrame, lookup_join, per_text
from coppice.llm.kernels.minhash import compute_band_keys
from coppice.llm.kernels.words import Words, count_documents, list_words
from coppice.sources.scratch import materialize


def held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are not held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Build examples from documents labelled 0 or 1 in ``label_col``. Conflicting labels resolve to 1."""
    labels_by_doc = labels.where(col(label_col).cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    resolved_labels = SizedFrame.store(
        labels_by_doc.agg(F.max(col(label_col).cast("int")).alias("label")), 24
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return texts.join(resolved_labels.for_join(), "doc_id").select("text", "label")


def bounded_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, inverse_weight: Column | int = 1
) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` distinct examples and ``max_bytes`` of total text.

    The hash is added as ``example_id``. Texts larger than a quarter of ``max_bytes`` are excluded.
    Each row's sampling rate is divided by ``inverse_weight``, so passing the class size balances the classes.
    """
    examples = examples.withColumn("example_id", xxhash64("text", "label"))
    sort_key = ((col("example_id") + 2.0**63) * inverse_weight).alias("turn")
    sizes = examples.select(
        sort_key, "example_id", octet_length("text").alias("n_bytes")
    )
    sample = (
        sizes.where(col("n_bytes") <= max_bytes // 4)
        .distinct()
        .sort(*sizes.columns)
        .limit(max_rows)
        .toArrow()
    )
    n_within_budget = int((sample["n_bytes"].to_numpy().cumsum() <= max_bytes).sum())
    sampled_ids = examples.sparkSession.createDataFrame(
        sample.select(["example_id"]).slice(0, n_within_budget)
    )
    return examples.join(broadcast(sampled_ids), "example_id", "left_semi").distinct()


def document_frequencies(
    examples: DataFrame, split: Callable[[list[str]], Words]
) -> DataFrame:
    """Return partial counts (word, label, n_docs) over all examples for the caller to sum. Labels must be integers."""
    count_fn = partial(count_documents, split=split)
    return examples.select("text", "label").mapInArrow(
        count_fn, "word bigint, label bigint, n_docs bigint"
    )


def with_duplicate_groups(
    examples: DataFrame, split: Callable[[list[str]], Words]
) -> DataFrame:
    """Add ``family``, a group id shared by exact and near duplicates with the same label.

    ``copied`` flags groups with multiple rows, and ``stands_for_family`` flags each group's representative text.
    """
    examples = examples.select(
        "text", "label", xxhash64("text", "label").alias("example_id")
    )
    id_col = col("example_id")
    band_keys = per_text(lambda texts: compute_band_keys(split(texts)), "array<bigint>")
    banded = examples.select(id_col, "label", explode(band_keys).alias("band"))
    buckets = materialize(
        banded.groupBy(id_col, xxhash64("band", "label").alias("bucket")).count()
    )
    collisions = buckets.groupBy("bucket").agg(
        F.min(id_col).alias("least"), F.sum("count").alias("n_rows")
    )
    collisions = SizedFrame.store(collisions.where("n_rows > 1").drop("n_rows"), 32)
    edges = (
        lookup_join(buckets, col("bucket"), collisions, "least", spread=id_col)
        .select(id_col, "least")
        .dropna()
    )
    members = lookup_join(
        edges.select(id_col).distinct(),
        id_col,
        find_connected_components(edges),
        "root",
    )
    group_lookup = SizedFrame.store(
        members.select(id_col, coalesce("root", id_col).alias("root")), 32
    )
    group_id = coalesce("root", id_col)
    return (
        lookup_join(examples, id_col, group_lookup, "root")
        .withColumns(
            {
                "family": group_id,
                "copied": isnotnull("root"),
                "stands_for_family": group_id == id_col,
            }
        )
        .drop("root", "example_id")
    )


def duplicate_group_words(
    examples: DataFrame, split: Callable[[list[str]], Words]
) -> DataFrame:
    """Return (family, label, word, spelling) for every word in each duplicate group.

    The result may contain duplicates, and ``spelling`` is populated only on some rows.
    """
    return examples.select("text", "family", col("label").cast("bigint")).mapInArrow(
        partial(list_words, split=split),
        "family bigint, label bigint, word bigint, spelling string",
    )


def duplicate_group_frequencies(
    examples: DataFrame, split: Callable[[list[str]], Words]
) -> DataFrame:
    """Compute ``document_frequencies``, treating each duplicate group as one document containing all its words."""
    group_words = (
        duplicate_group_words(examples.where("copied"), split)
        .drop("spelling")
        .distinct()
    )
    singleton_counts = document_frequencies(examples.where("NOT copied"), split)
    return singleton_counts.unionByName(
        group_words.selectExpr("word", "label", "1L AS n_docs")
    )
