"""Clean and deduplicate raw documents and pack them into training sequences.

    spark-submit corpus_pipeline.py tables/ output/

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the
previous stage's output and is written to Parquet, so results can be inspected and losing an executor
recomputes only part of one stage. All stages except the last preserve their input columns.

Null text is treated as empty. Empty documents, including those emptied by line deduplication, are near
duplicates of each other, so only one is kept. Duplicate rows are also reduced to one. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from coppice.llm import decontamination, line_dedup, packing, simhash, toxicity
from coppice.llm.queries import train_toxicity_model
from coppice.session import get_spark
from coppice.sources.scratch import resolve_output_folder, scratch_scope
from coppice.sources.tables import read_with_file_schema

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MiB unless already configured, since both the JVM and Python hold copies of a batch."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, spark.conf.get(ARROW_BATCH_BYTES_KEY, "8m"))


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping all rows and updating ``n_chars`` to match."""
    _limit_arrow_batch_size(spark)
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return line_dedup.drop_shared_lines(nested_df).select(inline(array(output_row)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, verbatim or with substituted values."""
    return decontamination.drop_contaminated(
        docs, read_with_file_schema(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, including token IDs, into 2,048-token sequences."""
    _limit_arrow_batch_size(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage is written under its name in ``output_dir``, which defaults to a new subdirectory of the
    cluster's shared directory. Existing data is never overwritten.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_with_file_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(str(folder / name))
        docs = spark.read.schema(result_df.schema).parquet(str(folder / name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(get_spark(), options.data_dir, options.output_dir)
