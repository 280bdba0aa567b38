"""Input table loaders shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.quality import filter_valid_records
from coppice.operators.splitting import apply_saved_split
from coppice.sources.tables import read_table


def valid_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_records(read_table(spark, data_dir, "contacts"))


def load_contacts_with_split(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join valid contacts to the saved split to add ``side`` and ``fold``; ``how="left"`` keeps unmatched contacts."""
    return apply_saved_split(
        valid_contacts(spark, data_dir),
        read_table(spark, data_dir, "saved_split"),
        how=how,
    )


def load_train_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_contacts_with_split(spark, data_dir).where("side = 'train'")


def load_held_out_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_contacts_with_split(spark, data_dir).where("side = 'test'")


def load_live_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_nodes")


def load_precall_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_live_trees(spark, data_dir).where("model_name = 'precall'")
