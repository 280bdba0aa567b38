"""Exploratory profiles of the call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import profile
from coppice.queries.inputs import valid_contacts
from coppice.sources.tables import read_table
from coppice.spec import CALLS


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, proportions and imbalance for the valid contacts."""
    return profile.class_distribution(valid_contacts(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct, null and "unknown" values of each categorical column over all deduplicated records."""
    columns = ["row_id", *(column.name for column in CALLS.categories)]
    return profile.profile_categories(
        read_table(spark, data_dir, "contacts").select(*columns).distinct()
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, mean, median and maximum of each numeric column."""
    return profile.summarise_numbers(valid_contacts(spark, data_dir))


def clipped_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 35-bin histogram of each numeric column between its 1st and 99th percentiles."""
    return profile.clipped_histogram(valid_contacts(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each numeric column per branch."""
    return profile.estimate_quantiles(valid_contacts(spark, data_dir), "branch_id")


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single scan, for quick profiling of very large inputs."""
    return profile.estimate_cardinality(
        read_table(spark, data_dir, "contacts"), ["row_id", *CALLS.names]
    )
