"""Streaming jobs backfilled from the stored tables. Each reads back and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.queries.inputs import load_live_trees, load_precall_tree
from coppice.sources.scratch import resolve_output_folder
from coppice.sources.tables import read_table
from coppice.streaming.contacts import ContactIngestion, DailyProfile, ModelMonitor
from coppice.streaming.job import StreamJob
from coppice.streaming.metrics import MetricStore
from coppice.streaming.prospects import ProspectScoring
from coppice.streaming.replay import replay


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, job.input_table))


def stream_contact_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming call records and write each exactly once to the clean or quarantine table."""
    return _backfill(
        ContactIngestion(resolve_output_folder(spark, output_dir, "contact-intake")),
        data_dir,
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily call profile, handling late and duplicate records."""
    return _backfill(
        DailyProfile(resolve_output_folder(spark, output_dir, "daily-profile")),
        data_dir,
    )


def stream_score_prospects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score newly listed prospects with the saved pre-call tree."""
    folder = resolve_output_folder(spark, output_dir, "prospect-scores")
    return _backfill(
        ProspectScoring(folder, load_precall_tree(spark, data_dir)), data_dir
    )


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the monthly performance of the saved trees as labels arrive."""
    folder = resolve_output_folder(spark, output_dir, "model-monitor")
    return _backfill(ModelMonitor(folder, load_live_trees(spark, data_dir)), data_dir)


def stream_metric_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest value of every logged metric."""
    return _backfill(
        MetricStore(resolve_output_folder(spark, output_dir, "metric-store")), data_dir
    )
