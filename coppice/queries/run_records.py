"""Jobs that audit and compare the JSON artifacts and name/value metric files from past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import artifacts, figures
from coppice.settings import OFFICIAL_MODELS
from coppice.sources.results import ResultStore
from coppice.sources.scratch import (
    materialize,
    resolve_output_folder,
    new_scratch_folder,
)
from coppice.sources.tables import SCHEMAS, read_table
from coppice.sources.versioned import KeyedTable
from coppice.streaming.replay import stage_batches


def _load_current_documents(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return artifacts.current_documents(read_table(spark, data_dir, "artifacts"), names)


def _load_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return figures.current_entries(read_table(spark, data_dir, "metric_entries"))


def identity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored model result matches the dataset and split in its run's manifest."""
    identity_checks = artifacts.judge_identities(
        _load_current_documents(spark, data_dir, artifacts.MANIFEST, *OFFICIAL_MODELS)
    )
    return identity_checks.select(
        "run_id", "artifact_name", "artifact_id", "verdict", "bad_keys"
    )


def baseline_config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's baseline settings that differ from the frozen configuration."""
    return artifacts.configuration_drift(
        _load_current_documents(spark, data_dir, "baseline")
    )


def artifact_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all stored results into one name/value table. Unparseable artifacts are listed in ``unreadable``."""
    documents = _load_current_documents(spark, data_dir, *OFFICIAL_MODELS)
    unreadable = documents.where("document IS NULL").drop("document")
    ResultStore(spark, output_dir, "artifact-metrics").write_table(
        "unreadable", unreadable
    )
    return artifacts.flatten_results(documents)


def gated_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four-model ``comparison`` for each run with comparable results; list rejections in ``refused``."""
    checked_results = materialize(
        artifacts.gate_results(
            _load_current_documents(
                spark, data_dir, artifacts.MANIFEST, *OFFICIAL_MODELS
            )
        )
    )
    result_store = ResultStore(spark, output_dir, "comparison")
    result_store.write_table(
        "refused",
        checked_results.select("run_id", "model_name", "reason", "bad_keys").dropna(
            subset="reason"
        ),
    )
    comparable_results = checked_results.where("run_passed").select(
        "run_id", "model_name", "model_order", *figures.FIGURE_COLUMNS
    )
    return result_store.write_table("comparison", comparable_results)


def artifact_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert artifacts batch by batch into a table of current versions and return its contents.

    The first batch is replayed at the end to simulate a retry after a failure; the merge is idempotent.
    """
    schema = SCHEMAS["artifacts"]
    folder = resolve_output_folder(spark, output_dir, "artifact-store")
    store = KeyedTable(folder / "current", schema, artifacts.current_artifacts)
    batches = stage_batches(
        read_table(spark, data_dir, "artifacts"), new_scratch_folder(spark)
    )
    for batch in batches + batches[:1]:
        store.merge(spark.read.schema(schema).parquet(str(batch)))
    return store.read().select(
        "run_id", "artifact_name", "artifact_id", "written_at", "payload"
    )


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metric entries into one typed, wide record per run and model."""
    return figures.figure_records(_load_current_entries(spark, data_dir))


def baseline_vs_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each metric from the baseline to the tuned model in every run."""
    return figures.compare_models(_load_current_entries(spark, data_dir))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model by accuracy and by F1."""
    return figures.best_per_goal(metric_records(spark, data_dir))


def stale_reports(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return published metrics that no longer match the stored results. With ``strict``, raise if any are found."""
    entries = read_table(spark, data_dir, "metric_entries")
    stale_metrics = figures.stale_figures(
        entries, read_table(spark, data_dir, "artifacts")
    )
    if strict:
        stale_metrics = materialize(stale_metrics)
        figures.require_fresh(stale_metrics)
    return stale_metrics
