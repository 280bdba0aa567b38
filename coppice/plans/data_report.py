"""Data report covering the input profile, validation counts, train/test split and feature encoding."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Row

from coppice.operators.profile import (
    class_balance,
    profile_categories,
    summarise_numbers,
)
from coppice.plans.experiment import Experiment
from coppice.session import run_concurrently
from coppice.sources.tables import create_small_table

_SUMMARY_SCHEMA = (
    "delivered_rows bigint, valid_rows bigint, rejected_rows bigint, duplicate_rows bigint, yes_rows bigint, "
    "yes_percent double, unknown_values bigint, train_rows bigint, train_yes bigint, test_rows bigint, "
    "test_yes bigint, encoded_features int, feature_names array<string>"
)


def _index_by_first_column(rows: list[Row]) -> dict[str, dict[str, Any]]:
    return {row[0]: dict(list(row.asDict().items())[1:]) for row in rows}


def run_data_report(experiment: Experiment) -> DataFrame:
    """Write ``data_report.json`` with profile, split and encoding sections, and return its summary statistics.

    The experiment's quarantine table must already have been written.
    """
    design = experiment.design
    intake = experiment.intake
    manifest = experiment.manifest
    spec = design.spec
    null_count_exprs = [f"count_if({name} IS NULL) AS {name}" for name in spec.names]
    (
        input_stats,
        rejected_count,
        distinct_count,
        categorical_stats,
        numeric_stats,
        split_balance,
    ) = run_concurrently(
        experiment.spark,
        intake.delivered.selectExpr(
            "count(*) AS n_rows", f"struct({', '.join(null_count_exprs)}) AS missing"
        ).first,
        experiment.results.read_table("quarantine").count,
        intake.valid.select(*spec.names).distinct().count,
        profile_categories(intake.valid, spec).collect,
        lambda: summarise_numbers(intake.valid, spec).collect(),
        class_balance(experiment.rows).collect,
    )
    summary = {
        "delivered_rows": input_stats.n_rows,
        "valid_rows": manifest["dataset_rows"],
        "rejected_rows": rejected_count,
        "duplicate_rows": manifest["dataset_rows"] - distinct_count,
        "yes_rows": manifest["dataset_yes"],
        "yes_percent": 100 * manifest["dataset_yes"] / manifest["dataset_rows"],
        "unknown_values": sum(row.unknown_rows for row in categorical_stats),
    }
    encoding = {
        "encoded_features": len(manifest["feature_names"]),
        "feature_names": manifest["feature_names"],
    }
    experiment.write_document(
        "data_report",
        {
            "profile": {
                **summary,
                "missing_by_column": input_stats.missing.asDict(),
                "categories": _index_by_first_column(categorical_stats),
                "numbers": _index_by_first_column(numeric_stats),
            },
            "split": {
                "test_size": design.test_size,
                "seed": design.seed,
                **_index_by_first_column(split_balance),
            },
            "encoding": {
                "fitted_on": "train",
                "input_features": len(spec.predictors),
                **encoding,
            },
        },
    )
    return create_small_table(
        experiment.spark, [{**manifest, **summary, **encoding}], _SUMMARY_SCHEMA
    )
