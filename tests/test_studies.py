"""End-to-end study tests: metrics, output files and rejection of results from other experiments."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from coppice.errors import DataError
from coppice.plans.uncertainty import run_uncertainty
from coppice.queries import splits
from coppice.queries.inputs import load_held_out_contacts, load_live_trees
from coppice.settings import TreeSettings
from coppice.sources.results import ResultStore
from coppice.sources.tables import read_table
from tests import brute_force
from tests.helpers import records, run_named_sql


def load_rows_with_splits(spark, data_dir: str, results_dir: Path) -> pd.DataFrame:
    membership = (
        ResultStore(spark, str(results_dir))
        .read_table("membership")
        .drop("y")
        .toPandas()
    )
    return pd.DataFrame(run_named_sql(data_dir, "valid_contacts")).merge(
        membership, on="row_id"
    )


def load_settings(results_dir: Path, name: str) -> TreeSettings:
    return TreeSettings.from_configuration(
        json.loads((results_dir / f"{name}.json").read_text())["configuration"]
    )


def mean_cv_f1(rows: pd.DataFrame, settings: TreeSettings) -> float:
    return (
        sum(
            fold["f1_score"]
            for fold in brute_force.cross_validate(
                rows[rows["side"] == "train"], settings
            )
        )
        / 5
    )


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_uncertainty_requires_all_models(spark, small_dir):
    trees_df = load_live_trees(spark, small_dir).where("model_name != 'pruned'")
    with pytest.raises(DataError, match="must predict all"):
        run_uncertainty(
            load_held_out_contacts(spark, small_dir), trees_df, ResultStore(spark)
        )
