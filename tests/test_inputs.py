"""Tests for file reading, strict modes, and validation of data specs and settings."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from coppice.errors import DataError, LeakageError, StaleResultError
from coppice.operators.encoding import Encoder
from coppice.operators.quality import require_columns
from coppice.queries import encoding, run_records
from coppice.queries.inputs import load_train_contacts
from coppice.settings import (
    SEARCH_SPACE,
    WEIGHTED,
    TreeSettings,
    alpha_grid,
    grid_candidates,
)
from coppice.sources.results import ResultStore
from coppice.sources.tables import read_table
from coppice.spec import CALLS, CategoricalColumn, DataSpec, NumericColumn
from tests.helpers import records, read_records


def file_name(file_id: int) -> str:
    return f"calls-{1000 + file_id:04d}.csv"


def write_text_files(data_dir: str, output_dir: Path) -> str:
    lines_by_file = defaultdict(list)
    for row in sorted(
        read_records(data_dir, "contact_lines"), key=lambda row: row["line_no"]
    ):
        lines_by_file[row["file_id"]].append(row["line_text"] + "\n")
    output_dir.mkdir()
    for file_id, lines in lines_by_file.items():
        (output_dir / file_name(file_id)).write_bytes("".join(lines).encode())
    return str(output_dir)


def test_rejects_wrong_column_names_order_or_types(spark, small_dir):
    contacts_df = read_table(spark, small_dir, "contacts")
    wrong_type_df = contacts_df.withColumn(
        "duration", contacts_df.duration.cast("double")
    )
    for invalid_df in (
        wrong_type_df,
        contacts_df.withColumnRenamed("job", "work"),
        contacts_df.select(*reversed(CALLS.names)),
    ):
        with pytest.raises(DataError, match="study columns"):
            require_columns(invalid_df)


def test_strict_mode_raises_on_stale_reports(spark, awkward_dir, empty_dir):
    assert run_records.stale_reports(spark, empty_dir, strict=True).count() == 0
    with pytest.raises(StaleResultError, match="report of run"):
        run_records.stale_reports(spark, awkward_dir, strict=True)


def test_reloaded_encoder_matches_fitted_encoder(spark, small_dir, tmp_path):
    encoding.onehot_vocabulary(spark, small_dir, str(tmp_path))
    reloaded = Encoder.from_document(
        ResultStore(spark, str(tmp_path)).read_json("features")
    )
    fitted = Encoder.fit(load_train_contacts(spark, small_dir))
    assert (reloaded, reloaded.feature_names) == (fitted, fitted.feature_names)
    with pytest.raises(LeakageError, match="duration"):
        reloaded.require_without("duration")


@pytest.mark.parametrize(
    "build",
    [
        lambda: DataSpec((NumericColumn("age"), CategoricalColumn("age", ("young",)))),
        lambda: DataSpec((NumericColumn("y"),)),
        lambda: CALLS.without("height"),
        lambda: TreeSettings(criterion="log_loss"),
        lambda: TreeSettings(ccp_alpha=-1e-9),
        lambda: TreeSettings(ccp_alpha=float("nan")),
        lambda: TreeSettings(ccp_alpha=float("inf")),
        lambda: TreeSettings(min_samples_leaf=0),
        lambda: TreeSettings(class_weight="even"),
        lambda: TreeSettings.from_structure({"criterion": "entropy"}),
        lambda: grid_candidates({**SEARCH_SPACE, "ccp_alpha": (0,)}),
        lambda: grid_candidates({"max_depth": (3,)}),
        lambda: alpha_grid(1),
    ],
)
def test_rejects_invalid_specs_and_settings(build):
    with pytest.raises(ValueError):
        build()


def test_settings_round_trip_through_configuration():
    assert TreeSettings.from_configuration(WEIGHTED.configuration()) == WEIGHTED
