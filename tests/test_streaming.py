"""Fault tolerance of streaming jobs and stored tables across restarts, replays and partial writes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from coppice.errors import LeakageError
from coppice.operators.relational import last_by
from coppice.queries.inputs import load_live_trees, load_precall_tree
from coppice.sources import versioned
from coppice.sources.files import Location
from coppice.sources.tables import read_table
from coppice.sources.versioned import KeyedTable, VersionedTable
from coppice.streaming.contacts import ContactIngestion, DailyProfile, ModelMonitor
from coppice.streaming.metrics import MetricStore
from coppice.streaming.prospects import ProspectScoring
from coppice.streaming.replay import stage_batches
from tests.helpers import assert_same_rows, records, run_named_sql


def make_job(name: str, folder: Location, data_dir: str):
    return {
        "stream_contact_intake": lambda: ContactIngestion(folder),
        "stream_daily_profile": lambda: DailyProfile(folder),
        "stream_model_monitor": lambda: ModelMonitor(
            folder, load_live_trees(folder.spark, data_dir)
        ),
        "stream_score_prospects": lambda: ProspectScoring(
            folder, load_precall_tree(folder.spark, data_dir)
        ),
        "stream_metric_store": lambda: MetricStore(folder),
    }[name]()


@pytest.mark.parametrize(
    "name, after_writing",
    [
        ("stream_contact_intake", True),
        ("stream_daily_profile", False),
        ("stream_daily_profile", True),
        ("stream_model_monitor", True),
        ("stream_score_prospects", True),
        ("stream_metric_store", True),
    ],
)
def test_restart_after_second_batch_failure_is_exactly_once(
    spark, awkward_dir, tmp_path, name, after_writing
):
    job = make_job(name, Location(spark, tmp_path), awkward_dir)
    landing_dir = str(job.folder / "landing")
    stage_batches(
        read_table(spark, awkward_dir, job.input_table), job.folder / "landing"
    )
    original_write_batch = job.write_batch

    def failing_write_batch(batch_df, batch_id):
        if batch_id == 0 or after_writing:
            original_write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    job.write_batch = failing_write_batch
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.start(landing_dir, files_per_batch=1, state_partitions=2).awaitTermination()
    restarted_job = make_job(name, Location(spark, tmp_path), awkward_dir)
    restarted_job.start(landing_dir, files_per_batch=1).awaitTermination()
    assert_same_rows(records(restarted_job.result()), run_named_sql(awkward_dir, name))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_start_fails_when_output_exists_without_checkpoint(spark, small_dir, tmp_path):
    job = MetricStore(Location(spark, tmp_path))
    job.write_batch(read_table(spark, small_dir, job.input_table), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        job.start(small_dir)


def test_prospect_scoring_rejects_tree_with_call_duration_leakage(
    spark, small_dir, tmp_path
):
    with pytest.raises(LeakageError, match="duration"):
        ProspectScoring(
            Location(spark, tmp_path),
            load_live_trees(spark, small_dir).where("model_name = 'tuned'"),
        )


def test_keyed_table_returns_same_rows_before_and_after_compaction(spark, tmp_path):
    schema = "key bigint, version bigint"
    table = KeyedTable(
        Location(spark, tmp_path),
        schema,
        lambda df: last_by(df, ["key"], ["version"]),
        compact_every=2,
    )
    latest_versions = {}
    for first_key, version in ((0, 5), (1, 3), (2, 9), (1, 3), (4, 1)):
        table.merge(
            spark.range(first_key, first_key + 3).selectExpr(
                "id AS key", f"{version}L AS version"
            )
        )
        latest_versions |= {
            key: max(version, latest_versions.get(key, 0))
            for key in range(first_key, first_key + 3)
        }
        assert sorted(table.read().collect()) == sorted(latest_versions.items())
        assert len(table.versions()) <= 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(Location(spark, tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('disk full')) AS id"
            )
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5


def test_appends_are_compacted_and_writer_deletes_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 2)
    monkeypatch.setattr(versioned, "GRACE_WRITES", 1)
    monkeypatch.delattr(Location, "glob")
    other_writer, table = (
        VersionedTable(Location(spark, tmp_path), "id bigint") for _ in range(2)
    )
    other_writer.append(spark.range(1), 0)
    (other_version,) = other_writer.versions()
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert [version.n_batches for version in table.versions()] == [4, 2, 1]
    assert {path.name for path in tmp_path.glob("v*")} == {
        version.name for version in (other_version, *table.versions())
    }


def test_write_text_is_atomic(spark, tmp_path):
    text_file = Location(spark, tmp_path / "note.json")
    for previous_text in (None, "old"):
        # A lone surrogate cannot be encoded, which simulates a failure after the file was opened.
        with pytest.raises(UnicodeEncodeError):
            text_file.write_text("\ud800")
        assert (text_file.read_text() if text_file.exists() else None) == previous_text
        text_file.write_text("old")
