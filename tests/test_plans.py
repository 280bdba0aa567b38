"""Tests for the physical plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from coppice.queries.catalog import JOBS
from coppice.session import run_concurrently, session_settings
from coppice.sources.files import Location
from coppice.sources.results import ResultStore
from coppice.sources.scratch import materialize, materialize_result, get_shared_folder
from tests.helpers import read_records, write_with_reference_schema


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, most_shuffles",
    [
        ("approx_cardinality", 1),
        ("score_contacts", 1),
        ("leaf_rules", 1),
        ("prune_alphas", 1),
        ("binary_metrics", 2),
        ("bootstrap_replicates", 3),
        ("roc_auc", 5),
    ],
)
def test_jobs_limit_shuffles_and_avoid_cross_joins(
    spark, small_dir, capsys, name, most_shuffles
):
    plan = get_query_plan(JOBS[name](spark, small_dir), capsys)
    assert 1 <= count_shuffles(plan) <= most_shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize("name", ["onehot_transform", "leakage_audit"])
def test_contacts_are_read_and_deduplicated_once(
    spark, small_dir, tmp_path, capsys, name
):
    for table in ("contacts", "saved_split"):
        data_dir = write_with_reference_schema(
            small_dir, tmp_path, table, read_records(small_dir, table)
        )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = JOBS[name](spark, data_dir)
        result_df.collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 20, 0), 20
    )
    plans = [
        recent_executions.apply(i).physicalPlanDescription()
        for i in range(recent_executions.size())
    ]
    assert sum(f"{data_dir}/contacts.parquet" in plan for plan in plans) == 1
    assert count_shuffles(get_query_plan(result_df, capsys)) == 0


def test_early_splits_does_not_use_map_in_arrow(spark, small_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    assert JOBS["early_splits"](spark, small_dir).count()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(JOBS["confusion_matrix"](spark, small_dir), capsys)
    assert "EqualTo(side,test)" in re.search("PushedFilters: .*", plan)[0]
    assert "score" not in re.search("ReadSchema: .*", plan)[0]


def test_deduplication_shuffles_only_required_columns(spark, small_dir, capsys):
    plan = get_query_plan(JOBS["target_distribution"](spark, small_dir), capsys)
    assert re.findall(r"partial_max\((\w+)#", plan) == ["y"]


def test_scoring_uses_one_python_udf_for_all_trees(spark, small_dir, capsys):
    plan = get_query_plan(JOBS["score_contacts"](spark, small_dir), capsys)
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(10)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    existing_df = materialize(spark.range(2))
    files = []

    def build_result():
        intermediate_dfs = run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: materialize(existing_df)
        )
        files.extend(path for df in intermediate_dfs for path in df.inputFiles())
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert (
        materialize_result(spark, build_result).count() == 5
        and existing_df.count() == 2
    )
    assert files and not any(Location(spark, path).exists() for path in files)


def test_rejects_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_lines_are_written_in_parallel_and_concatenated_in_order(
    spark, tmp_path, monkeypatch
):
    task_ids = set()
    original_remove = Location.remove_own_folder

    def remove_folder_spy(staging_dir: Location) -> None:
        task_ids.update(
            path.name.split("-")[1]
            for path in (tmp_path / staging_dir.name).glob("*part-*")
        )
        original_remove(staging_dir)

    monkeypatch.setattr(Location, "remove_own_folder", remove_folder_spy)
    lines_df = spark.range(1000).selectExpr(
        "id * 7 % 1000 AS place", "'é' || (id * 7 % 1000) AS line"
    )
    store = ResultStore(spark, str(tmp_path))
    output_path = tmp_path / "tree.dot"
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "50",
    }
    with session_settings(spark, small_files_conf):
        store.write_lines(output_path.name, lines_df)
    assert output_path.read_text("utf-8") == "".join(f"é{i}\n" for i in range(1000))
    assert len(task_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    store.write_lines(output_path.name, lines_df.limit(0))
    assert list(tmp_path.iterdir()) == [output_path] and not output_path.read_bytes()
