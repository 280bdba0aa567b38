"""Test that a stored tree with missing rows, child IDs or split conditions acts as if pruned at those nodes."""

from __future__ import annotations

from itertools import cycle

import pytest

from coppice.operators.routing import Scorer
from coppice.operators.structure import with_node_paths, get_top_nodes_with_paths
from coppice.queries.catalog import JOBS
from coppice.sources.tables import read_table
from coppice.spec import DataSpec, NumericColumn
from tests.helpers import (
    assert_same_rows,
    limits,
    records,
    run_named_sql,
    read_records,
    write_with_reference_schema,
)

MISSING_FIELD_CASES = [
    ("left_id",),
    ("right_id",),
    ("feature",),
    ("category", "threshold"),
    (),
    (),
]
NULL_SPLIT_FIELDS = dict.fromkeys(
    name for names in MISSING_FIELD_CASES for name in names
)


@pytest.fixture(scope="module")
def folders(small_dir, tmp_path_factory) -> tuple[str, str]:
    """Write two variants of the small dataset: one with every depth-3 split corrupted, one pruned at depth 3."""
    original_nodes = run_named_sql(small_dir, "placed_nodes")
    missing_fields = cycle(MISSING_FIELD_CASES)
    corrupted_nodes = [
        {**node, **dict.fromkeys(next(missing_fields))} if node["depth"] == 3 else node
        for node in original_nodes
    ]
    intact_splits = (
        node
        for node in corrupted_nodes
        if node["depth"] == 3 and node in original_nodes and node["feature"]
    )
    dropped_keys = {
        (node["is_live"], node[child_col])
        for node, child_col in zip(intact_splits, cycle(("left_id", "right_id")))
    }
    corrupted_nodes = [
        node
        for node in corrupted_nodes
        if (node["is_live"], node["node_id"]) not in dropped_keys
    ]
    pruned_nodes = [
        {**node, **NULL_SPLIT_FIELDS} if node["depth"] == 3 else node
        for node in original_nodes
        if node["depth"] <= 3
    ]

    def write_dataset(nodes: list[dict]) -> str:
        output_dir = tmp_path_factory.mktemp("trees")
        write_with_reference_schema(
            small_dir,
            output_dir,
            "live_nodes",
            [node for node in nodes if node["is_live"]],
        )
        write_with_reference_schema(
            small_dir,
            output_dir,
            "tree_nodes",
            [node for node in nodes if not node["is_live"]],
        )
        return write_with_reference_schema(
            small_dir, output_dir, "contacts", read_records(small_dir, "contacts")
        )

    return write_dataset(corrupted_nodes), write_dataset(pruned_nodes)


@pytest.mark.parametrize(
    "name", ["leaf_rules", "feature_importance", "prune_alphas", "score_contacts"]
)
@pytest.mark.parametrize("bounds", [{}, {"tree_nodes": 4, "broadcast_nodes": 4}])
def test_corrupted_splits_are_treated_as_leaves(spark, folders, name, bounds):
    corrupted_dir, pruned_dir = folders
    with limits(spark, **bounds):
        actual = records(JOBS[name](spark, corrupted_dir))
    assert_same_rows(actual, records(JOBS[name](spark, pruned_dir)))


def test_top_down_traversal_matches_pruned_trees(spark, folders):
    corrupted_df, pruned_df = (
        read_table(spark, data_dir, "tree_nodes") for data_dir in folders
    )
    assert_same_rows(
        records(with_node_paths(pruned_df, "tree_id")),
        records(get_top_nodes_with_paths(corrupted_df, "tree_id", 4)),
    )


@pytest.mark.parametrize("bounds", [{}, {"broadcast_nodes": 4}])
def test_scorer_handles_many_trees(spark, bounds):
    is_root = "id % 3 = 0"
    stumps_df = spark.range(3 * 10_001).selectExpr(
        "id AS node_id",
        "string(id div 3) AS model_name",
        "string(NULL) AS category",
        "2L AS n_rows",
        f"IF({is_root}, id + 1, NULL) AS left_id",
        f"IF({is_root}, id + 2, NULL) AS right_id",
        f"IF({is_root}, 'age', NULL) AS feature",
        f"IF({is_root}, id div 3 + 0.5D, NULL) AS threshold",
        "1D AS weight_no",
        "double(id % 3) AS weight_yes",
    )
    people_df = spark.createDataFrame([(0,), (70,), (20_000,)], "age bigint")
    with limits(spark, **bounds):
        scored_df = Scorer(stumps_df, DataSpec((NumericColumn("age"),))).score(
            people_df, ["age"]
        )
        actual = scored_df.groupBy("age", "y_pred").count().collect()
    assert sorted(actual) == [
        (0, 0, 10_001),
        (70, 0, 9931),
        (70, 1, 70),
        (20_000, 1, 10_001),
    ]
