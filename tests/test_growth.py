"""Fitted trees match the brute-force reference node for node, regardless of how the work is partitioned."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from coppice.operators.encoding import Encoder
from coppice.operators.fitting import (
    to_linked_trees,
    fit_trees,
    group_candidates_by_base_tree,
)
from coppice.operators.frontier import CheckpointedBlocks
from coppice.operators.quality import filter_valid_records
from coppice.operators.routing import Scorer
from coppice.operators.samples import Samples, SplitRows
from coppice.queries import trees
from coppice.queries.inputs import load_contacts_with_split
from coppice.session import session_settings
from coppice.settings import (
    BASELINE,
    PRECALL_TUNED,
    PRUNED,
    TUNED,
    WEIGHTED,
    TreeSettings,
    grid_candidates,
    pruning_candidates,
)
from coppice.sources.results import ResultStore
from coppice.spec import (
    POST_CALL_COLUMNS,
    PRECALL,
    CategoricalColumn,
    DataSpec,
    NumericColumn,
)
from tests import brute_force
from tests.awkward_tables import DEFAULT_CALL
from tests.helpers import (
    assert_same_rows,
    limits,
    records,
    run_job_and_check_schema,
    read_records,
)


@pytest.mark.parametrize(
    "job, settings",
    [
        (trees.grow_gini_tree, BASELINE),
        (trees.grow_entropy_tree, TreeSettings(criterion="entropy")),
        (trees.grow_limited_tree, TUNED),
        (trees.grow_weighted_tree, WEIGHTED),
        (trees.grow_pruned_tree, PRUNED),
    ],
)
def test_single_tree_matches_brute_force(spark, awkward_dir, train_rows, job, settings):
    nodes = run_job_and_check_schema(job, spark, awkward_dir)
    assert_same_rows(nodes, brute_force.grow(train_rows, settings).records())
    for node in nodes:
        no_count = node["n_rows"] - node["yes_rows"]
        yes_count = node["yes_rows"]
        if "impurity" in node:
            assert node["impurity"] == pytest.approx(
                brute_force.impurity("entropy", no_count, yes_count)
            )
        if "score" in node:
            assert (node["score"], node["y_pred"]) == (
                pytest.approx(3 * yes_count / (3 * yes_count + no_count)),
                3 * yes_count > no_count,
            )


CANDIDATE_SETTINGS = [
    BASELINE,
    TreeSettings(max_depth=3),
    TreeSettings(min_samples_split=300),
    TreeSettings(min_samples_leaf=7, class_weight="balanced"),
    TreeSettings(dropped=("duration", "poutcome"), max_depth=6),
    *(
        TreeSettings(criterion="entropy", ccp_alpha=alpha)
        for alpha in (1e-3, 3e-3, 1e-2, 1.0)
    ),
    TreeSettings(class_weight=2.0, max_depth=5, ccp_alpha=2e-3),
]


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"task_rows": 150, "routed_nodes": 0},
        {"task_rows": 700, "idle_rows": 0},
        {"task_rows": 700, "recount_rows": 0},
        {"task_rows": 1300, "window_rows": 200, "broadcast_nodes": 0},
    ],
)
def test_jointly_fitted_trees_and_holdout_counts_match_brute_force(
    spark, awkward_dir, listed_rows, train_rows, bounds
):
    test_rows = listed_rows[listed_rows["side"] == "test"].to_dict("records")
    expected = []
    for order, settings in enumerate(CANDIDATE_SETTINGS):
        tree = brute_force.grow(train_rows, settings)
        leaf_assignments = [(tree.leaf_for(row).path, row["y"]) for row in test_rows]
        for node in tree.records():
            labels = [
                label
                for path, label in leaf_assignments
                if path.startswith(node["node_path"])
            ]
            expected.append(
                {
                    "candidate_order": order,
                    **node,
                    "held_no": labels.count("no"),
                    "held_yes": labels.count("yes"),
                }
            )
    broadcast_conf = (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        if "broadcast_nodes" in bounds
        else {}
    )
    with limits(spark, **bounds), session_settings(spark, broadcast_conf):
        samples = SplitRows(
            load_contacts_with_split(spark, awkward_dir).repartition(3)
        ).train_and_test()
        assert_same_rows(records(fit_trees(samples, CANDIDATE_SETTINGS)), expected)


@pytest.mark.parametrize("bounds", [{}, {"task_rows": 80}])
def test_per_branch_trees_match_brute_force(spark, awkward_dir, train_rows, bounds):
    expected = [
        {"branch_id": branch_id, **node}
        for branch_id, branch_pdf in train_rows.groupby("branch_id")
        for node in brute_force.grow(branch_pdf, TUNED).records()
    ]
    with limits(spark, **bounds):
        assert_same_rows(
            run_job_and_check_schema(trees.grow_branch_trees, spark, awkward_dir),
            expected,
        )


@pytest.mark.parametrize("bounds", [{}, {"task_rows": 1}])
def test_handles_zero_gain_splits_and_int64_extremes(spark, bounds):
    balances = (-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1)
    pdf = pd.DataFrame(
        [
            {
                **DEFAULT_CALL,
                "balance": balance,
                "age": age,
                "y": "yes" if (i + age) % 2 else "no",
            }
            for i, balance in enumerate(balances)
            for age in (30, 31)
        ]
    )
    with limits(spark, **bounds):
        nodes = records(
            fit_trees(Samples.single(spark.createDataFrame(pdf)), [BASELINE])
        )
    assert len(nodes) == 15
    assert_same_rows(nodes, brute_force.grow(pdf, BASELINE).records())


@pytest.mark.parametrize(
    "n_levels, n_numbers, bounds",
    [(1000, 1, {}), (1000, 1, {"task_rows": 1000}), (2, 299, {})],
)
def test_handles_high_cardinality_and_many_features(spark, n_levels, n_numbers, bounds):
    rng = np.random.default_rng(0)
    levels = tuple(f"town {i:04}" for i in range(n_levels))
    spec = DataSpec(
        (
            CategoricalColumn("town", levels),
            *(NumericColumn(f"x{i}") for i in range(n_numbers)),
        )
    )
    towns = [*levels, *rng.choice(levels[-5:], 300).tolist()]
    pdf = pd.DataFrame(
        {
            "town": towns,
            **{column.name: rng.integers(0, 3, len(towns)) for column in spec.numbers},
        }
    )
    signal = pdf["town"].isin(levels[-3::2]) ^ (pdf[spec.numbers[-1].name] == 0)
    pdf = pdf.assign(y=np.where(signal, "yes", "no"), row_id=range(len(pdf)))
    settings = TreeSettings(max_depth=3)
    valid_df = filter_valid_records(spark.createDataFrame(pdf), spec)
    tree = brute_force.grow(pdf, settings, spec)
    with limits(spark, **bounds):
        nodes_df = fit_trees(Samples.single(valid_df, spec), [settings])
        assert_same_rows(records(nodes_df), tree.records())
    scored_df = (
        Scorer(to_linked_trees(nodes_df, ["m"]), spec)
        .score(valid_df, ["row_id"])
        .select("row_id", "leaf_id")
    )
    assert dict(scored_df.collect()) == {
        row["row_id"]: f"m:{tree.leaf_for(row).path}" for row in pdf.to_dict("records")
    }
    encoded = records(
        Encoder.fit(valid_df, spec)
        .transform(valid_df)
        .select("town", "n_features", "indices")
    )
    assert all(
        (row["n_features"], levels[row["indices"][0]])
        == (n_levels + n_numbers, row["town"])
        for row in encoded
    )


def test_histogram_subtraction_counts_at_most_half_the_rows_and_preserves_fold_trees(
    spark, awkward_dir, monkeypatch
):
    samples = SplitRows(load_contacts_with_split(spark, awkward_dir)).by_fold()
    expected = records(fit_trees(samples, [TUNED]))
    calls = []
    count_values = CheckpointedBlocks.count_values
    monkeypatch.setattr(
        CheckpointedBlocks,
        "count_values",
        lambda *args: calls.append(args) or count_values(*args),
    )
    with limits(spark, task_rows=400, recount_rows=0, idle_rows=0):
        assert_same_rows(records(fit_trees(samples, [TUNED])), expected)
    reused_block_nodes = [
        nodes
        for (prev_blocks, _), (blocks, nodes) in pairwise(calls)
        if blocks is prev_blocks
    ]
    assert reused_block_nodes and all(
        nodes.table.where("2 * (no_rows + yes_rows) > parent_rows").isEmpty()
        for nodes in reused_block_nodes
    )


def test_folds_share_blocks_and_later_scans_skip_finished_rows(
    spark, awkward_dir, train_rows, monkeypatch
):
    split_rows = SplitRows(load_contacts_with_split(spark, awkward_dir))
    scan_sizes = []
    count_values = CheckpointedBlocks.count_values
    assert split_rows.by_fold().blocks.count() == split_rows.train_only().blocks.count()

    def count_values_spy(blocks: CheckpointedBlocks, nodes):
        scan_sizes.append(blocks.n_rows)
        return count_values(blocks, nodes)

    monkeypatch.setattr(CheckpointedBlocks, "count_values", count_values_spy)
    settings = TreeSettings(class_weight="balanced")
    with limits(spark, task_rows=len(train_rows) // 4, idle_rows=0):
        nodes = records(fit_trees(split_rows.train_only(), [settings]))
    assert_same_rows(nodes, brute_force.grow(train_rows, settings).records())
    assert scan_sizes[0] == len(train_rows) > 2 * scan_sizes[-1]


def test_balanced_class_weights_are_equal_at_root(spark):
    df = spark.createDataFrame(
        pd.DataFrame(
            [
                {
                    **DEFAULT_CALL,
                    "team": size,
                    "row_id": 100 * size + i,
                    "y": "yes" if i < 11 else "no",
                }
                for size in range(12, 60)
                for i in range(size)
            ]
        )
    )
    roots = records(
        fit_trees(
            Samples.per_group(df, "team"), [TreeSettings(class_weight="balanced")]
        )
    )
    assert len(roots) == 48
    assert all(
        root["weight_no"] == root["weight_yes"] == pytest.approx(root["n_rows"] / 2)
        for root in roots
    )


def test_binned_tree_meets_limits_with_exact_counts_and_comparable_impurity(
    spark, awkward_dir, train_rows
):
    nodes = {
        node["node_path"]: node
        for node in run_job_and_check_schema(trees.grow_approx_tree, spark, awkward_dir)
    }
    rows_by_path = {"root": train_rows}
    for path, node in sorted(nodes.items()):
        node_pdf = rows_by_path[path]
        assert (node["n_rows"], node["yes_rows"]) == (
            len(node_pdf),
            (node_pdf["y"] == "yes").sum(),
        )
        assert node["depth"] <= 20 and node["n_rows"] >= (
            100 if node["feature"] else 10
        )
        if node["feature"]:
            values = node_pdf[node["feature"]]
            right_mask = (
                values == node["category"]
                if node["category"]
                else values > node["threshold"]
            )
            rows_by_path |= {
                path + "L": node_pdf[~right_mask],
                path + "R": node_pdf[right_mask],
            }
    assert rows_by_path.keys() == nodes.keys()

    def compute_leaf_gini(tree_nodes) -> float:
        leaves = [
            (node["n_rows"], node["yes_rows"])
            for node in tree_nodes
            if not node["feature"]
        ]
        return sum(
            2 * yes_count * (n_rows - yes_count) / n_rows
            for n_rows, yes_count in leaves
        ) / len(train_rows)

    assert (
        compute_leaf_gini(nodes.values())
        <= 1.05 * compute_leaf_gini(brute_force.grow(train_rows, TUNED).records())
        + 0.005
    )


def test_saved_precall_tree_scores_prospects(spark, awkward_dir, train_rows, tmp_path):
    tree = brute_force.grow(
        train_rows, replace(PRECALL_TUNED, dropped=POST_CALL_COLUMNS)
    )
    expected = {}
    for row in read_records(awkward_dir, "prospects"):
        prediction = (None, None, None)
        if all(row[column.name] is not None for column in PRECALL.numbers):
            leaf = tree.leaf_for(row)
            prediction = (
                leaf.path,
                leaf.yes_rows / leaf.n_rows,
                int(2 * leaf.yes_rows > leaf.n_rows),
            )
        expected[row["prospect_id"]] = dict(
            zip(
                ("prospect_id", "leaf_path", "score", "y_pred"),
                (row["prospect_id"], *prediction),
            )
        )
    assert_same_rows(
        run_job_and_check_schema(
            trees.fit_and_score_prospects, spark, awkward_dir, str(tmp_path)
        ),
        expected.values(),
    )
    assert (
        "duration"
        not in ResultStore(spark, str(tmp_path)).read_json("precall")["feature_names"]
    )


def test_candidates_are_grouped_by_base_tree():
    assert len(group_candidates_by_base_tree(grid_candidates())) == 6
    assert len(group_candidates_by_base_tree(pruning_candidates())) == 2
    assert list(group_candidates_by_base_tree([TUNED])) == [TUNED]
