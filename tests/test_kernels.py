"""Property-based tests that check the task-local kernels against brute force on small random inputs."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.kernels.blocks import decode, encode, pack_rows
from coppice.kernels.forest import Forest
from coppice.kernels.stored_trees import rebatch_by_tree
from coppice.kernels.subtree import grow_subtrees
from coppice.settings import CRITERIA, TreeSettings
from coppice.spec import CALLS
from tests import brute_force
from tests.awkward_tables import DEFAULT_CALL, make_tree_rows
from tests.helpers import assert_same_rows

many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

call_records = st.fixed_dictionaries(
    {
        "age": st.integers(20, 23),
        "balance": st.integers(-(2**63), 2**63 - 1),
        "pdays": st.integers(-1, 2000),
        "marital": st.sampled_from(["divorced", "married", "single"]),
        "loan": st.sampled_from(["no", "yes"]),
        "y": st.sampled_from(["no", "yes"]),
    }
)
tree_settings = st.builds(
    TreeSettings,
    criterion=st.sampled_from(CRITERIA),
    max_depth=st.none() | st.integers(1, 5),
    min_samples_split=st.integers(2, 6),
    min_samples_leaf=st.integers(1, 3),
    class_weight=st.sampled_from([None, 1.5, 4.0]),
    dropped=st.sampled_from([(), ("balance",), ("balance", "pdays", "marital")]),
)
edge_values = st.sampled_from(
    [
        0,
        -(2**63),
        2**63 - 1,
        *(
            sign * 2**bits - offset
            for bits in (7, 15, 31)
            for sign in (1, -1)
            for offset in (0, 1)
        ),
    ]
)
tree_shapes = st.recursive(
    st.tuples(st.integers(0, 9), st.integers(0, 9)).filter(any),
    lambda child: st.lists(child, min_size=2, max_size=2),
)


@many_examples
@given(st.lists(call_records, min_size=1, max_size=60), tree_settings)
def test_subtree_matches_brute_force(row_overrides, candidate):
    pdf = pd.DataFrame([{**DEFAULT_CALL, **overrides} for overrides in row_overrides])
    columns = [
        pdf[column.name].map(column.levels.index) + 1 for column in CALLS.categories
    ]
    columns += [pdf[column.name] for column in CALLS.numbers] + [pdf["y"] == "yes"]
    blocks = pa.table(
        {
            "held": [False],
            "payload": [encode([column.to_numpy() for column in columns])],
        }
    )
    tree_config = {
        **candidate.limits,
        "criterion": candidate.criterion,
        "dropped": [CALLS.model_columns.index(name) for name in candidate.dropped],
        "no_weight": 1.0,
        "yes_weight": candidate.fixed_yes_weight,
        "root_weight": 1.0,
        "alphas": [],
        "sample": 0,
        "setting": 0,
        "node_path": "root",
        "depth": 0,
        "parent_rows": 0,
    }
    actual = grow_subtrees(
        blocks, pa.Table.from_pylist([tree_config]), len(CALLS.categories)
    ).to_pylist()
    for node in actual:
        node["n_rows"] = node["no_rows"] + node["yes_rows"]
        node["feature"] = (
            None
            if node["predictor"] is None
            else CALLS.model_columns[node["predictor"]]
        )
    expected = brute_force.grow(pdf, candidate).records()
    assert_same_rows(
        actual,
        [
            {
                name: node[name]
                for name in ("node_path", "feature", "n_rows", "yes_rows")
            }
            for node in expected
        ],
    )


@many_examples
@given(tree_shapes, st.floats(1e-4, 0.2))
def test_both_pruning_methods_find_the_minimum_cost_subtree(shape, alpha):
    nodes = [
        {"left_id": None, "right_id": None, "feature": None, **node}
        for node in make_tree_rows(0, shape, count())
    ]
    forest = Forest(
        *(
            np.array([node[name] or -1 for node in nodes])
            for name in ("left_id", "right_id")
        )
    )
    weight_no, weight_yes = (
        np.array([node[name] for node in nodes]) for name in ("weight_no", "weight_yes")
    )
    cost = (
        (weight_no + weight_yes)
        * brute_force.impurity("gini", weight_no, weight_yes)
        / (weight_no + weight_yes)[0]
    )
    gain = cost - cost[forest.left] - cost[forest.right]
    ((_, tree, _),) = brute_force.iter_stored_trees(nodes)
    expected = {node.path for node in brute_force.prune(tree, "gini", alpha).walk()}
    assert (
        set(
            forest.paths()[
                forest.least_above(forest.collapse_alphas(gain)) > alpha * (1 + 1e-10)
            ]
        )
        == expected
    )
    assert (
        set(
            forest.paths()[
                forest.least_above(forest.surplus(gain, np.array([alpha]))[:, 0]) > 0
            ]
        )
        == expected
    )


@many_examples
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_rebatching_keeps_each_tree_in_one_batch(tree_ids, batch_size):
    table = pa.table({"tree": pa.array(sorted(tree_ids), pa.int64())})
    batches = [
        batch["tree"].to_pylist()
        for batch in rebatch_by_tree(iter(table.to_batches(batch_size)), "tree")
    ]
    assert sum(batches, []) == sorted(tree_ids)
    assert sum(len(set(batch)) for batch in batches) == len(set(tree_ids))


@many_examples
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), edge_values, st.integers(0, 1)),
        min_size=2,
        max_size=12,
    )
)
def test_blocks_with_different_integer_widths_round_trip(rows):
    input_batches = [
        pa.record_batch(list(map(list, zip(*chunk))), names=["part", "x", "y"])
        for chunk in (rows[:1], rows[1:])
    ]
    blocks = pa.Table.from_batches(
        [packed for batch in input_batches for packed in pack_rows(iter([batch]))]
    )
    for part in {row[0] for row in rows}:
        columns = decode(blocks["payload"].filter(blocks["part"].to_numpy() == part))
        assert list(zip(*(column.tolist() for column in columns))) == [
            row[1:] for row in rows if row[0] == part
        ]
