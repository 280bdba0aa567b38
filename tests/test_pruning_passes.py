"""Pruning candidates are fitted and pruned in a few shared passes and match the trees from separate passes."""

from __future__ import annotations

import pytest

from coppice.operators import pruning
from coppice.operators.fitting import fit_trees
from coppice.operators.samples import SplitRows
from coppice.settings import pruning_candidates
from coppice.spec import DataSpec, NumericColumn
from tests.helpers import assert_same_rows, limits, records

CANDIDATES = pruning_candidates([0.0, 0.004, 0.02, 0.5])


@pytest.fixture(scope="module")
def rows(spark):
    return SplitRows(
        spark.range(0, 400, 1, 2).selectExpr(
            "id % 97 AS age",
            "IF(pmod(hash(id), 97) < id % 97, 'yes', 'no') AS y",
            "IF(id % 9 = 0, 'test', 'train') AS side",
            "int(id % 5) AS fold",
        ),
        DataSpec((NumericColumn("age"),)),
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"task_rows": 250, "recount_rows": 0, "tree_nodes": 1}]
)
def test_fitting_folds_with_full_tree_does_not_leak_test_rows(spark, rows, bounds):
    expected = [
        node
        for samples in (rows.by_fold(), rows.train_and_test())
        for node in records(fit_trees(samples, CANDIDATES))
    ]
    with limits(spark, **bounds):
        assert_same_rows(
            records(fit_trees(rows.folds_and_test(), CANDIDATES)), expected
        )


def test_small_upper_tree_is_pruned_without_materializing_each_level(
    spark, rows, monkeypatch
):
    expected = records(fit_trees(rows.train_only(), CANDIDATES))
    materialized_dfs = []
    materialize = pruning.materialize
    monkeypatch.setattr(
        pruning,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with limits(spark, task_rows=130):
        assert_same_rows(records(fit_trees(rows.train_only(), CANDIDATES)), expected)
    assert len(materialized_dfs) == 2
