"""Split search on large nodes shuffles and ranks few rows while still matching the brute-force reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from coppice.operators import crown
from coppice.operators.fitting import fit_trees
from coppice.operators.samples import Samples
from coppice.settings import TreeSettings
from coppice.spec import CategoricalColumn, DataSpec, NumericColumn
from tests import brute_force
from tests.helpers import assert_same_rows, limits, records

SPEC = DataSpec((CategoricalColumn("loan", ("no", "yes")), NumericColumn("balance")))


@pytest.mark.parametrize(
    "bounds", [{"recount_rows": 0}, {"recount_rows": 0, "window_rows": 500}]
)
def test_only_the_best_thresholds_are_ranked(spark, monkeypatch, bounds):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "loan": rng.choice(["no", "yes"], 1000),
            "balance": 3 * rng.integers(0, 400, 1000),
        }
    )
    pdf["y"] = np.where(rng.integers(0, 1200, 1000) < pdf["balance"], "yes", "no")
    candidates = [
        TreeSettings(max_depth=3),
        TreeSettings("entropy", 3, min_samples_leaf=150, class_weight=3.0),
    ]
    captured_dfs = []
    split_candidates = crown.split_candidates

    def split_candidates_spy(counts_df, *args, **kwargs):
        captured_dfs.append(counts_df)
        return split_candidates(counts_df, *args, **kwargs)

    monkeypatch.setattr(crown, "split_candidates", split_candidates_spy)
    with limits(spark, task_rows=450, **bounds):
        nodes = records(
            fit_trees(Samples.single(spark.createDataFrame(pdf), SPEC), candidates)
        )
    assert_same_rows(
        nodes,
        [
            {"candidate_order": order, **node}
            for order, settings in enumerate(candidates)
            for node in brute_force.grow(pdf, settings, SPEC).records()
        ],
    )
    assert captured_dfs[-1].groupBy("node").count().where("count > 8").isEmpty()


def test_small_block_partitions_are_coalesced(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, 3 * parallelism).selectExpr(
        "'no' AS loan", "id AS balance", "'yes' AS y"
    )
    samples = Samples.single(df, SPEC)
    assert (samples.n_rows, samples.blocks.rdd.getNumPartitions()) == (
        1000,
        parallelism,
    )
