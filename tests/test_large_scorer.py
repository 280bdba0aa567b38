"""A tree that exceeds the broadcast limit is not collected to the driver, either at once or level by level."""

from __future__ import annotations

from coppice.operators import routing
from coppice.spec import DataSpec, NumericColumn
from tests.helpers import limits


def test_total_collected_nodes_stay_within_broadcast_limit(spark, monkeypatch):
    span_expr = "shiftright(16, int(log2(id + 0.5)))"
    nodes_df = spark.range(1, 32).selectExpr(
        "id AS node_id",
        "'halving' AS model_name",
        "string(NULL) AS category",
        f"bigint({span_expr}) AS n_rows",
        "IF(id < 16, 2 * id, NULL) AS left_id",
        "IF(id < 16, 2 * id + 1, NULL) AS right_id",
        "IF(id < 16, 'age', NULL) AS feature",
        f"IF(id < 16, (id + 0.5D) * {span_expr} - 16.5D, NULL) AS threshold",
        "1D AS weight_no",
        "1D AS weight_yes",
    )
    collected_counts = []
    broadcast = routing.F.broadcast
    to_arrow = type(nodes_df).toArrow
    monkeypatch.setattr(
        routing.F,
        "broadcast",
        lambda df: collected_counts.append(df.count()) or broadcast(df),
    )
    monkeypatch.setattr(
        type(nodes_df),
        "toArrow",
        lambda df: collected_counts.append(df.count()) or to_arrow(df),
    )
    with limits(spark, broadcast_nodes=16):
        scored_df = routing.Scorer(nodes_df, DataSpec((NumericColumn("age"),))).score(
            spark.range(16).toDF("age"), ["age"]
        )
        assert dict(scored_df.select("age", "leaf_id").collect()) == {
            age: 16 + age for age in range(16)
        }
    assert sum(collected_counts) <= 16
