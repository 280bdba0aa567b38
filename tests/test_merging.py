"""Deduplication scales with table size by using more tasks rather than larger ones."""

from __future__ import annotations

from coppice.operators.quality import filter_valid_records
from coppice.operators.splitting import apply_saved_split
from coppice.spec import DataSpec, NumericColumn
from tests.helpers import assert_same_rows, limits, records


def test_deduplicates_skewed_and_null_ids_in_small_tasks(spark):
    row_id_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 8000 END AS row_id"
    )
    df = spark.range(12_000).selectExpr(row_id_expr, "id AS age", "'no' AS y")
    split_df = spark.range(12_000).selectExpr(
        row_id_expr, "IF(id % 7 = 0, 'test', 'train') AS side", "int(id % 3) AS fold"
    )

    def validate_and_apply_split():
        return apply_saved_split(
            filter_valid_records(df, DataSpec((NumericColumn("age"),))),
            split_df,
            how="left",
        )

    expected = records(validate_and_apply_split())
    with limits(spark, merged_rows=300):
        actual = records(
            validate_and_apply_split().selectExpr("*", "spark_partition_id() AS task")
        )
    assert len(expected) == 4002
    assert_same_rows(actual, expected)
    assert len({row["task"] for row in actual}) >= 12_000 / 300
