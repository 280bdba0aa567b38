"""Lookups, samples and components, below and beyond the broadcast limit."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from coppice.llm.components import find_connected_components
from coppice.llm.frames import BROADCAST_BYTES, SizedFrame, lookup_join
from coppice.llm.training import bounded_sample, held_out, labelled
from coppice.session import session_settings
from tests.llm.corpus import make_documents, make_labelled_examples, generate_text

NO_BROADCAST = {BROADCAST_BYTES.key: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_a_hot_key_is_spread_when_its_table_cannot_be_broadcast(spark):
    rows = spark.range(4000).selectExpr("id", "IF(id % 10 > 0, 7, id) AS key")
    table = SizedFrame(spark.range(100).selectExpr("id", "id * 2"), 1600)
    with session_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = lookup_join(rows, col("key"), table, "value", spread=col("id"))
        found = joined.withColumn("task", spark_partition_id()).collect()
    assert len(found) == 4000
    assert all(row.value == (2 * row.key if row.key < 100 else None) for row in found)
    assert max(Counter(row.task for row in found).values()) < 2000


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_components_of_a_path_a_star_and_a_loop(spark, settings):
    path = Random(0).sample(range(-20, 20), 40)
    links = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (800, 801),
        (801, 800),
    ]
    with session_settings(spark, settings):
        roots = dict(
            find_connected_components(
                spark.createDataFrame(links, "a bigint, b bigint")
            ).rows.collect()
        )
    assert roots == {
        **dict.fromkeys(range(-19, 20), -20),
        **dict.fromkeys([*range(101, 200), 500], 100),
        801: 800,
    }


def test_samples_keep_their_bounds_and_ignore_copies_and_order(spark):
    rows = (
        [(generate_text(seed, 20), 0) for seed in range(200)]
        + [("copy", 0)] * 300
        + [("rare", 1), ("x" * 5000, 0)]
    )
    first, second = (
        sorted(bounded_sample(make_labelled_examples(spark, own), 50, 4000).collect())
        for own in (rows, rows[::-1])
    )
    assert first == second and len({row.text for row in first}) == len(first)
    assert 3800 < sum(len(row.text) for row in first) <= 4000
    balanced = bounded_sample(
        make_labelled_examples(spark, rows), 4, 4000, expr("IF(label = 0, 501, 1)")
    ).collect()
    assert sorted(row.label for row in balanced) == [0, 0, 0, 1]


def test_held_out_rows_and_unusable_labels(spark):
    docs = make_documents(
        spark,
        [
            *((doc_id, f"text {doc_id}") for doc_id in range(-3, 6)),
            (None, "no id"),
            (6, None),
        ],
    )
    for doc_id, spare in docs.select("doc_id", held_out(4, 2)).collect():
        assert spare == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        )
    marks = [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (6, 0), (99, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, bad int")
    assert sorted(labelled(docs, labels, "bad").collect()) == [("", 0), ("text 0", 1)]
