"""Test that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from coppice.queries.catalog import JOBS
from coppice.queries.sql import has_sql, load_sql
from coppice.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    limits,
    records,
    run_job_and_check_schema,
    run_sql,
)

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


def check(spark, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, load_sql(name))
    actual = run_job_and_check_schema(JOBS[name], spark, data_dir)
    assert all(list(row) == expected.column_names for row in actual[:1])
    assert_same_rows(actual, expected.to_pylist())


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Yield futures for the selected comparisons on one dataset, run concurrently in separate Spark sessions."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(check, spark.newSession(), data_dir, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "numeric_summary",
        "clipped_histograms",
        "root_split_candidates",
        "search_ranking",
        "precall_target_list",
    ],
)
def test_job_matches_sql_when_groups_exceed_window_limit(spark, awkward_dir, name):
    with limits(spark, window_rows=40):
        check(spark, awkward_dir, name)


def test_scoring_matches_sql_when_trees_exceed_broadcast_limit(spark, awkward_dir):
    with limits(spark, broadcast_nodes=100):
        check(spark, awkward_dir, "score_contacts")
