"""Test jobs without reference SQL on empty tables: reports keep their fixed rows and only expected errors occur."""

from __future__ import annotations

import pytest

from coppice.errors import DataError
from coppice.queries.catalog import JOBS


@pytest.mark.parametrize("name", ["stratified_split"])
def test_split_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(DataError, match="both labels"):
        JOBS[name](spark, empty_dir)
