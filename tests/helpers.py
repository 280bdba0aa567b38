"""Test helpers for comparing results, querying a data directory with DuckDB and overriding size limits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from configparser import ConfigParser
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from coppice import limits as bounds
from coppice.queries.sql import load_sql
from coppice.session import session_settings
from coppice.sources.tables import SCHEMAS, table_path


@contextmanager
def limits(spark, **values: int) -> Iterator[None]:
    """Temporarily lower size limits so that small tables exercise the query plans used for large ones."""
    with session_settings(
        spark,
        {
            getattr(bounds, name.upper()).key: str(value)
            for name, value in values.items()
        },
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_named_sql(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_sql(name)).to_pylist()


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_with_reference_schema(
    reference_dir: str, output_dir: Path, name: str, rows: Iterable[Mapping]
) -> str:
    """Write rows as a Parquet table, using the schema of the same table in ``reference_dir``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    schema = pq.read_schema(table_path(reference_dir, name))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_path(output_dir, name),
        row_group_size=500,
    )
    return str(output_dir)


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_job_and_check_schema(job, *args) -> list[dict]:
    """Run a job, assert that its column names and types match ``result_columns.ini``, and return its rows."""
    expected_schemas, df = ConfigParser(), job(*args)
    expected_schemas.read(Path(__file__).with_name("result_columns.ini"))
    assert (
        ", ".join(map(" ".join, df.dtypes)).split()
        == expected_schemas["columns"][job.__name__].split()
    )
    return records(df)


def _sort_key(record: Mapping) -> tuple:
    exact_values = [
        repr(value)
        for value in record.values()
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        round(value, 7) for value in record.values() if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match on the columns present in ``expected``, ignoring row order."""
    actual, expected = list(actual), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    actual = sorted(
        ({name: row[name] for name in columns} for row in actual), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in columns
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
