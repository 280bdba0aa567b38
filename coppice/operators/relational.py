"""Skew-tolerant DataFrame helpers for aggregation, deduplication, joins and running totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from coppice.limits import MERGED_ROWS, WINDOW_ROWS, task_count
from coppice.sources.scratch import materialize, materialize_with_metrics

# Hot-key threshold: the expected sample count of a key with enough duplicates to fill one task.
SAMPLED_DUPLICATES = 100
KEY_BYTES = 8


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def extend(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expressions."""
    names = rows.columns
    existing = dict.fromkeys(names) if columns.keys() & set(names) else {"*": None}
    return rows.selectExpr(
        *(
            f"{sql} AS {name}" if sql else name
            for name, sql in (existing | columns).items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def deduplicate_by_key(
    rows: DataFrame, key: str, agg_func: str, source: DataFrame
) -> DataFrame:
    """Return one row per key with the ``min`` or ``max`` of every other column, keeping task size bounded.

    ``source`` is the table that ``rows`` was filtered from; only its keys are read, to plan the shuffle.
    Hot keys are pre-aggregated before that shuffle. A downstream join on the key reuses the partitioning.
    """
    agg_exprs = [
        f"{agg_func}({name}) AS {name}" for name in rows.columns if name != key
    ]
    limit = MERGED_ROWS.get(rows.sparkSession)
    if (
        source.isStreaming
        or _estimate_size_bytes(source) <= KEY_BYTES * limit
        or (n_rows := source.count()) <= limit
    ):
        return aggregate(rows, [key], *agg_exprs)
    sample_counts = (
        source.select(key)
        .sample(min(SAMPLED_DUPLICATES / limit, 1.0), seed=0)
        .groupBy(key)
        .count()
    )
    if hot_keys := [
        row[key]
        for row in sample_counts.where(f"count > {SAMPLED_DUPLICATES}").collect()
    ]:
        is_hot_key = coalesce(col(key).isin(hot_keys), col(key).isNull())
        rows = rows.where(~is_hot_key).unionByName(
            aggregate(rows.where(is_hot_key), [key], *agg_exprs)
        )
    return aggregate(
        rows.repartition(task_count(rows.sparkSession, n_rows, limit), key),
        [key],
        *agg_exprs,
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning any rows."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in sort order, using partial aggregation to reduce the shuffle."""
    return _select_row_per_group(rows, keys, order_by, "min_by")


def last_by(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group in sort order."""
    return _select_row_per_group(rows, keys, order_by, "max_by")


def _select_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = aggregate(
        rows,
        keys,
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS chosen",
    )
    return selected.select(
        *(name if name in keys else f"chosen.{name}" for name in rows.columns)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_expr: str, how: str = "inner"
) -> DataFrame:
    """Join materialized ``rows``, possibly skewed on ``key``, to a ``lookup`` table with few rows per key.

    The salt is a hash of ``salt_expr``. Lookup rows are replicated only for the salt values that
    occur with their key.
    """
    n_salts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted = extend(rows, salt=f"pmod(xxhash64({salt_expr}), {n_salts})")
    return salted.join(
        salted.select(key, "salt").distinct().join(lookup, key), [key, "salt"], how
    ).drop("salt")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, str],
    at_most: int | None = None,
) -> DataFrame:
    """Add running totals within groups of any size.

    For each ``name: expression`` in ``measures`` this adds ``<name>_before``, the sum over the
    group's earlier rows, and ``<name>_total``. It also adds ``preceding``, the previous row's value
    of the first sort column. The ``order_by`` columns sort ascending and must be unique within a
    group; keys must not be null.

    A single window is used if every group is within the window row limit. Otherwise the table is
    range-partitioned, each range is summed separately, and only the subtotals are combined per
    group. Passing a known upper bound on group size as ``at_most`` may save a pass over the data.
    """
    limit = WINDOW_ROWS.get(rows.sparkSession)
    if at_most is None or at_most > limit:
        rows, metrics = materialize_with_metrics(rows, n_rows="count(*)")
        if (
            metrics["n_rows"] > limit
            and not rows.groupBy(*keys).count().where(f"count > {limit}").isEmpty()
        ):
            n_ranges = task_count(rows.sparkSession, metrics["n_rows"], limit)
            return _running_totals_by_range(rows, keys, order_by, measures, n_ranges)
    return rows.selectExpr(
        "*", *_window_total_exprs(keys, order_by, measures, order_by[0])
    )


def _window_total_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, str],
    lag_col: str,
    prefix: str = "",
) -> list[str]:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    frame_ends = {"before": "1 PRECEDING", "total": "UNBOUNDED FOLLOWING"}
    sum_exprs = [
        f"coalesce(sum({expr}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {end}), 0)"
        f" AS {prefix}{name}_{suffix}"
        for name, expr in measures.items()
        for suffix, end in frame_ends.items()
    ]
    return [*sum_exprs, f"lag({lag_col}) OVER ({window}) AS {prefix}preceding"]


def _running_totals_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, str],
    n_ranges: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream plans the same partitions.
    partitioned = materialize(
        extend(
            rows.repartitionByRange(n_ranges, *keys, *order_by),
            range_no="spark_partition_id()",
        )
    )
    range_keys = [*keys, "range_no"]
    sum_exprs = [f"sum({expr}) AS {name}" for name, expr in measures.items()]
    offsets = aggregate(
        partitioned, range_keys, *sum_exprs, f"max({order_by[0]}) AS range_end"
    ).selectExpr(
        *range_keys,
        *_window_total_exprs(
            keys, ["range_no"], {name: name for name in measures}, "range_end", "outer_"
        ),
    )
    local_totals = partitioned.selectExpr(
        "*", *_window_total_exprs(range_keys, order_by, measures, order_by[0], "inner_")
    )
    return local_totals.join(offsets, range_keys).selectExpr(
        *rows.columns,
        *(
            f"outer_{name}_before + inner_{name}_before AS {name}_before"
            for name in measures
        ),
        *(f"outer_{name}_total AS {name}_total" for name in measures),
        "coalesce(inner_preceding, outer_preceding) AS preceding",
    )
