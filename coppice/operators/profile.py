"""Data profiling summaries for the feature and label columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coppice.functions.literals import array_of, literal, map_values
from coppice.functions.rates import percent
from coppice.functions.validity import UNKNOWN
from coppice.operators.relational import aggregate, extend, with_running_totals
from coppice.sources.tables import create_small_table
from coppice.spec import CALLS, LABEL, TARGET_MAPPING, DataSpec

# Sketch sizes: about 0.8% standard error in distinct counts, and under 0.04% rank error in 99% of quantiles.
SKETCH_LOG_SIZE = 14
QUANTILE_SKETCH_SIZE = 8192


def _column_names(columns) -> list[str]:
    return [column.name for column in columns]


def _fill_missing_column_rows(
    summary: DataFrame, column_names: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Ensure the summary has a row for each column, even if the input table is empty."""
    columns_df = create_small_table(
        summary.sparkSession,
        ({"column_name": name} for name in column_names),
        "column_name string",
    )
    return columns_df.join(summary, "column_name", "left").fillna(0, count_cols)


def value_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value`` for columns of the same type."""
    unpivoted = df.unpivot([], list(column_names), "column_name", "value")
    return aggregate(unpivoted, ["column_name", "value"], "count(*) AS n_rows")


def class_distribution(df: DataFrame) -> DataFrame:
    """Compute the count, percentage and imbalance ratio of each observed class."""
    counts = df.selectExpr(
        *(f"count_if({LABEL} = '{label}') AS {label}_rows" for label in TARGET_MAPPING)
    )
    classes = counts.selectExpr(
        "*", f"stack(2, 'no', no_rows, 'yes', yes_rows) AS ({LABEL}, n_rows)"
    )
    return classes.where("n_rows > 0").selectExpr(
        LABEL,
        f"{map_values(LABEL, TARGET_MAPPING)} AS encoded",
        "n_rows",
        f"{percent('n_rows', 'no_rows + yes_rows')} AS percentage",
        "greatest(no_rows, yes_rows) / n_rows AS imbalance_ratio",
        f"{LABEL} = IF(yes_rows > no_rows, 'yes', 'no') AS is_majority",
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Compute class percentages for the ``full`` dataset and its ``train`` and ``test`` splits."""
    subset_filters = {
        "full": "true",
        "train": "side = 'train'",
        "test": "side = 'test'",
    }
    counts_expr = array_of(
        f"""struct('{name}' AS subset_name, count_if({condition}) AS n_rows,
                   count_if({condition} AND {LABEL} = 'no') AS no_rows, count_if({condition} AND {LABEL} = 'yes') AS yes_rows)"""
        for name, condition in subset_filters.items()
    )
    per_subset = df.selectExpr(f"{counts_expr} AS subsets").selectExpr(
        "inline(subsets)"
    )
    return extend(
        per_subset,
        no_percent=percent("no_rows", "n_rows"),
        yes_percent=percent("yes_rows", "n_rows"),
    )


def profile_categories(df: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Count distinct levels (including null), nulls and "unknown" values in each categorical column."""
    column_names = _column_names(spec.categories)
    unknown_count = f"sum(IF(value = '{UNKNOWN}', n_rows, 0))"
    summary = aggregate(
        value_counts(df, column_names),
        ["column_name"],
        "count(*) AS n_levels",
        "sum(IF(value IS NULL, n_rows, 0)) AS null_rows",
        f"{unknown_count} AS unknown_rows",
        f"{percent(unknown_count, 'sum(n_rows)')} AS unknown_percent",
    )
    return _fill_missing_column_rows(
        summary, column_names, ["n_levels", "null_rows", "unknown_rows"]
    )


def rank_distinct_values(df: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Return each numeric column's distinct values with their row counts, ``rank_before`` and ``rank_total``."""
    return with_running_totals(
        value_counts(df, _column_names(spec.numbers)),
        ["column_name"],
        ["value"],
        {"rank": "n_rows"},
    )


def _scaled_percentile_expr(percentile: int) -> str:
    """Build an aggregate over ``rank_distinct_values``: the interpolated percentile times 100, always an integer."""
    position = f"({percentile} * (rank_total - 1))"

    def weight_at_rank(rank: str, weight: str) -> str:
        return (
            f"IF({rank} BETWEEN rank_before AND rank_before + n_rows - 1, {weight}, 0)"
        )

    lower_weight = weight_at_rank(f"{position} div 100", f"100 - {position} % 100")
    upper_weight = weight_at_rank(f"{position} div 100 + 1", f"{position} % 100")
    return f"sum(CAST(value AS decimal(19, 0)) * int({lower_weight} + {upper_weight}))"


_MEDIAN = f"double({_scaled_percentile_expr(50)} / 100) AS median_value"


def summarise_numbers(df: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Compute the exact minimum, mean, median and maximum of each numeric column."""
    summary = aggregate(
        rank_distinct_values(df, spec),
        ["column_name"],
        "sum(n_rows) AS n_rows",
        "min(value) AS min_value",
        "double(sum(CAST(value AS decimal(19, 0)) * n_rows)) / sum(n_rows) AS mean_value",
        _MEDIAN,
        "max(value) AS max_value",
    )
    return _fill_missing_column_rows(summary, _column_names(spec.numbers), ["n_rows"])


def clipped_histogram(
    df: DataFrame,
    spec: DataSpec = CALLS,
    bins: int = 35,
    percentiles: tuple[int, int] = (1, 99),
) -> DataFrame:
    """Build equal-width histograms between two exact percentiles, clipping outliers to the outer bins.

    Binning uses integer arithmetic on values scaled by 100, so a value on an edge always goes to the higher bin.
    """
    ranked = rank_distinct_values(df, spec)
    low_expr, high_expr = map(_scaled_percentile_expr, percentiles)
    ranges = aggregate(
        ranked, ["column_name"], f"{low_expr} AS low", f"{high_expr} AS high", _MEDIAN
    ).selectExpr(
        "column_name",
        "IF(low = high, low - 50, low) AS start",
        "IF(low = high, 100, high - low) AS width",
        "median_value",
    )
    offset = "least(greatest(CAST(value AS decimal(19, 0)) * 100 - start, 0), width)"
    counts = aggregate(
        ranked.join(ranges.hint("broadcast"), "column_name"),
        [
            "column_name",
            f"int(least(({offset} * {bins}) div width, {bins - 1})) AS bin_no",
        ],
        "sum(n_rows) AS n_rows",
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
    return all_bins.join(counts, ["column_name", "bin_no"], "left").selectExpr(
        "column_name",
        "bin_no",
        f"double(start * {bins} + width * bin_no) / {100 * bins} AS lower_edge",
        f"double(start * {bins} + width * (bin_no + 1)) / {100 * bins} AS upper_edge",
        "coalesce(n_rows, 0) AS n_rows",
        "median_value",
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    spec: DataSpec = CALLS,
    percentiles: Sequence[int] = (1, 50, 99),
) -> DataFrame:
    """Estimate percentiles of each numeric column per group, using KLL sketches merged across tasks."""
    fractions = literal([percentile / 100 for percentile in percentiles])
    sketches_expr = array_of(
        f"""struct('{name}' AS column_name, kll_sketch_get_quantile_bigint(
                   kll_sketch_agg_bigint({name}, {QUANTILE_SKETCH_SIZE}), {fractions}) AS estimates)"""
        for name in _column_names(spec.numbers)
    )
    per_group = aggregate(
        df, [group_col], "count(*) AS n_rows", f"{sketches_expr} AS sketches"
    )
    per_column = per_group.selectExpr(group_col, "n_rows", "inline(sketches)")
    return per_column.selectExpr(
        "*", "posexplode(estimates) AS (place, estimate)"
    ).selectExpr(
        group_col,
        "column_name",
        f"{literal(percentiles)}[place] AS percentile_no",
        "n_rows",
        "estimate",
    )


def estimate_cardinality(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count (including null) in one scan.

    The theta sketch keeps the smallest hashes, so it is unaffected by row order or duplicates.
    """
    stats_expr = array_of(
        f"""struct('{name}' AS column_name, count_if({name} IS NULL) AS null_rows,
                   theta_sketch_estimate(theta_sketch_agg(xxhash64({name}), {SKETCH_LOG_SIZE})) AS distinct_estimate)"""
        for name in column_names
    )
    return df.selectExpr(f"{stats_expr} AS columns").selectExpr("inline(columns)")
