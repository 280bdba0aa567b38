"""Data quality checks that validate input records against their ``DataSpec``.

Records are identified by ``row_id``. A record may be delivered more than once; rows that share a
``row_id`` are exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coppice.errors import DataError
from coppice.functions.literals import array_of, is_in, map_values
from coppice.functions.validity import (
    all_columns_valid,
    invalid_column_names,
    encode_level,
    decode_level,
)
from coppice.operators.relational import aggregate, extend, deduplicate_by_key
from coppice.sources.scratch import materialize
from coppice.spec import CALLS, LABEL, TARGET_MAPPING, CategoricalColumn, DataSpec

DUPLICATE_SALT_BUCKETS = 4096


def require_columns(records: DataFrame, spec: DataSpec = CALLS) -> None:
    """Raise ``DataError`` unless the schema ends with the spec's columns, matching in name, order and type."""
    expected = [(column.name, column.sql_type) for column in spec.columns]
    actual = records.dtypes[-len(expected) :]
    if actual != expected:
        raise DataError(
            f"The study columns must be {expected}, but the table ends in {actual}"
        )


def filter_valid_records(records: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Return records whose spec columns are all non-null and valid, deduplicated by ``row_id``."""
    categorical_cols = [*spec.categories, spec.label]
    # Encoded levels are fixed-width, so deduplication can use a hash aggregate instead of a sort.
    encoded = extend(
        records.where(all_columns_valid(spec)),
        **{column.name: encode_level(column) for column in categorical_cols},
    )
    deduplicated = deduplicate_by_key(encoded, "row_id", "max", records)
    return extend(
        deduplicated,
        **{column.name: decode_level(column) for column in categorical_cols},
    )


def filter_invalid_records(records: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Return distinct invalid records, with the failing column names in ``bad_columns``."""
    return extend(
        records.where(f"NOT ({all_columns_valid(spec)})").distinct(),
        bad_columns=invalid_column_names(spec),
    )


def with_target(records: DataFrame) -> DataFrame:
    """Replace the label with ``target``: 0 for no and 1 for yes."""
    return extend(records, target=map_values(LABEL, TARGET_MAPPING)).drop(LABEL)


def count_violations(records: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Count the violating rows for each column and rule, including duplicates."""
    rules = _build_validation_rules(spec)
    # Shuffle only each row's ID and its list of violated rules, which is almost always empty.
    violated_rules = array_of(
        f"IF({condition}, {index}, -1)" for index, (_, _, condition) in enumerate(rules)
    )
    per_record = aggregate(
        records,
        ["row_id", f"array_remove({violated_rules}, -1) AS broken"],
        "count(*) AS copies",
    )
    count_exprs = {
        (name, rule): f"sum(IF(array_contains(broken, {index}), copies, 0))"
        for index, (name, rule, _) in enumerate(rules)
    }
    count_exprs["row_id", "repeated"] = "sum(copies - 1)"
    report_expr = array_of(
        f"struct('{name}' AS column_name, '{rule}' AS rule_name, coalesce({count_expr}, 0) AS violations)"
        for (name, rule), count_expr in count_exprs.items()
    )
    totals = per_record.selectExpr(
        f"{report_expr} AS report", "coalesce(sum(copies), 0) AS checked_rows"
    )
    return totals.selectExpr("inline(report)", "checked_rows")


def _build_validation_rules(spec: DataSpec) -> list[tuple[str, str, str]]:
    """Return a (column name, rule name, violation condition) tuple for each rule."""
    rules = []
    for column in spec.columns:
        name = column.name
        rules.append((name, "missing", f"{name} IS NULL"))
        if isinstance(column, CategoricalColumn):
            rules.append((name, "domain", f"NOT {is_in(name, column.levels)}"))
        else:
            bounds = (("below_min", "<", column.low), ("above_max", ">", column.high))
            rules += [
                (name, rule, f"{name} {op} {bound}")
                for rule, op, bound in bounds
                if bound is not None
            ]
    return rules


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``DataError`` if the result of ``count_violations`` shows an empty table or any violation."""
    report = violations.collect()
    if report[0].checked_rows == 0:
        raise DataError("The table is empty")
    failures = [
        f"{row.column_name} {row.rule_name}: {row.violations}"
        for row in report
        if row.violations
    ]
    if failures:
        raise DataError(f"Rows break the rules of the table ({'; '.join(failures)})")


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the row IDs that occur more than once."""
    id_counts = aggregate(records, ["row_id", "branch_id"], "count(*) AS copies")
    return extend(id_counts.where("copies > 1"), extra_rows="copies - 1")


def find_duplicate_records(records: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Find records that match a record with a lower ``row_id`` on every spec column.

    A first pass over IDs and hashes finds hashes shared by multiple IDs, and only those records are
    compared in full. Duplicates are aggregated and joined back on a salted key to avoid skew, so a
    group of any size is spread over many tasks.
    """
    column_list = ", ".join(spec.names)
    hashed = records.selectExpr(
        "row_id",
        f"xxhash64({column_list}) AS observation_hash",
        f"struct({column_list}) AS observation",
    )
    shared_hashes = aggregate(
        hashed, ["observation_hash"], "min(row_id) < max(row_id) AS is_shared"
    ).where("is_shared")
    candidates = hashed.join(
        materialize(shared_hashes), "observation_hash", "left_semi"
    ).distinct()
    salted = materialize(
        extend(candidates, salt=f"pmod(xxhash64(row_id), {DUPLICATE_SALT_BUCKETS})")
    )
    salted_keys = ["observation_hash", "observation", "salt"]
    group_window = "OVER (PARTITION BY observation_hash, observation)"
    group_stats = aggregate(
        salted, salted_keys, "min(row_id) AS lowest", "count(*) AS n_rows"
    ).selectExpr(
        *salted_keys,
        f"min(lowest) {group_window} AS kept_row_id",
        f"sum(n_rows) {group_window} AS group_size",
    )
    duplicates = salted.join(group_stats.where("group_size > 1"), salted_keys)
    return duplicates.where("row_id != kept_row_id").select(
        "row_id", "kept_row_id", "group_size"
    )


def find_invalid_levels(records: DataFrame, spec: DataSpec = CALLS) -> DataFrame:
    """Return each value outside its column's allowed levels, with its record count and lowest ``row_id``."""
    categorical_cols = [*spec.categories, spec.label]
    invalid_conditions = {
        column.name: f"NOT {is_in(column.name, column.levels)}"
        for column in categorical_cols
    }
    values_expr = array_of(
        f"struct('{name}' AS column_name, IF({condition}, {name}, NULL) AS found_text)"
        for name, condition in invalid_conditions.items()
    )
    unpivoted = records.where(" OR ".join(invalid_conditions.values())).selectExpr(
        "row_id", f"inline({values_expr})"
    )
    return aggregate(
        unpivoted.where("found_text IS NOT NULL").distinct(),
        ["column_name", "found_text"],
        "count(*) AS n_rows",
        "min(row_id) AS first_row_id",
    )


def find_invalid_labels(records: DataFrame) -> DataFrame:
    """Return the distinct labels other than no and yes, in sorted order."""
    return (
        records.where(f"NOT {is_in(LABEL, TARGET_MAPPING)}")
        .select(LABEL)
        .distinct()
        .orderBy(LABEL)
    )


def check_labels(records: DataFrame, group_col: str) -> DataFrame:
    """Report whether each group contains both no and yes labels and nothing else."""
    per_label = aggregate(
        records.select(group_col, "row_id", LABEL).distinct(),
        [group_col, LABEL],
        "count(*) AS n_rows",
    )
    is_other = f"NOT {is_in(LABEL, TARGET_MAPPING)}"
    label_conditions = {
        "no": f"{LABEL} = 'no'",
        "yes": f"{LABEL} = 'yes'",
        "null": f"{LABEL} IS NULL",
        "other": is_other,
    }
    label_counts = aggregate(
        per_label,
        [group_col],
        *(
            f"sum(IF({condition}, n_rows, 0)) AS {kind}_rows"
            for kind, condition in label_conditions.items()
        ),
        f"sort_array(collect_list({LABEL}) FILTER (WHERE {is_other})) AS other_labels",
    )
    return extend(
        label_counts,
        passed="no_rows > 0 AND yes_rows > 0 AND null_rows = 0 AND other_rows = 0",
    )
