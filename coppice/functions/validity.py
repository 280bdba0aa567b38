"""SQL expressions for validating study columns and encoding categorical levels as small integers."""

from __future__ import annotations

from coppice.functions.literals import array_of, is_in, literal, map_values
from coppice.spec import CategoricalColumn, DataSpec, NumericColumn

UNKNOWN = "unknown"


def is_legal(column: NumericColumn | CategoricalColumn) -> str:
    """Check that the column is non-null and within its allowed levels or bounds. Never evaluates to null."""
    checks = [f"{column.name} IS NOT NULL"]
    if isinstance(column, CategoricalColumn):
        checks.append(is_in(column.name, column.levels))
    else:
        bounds = ((">=", column.low), ("<=", column.high))
        checks += [
            f"{column.name} {operator} {bound}"
            for operator, bound in bounds
            if bound is not None
        ]
    return f"({' AND '.join(checks)})"


def all_columns_valid(spec: DataSpec) -> str:
    return " AND ".join(map(is_legal, spec.columns))


def invalid_column_names(spec: DataSpec) -> str:
    """Return the names of a row's null or invalid columns, in column order."""
    names = array_of(
        f"IF({is_legal(column)}, '', '{column.name}')" for column in spec.columns
    )
    return f"array_remove({names}, '')"


def numeric_columns_not_null(spec: DataSpec) -> str:
    return (
        " AND ".join(f"{column.name} IS NOT NULL" for column in spec.numbers) or "true"
    )


def count_unknown_categories(spec: DataSpec) -> str:
    """Count the categorical columns in a row whose value is "unknown"."""
    return (
        " + ".join(f"int({column.name} <=> '{UNKNOWN}')" for column in spec.categories)
        or "0"
    )


def encode_level(column: CategoricalColumn, value: str | None = None) -> str:
    """Encode a value as its 1-based index in the allowed levels, or 0 if it is null or unrecognized."""
    codes = {level: code for code, level in enumerate(column.levels, 1)}
    sql_type = (
        "tinyint" if len(codes) < 2**7 else "smallint" if len(codes) < 2**15 else "int"
    )
    return f"{sql_type}({map_values(value or column.name, codes, '0')})"


def decode_level(column: CategoricalColumn, code: str | None = None) -> str:
    """Convert a code from ``encode_level`` back to its level."""
    return f"element_at({literal(column.levels)}, int({code or column.name}))"


def encode_predictors(spec: DataSpec) -> list[str]:
    """Encode all predictors as integers, in the order of ``spec.model_columns``."""
    return [encode_level(column) for column in spec.categories] + [
        column.name for column in spec.numbers
    ]
