"""Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any


def literal(value: Any) -> str:
    """A scalar, a list (as an array) or a mapping (as a struct). Floats stay doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, Mapping):
        fields = ", ".join(
            f"{literal(name)}, {literal(item)}" for name, item in value.items()
        )
        return f"named_struct({fields})"
    if isinstance(value, Sequence):
        return array_of(map(literal, value))
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def is_in(expression: str, values: Iterable[Any]) -> str:
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def map_values(
    expression: str, table: Mapping[Any, Any], otherwise: str = "NULL"
) -> str:
    """Translate a value through a small fixed table."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in table.items()
    )
    return (
        f"coalesce(map({entries})[{expression}], {otherwise})" if table else otherwise
    )


def custom_order_key(expression: str, names: Sequence[str]) -> str:
    """A sort key that puts the listed names first, in their order, and all others after them by name."""
    place = map_values(
        expression, {name: place for place, name in enumerate(names)}, str(len(names))
    )
    return f"named_struct('place', {place}, 'name', {expression})"
