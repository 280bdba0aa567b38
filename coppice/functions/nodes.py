"""SQL expressions for tree nodes: impurity, class weights, predictions and readable split conditions."""

from __future__ import annotations

# These expressions reference columns common to all node tables.
IS_LEAF = "(feature IS NULL)"
WEIGHT = "(weight_no + weight_yes)"
SCORE = f"(weight_yes / {WEIGHT})"
PURITY = f"(greatest(weight_no, weight_yes) / {WEIGHT})"
PREDICTION = "int(weight_yes > weight_no)"
PREDICTED_CLASS = "IF(weight_yes > weight_no, 'yes', 'no')"
FEATURE_NAME = "concat(feature, coalesce(concat('_', category), ''))"
FEATURE_THRESHOLD = "IF(category IS NULL, threshold, 0.5D)"


def gini_cost(no: str, yes: str) -> str:
    """Return the Gini impurity multiplied by the total weight."""
    return f"(2D * ({no}) * ({yes}) / (({no}) + ({yes})))"


def entropy_cost(no: str, yes: str) -> str:
    """Return the entropy in bits multiplied by the total weight."""
    total = f"(({no}) + ({yes}))"
    terms = [
        f"IF(({weight}) > 0, ({weight}) * log2({total} / ({weight})), 0D)"
        for weight in (no, yes)
    ]
    return f"({' + '.join(terms)})"


def impurity_cost(no: str = "weight_no", yes: str = "weight_yes") -> str:
    """Return the impurity multiplied by the total weight, using each row's ``criterion``."""
    return f"IF(criterion = 'gini', {gini_cost(no, yes)}, {entropy_cost(no, yes)})"


def row_weight_exprs() -> list[str]:
    """Derive the per-row ``no_weight`` and ``yes_weight`` from ``fixed_yes_weight`` and the class counts.

    Without a fixed weight, the classes are balanced to the same total and an empty class gets a null weight.
    """
    balanced = "try_divide(no_rows + yes_rows, 2D * {})"
    return [
        f"IF(fixed_yes_weight IS NULL, {balanced.format('no_rows')}, 1D) AS no_weight",
        f"coalesce(fixed_yes_weight, {balanced.format('yes_rows')}) AS yes_weight",
    ]


def format_three_decimals(value: str) -> str:
    """Format a value like C's ``%.3f``. Java differs only at 0.0005, which it rounds as an exact tie."""
    return f"format_number(IF(abs({value}) = 5e-4, 2, 1) * {value}, '0.000')"


def split_condition(side: str) -> str:
    """Describe the condition for a node's ``"left"`` or ``"right"`` branch; null for a leaf."""
    operator, verb = {"left": ("<=", "is not"), "right": (">", "is")}[side]
    numeric_condition = (
        f"concat(feature, ' {operator} ', {format_three_decimals('threshold')})"
    )
    categorical_condition = f"concat(feature, ' {verb} \\'', category, '\\'')"
    return f"IF(category IS NULL, {numeric_condition}, {categorical_condition})"
