"""Classification metrics computed from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""

from __future__ import annotations

ACCURACY = "try_divide(tp + tn, tp + tn + fp + fn)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return a percentage from 0 to 100, or null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def precision(tp: str = "tp", fp: str = "fp") -> str:
    return ratio_or_zero(tp, f"{tp} + {fp}")


def recall(tp: str = "tp", fn: str = "fn") -> str:
    return ratio_or_zero(tp, f"{tp} + {fn}")


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    return ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")


def descending_score_key(mean_score: str) -> str:
    """Build an ascending sort key that puts the highest mean score first, ignoring floating-point noise."""
    return f"-round({mean_score}, 9)"
