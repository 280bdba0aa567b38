"""Render result tables into ``report.md``, preserving any text outside the table markers."""

from __future__ import annotations

from typing import Any

from coppice.errors import StaleResultError
from coppice.operators.figures import FIGURE_COLUMNS
from coppice.sources.results import ResultStore

REPORT = "report.md"

# Block name -> (stored table, columns to display).
REPORT_BLOCKS = {
    "comparison": ("comparison", ("model_name", *FIGURE_COLUMNS)),
    "precall": ("precall/comparison", ("model_name", "feature_set", *FIGURE_COLUMNS)),
    "uncertainty": (
        "uncertainty/intervals",
        ("model_name", "metric", "point_estimate", "ci_lower", "ci_upper"),
    ),
}
_UNFORMATTED_COLUMNS = {
    "model_name",
    "feature_set",
    "metric",
    "depth",
    "leaves",
    "nodes",
}


def refresh_report(result_store: ResultStore) -> None:
    """Render the stored tables into the report, creating it or appending blocks as needed."""
    (result_store.folder / REPORT).write_text(_render_report(result_store))


def require_current_report(result_store: ResultStore) -> None:
    """Raise ``StaleResultError`` if refreshing the report would change it."""
    if _render_report(result_store) != _read_report(result_store):
        raise StaleResultError(
            f"{result_store.folder / REPORT} no longer matches the stored results"
        )


def _read_report(result_store: ResultStore) -> str:
    report_path = result_store.folder / REPORT
    return report_path.read_text() if report_path.exists() else "# Study report\n"


def _render_report(result_store: ResultStore) -> str:
    text = _read_report(result_store)
    for block, (table, columns) in REPORT_BLOCKS.items():
        start_marker = f"<!-- table: {block} -->"
        end_marker = f"<!-- end of table: {block} -->"
        if start_marker not in text and end_marker not in text:
            text += f"\n## {block.capitalize()}\n\n{start_marker}\n{end_marker}\n"
        if (
            text.count(start_marker) != 1
            or text.count(end_marker) != 1
            or text.index(start_marker) > text.index(end_marker)
        ):
            raise StaleResultError(
                f"The report must hold one pair of markers for the table {block!r}"
            )
        rows = result_store.read_report(table).select(*columns).collect()
        lines = [
            columns,
            ["---"] * len(columns),
            *([_format_cell(name, row[name]) for name in columns] for row in rows),
        ]
        body = "".join(f"| {' | '.join(line)} |\n" for line in lines)
        text = f"{text[:text.index(start_marker)]}{start_marker}\n{body}{text[text.index(end_marker):]}"
    return text


def _format_cell(column: str, value: Any) -> str:
    if value is None:
        return ""
    return str(value) if column in _UNFORMATTED_COLUMNS else f"{float(value):.6f}"
