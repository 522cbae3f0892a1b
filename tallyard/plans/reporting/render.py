"""Render small, collected load reports as HTML for email or Markdown for the console."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from html import escape

from pyspark.sql import Row

_PAGE_TEMPLATE = """<!DOCTYPE html>
<meta charset="utf-8">
<title>{title}</title>
<h1>{title}</h1>
{body}
"""


def html_page(name: str, rows: Sequence[Row], empty_message: str) -> str:
    """Render a full HTML page with the rows as a table, or ``empty_message`` if there are none."""
    if not rows:
        return html_document(_format_heading(name), f"<p>{escape(empty_message)}</p>")
    header = html_row("th", map(_format_heading, rows[0].asDict()))
    body_rows = (html_row("td", map(_format_cell, row)) for row in rows)
    return html_document(_format_heading(name), html_table([header, *body_rows]))


def html_document(title: str, body: str) -> str:
    return _PAGE_TEMPLATE.format(title=escape(title), body=body)


def html_table(rows: Iterable[str]) -> str:
    return "\n".join(
        ['<table border="1" cellpadding="6" cellspacing="0">', *rows, "</table>"]
    )


def html_row(tag: str, cells: Iterable[str]) -> str:
    return f"<tr>{''.join(f'<{tag}>{escape(cell)}</{tag}>' for cell in cells)}</tr>"


def markdown_table(rows: Sequence[Row]) -> str:
    headings = [_format_heading(name) for name in rows[0].asDict()]
    table_rows = [
        headings,
        ["---"] * len(headings),
        *(map(_format_cell, row) for row in rows),
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in table_rows)


def _format_heading(name: str) -> str:
    return name.replace("_", " ").capitalize()


def _format_cell(value: object) -> str:
    """Format a load report value, treating integers as row counts and floats as percentages."""
    if isinstance(value, float):
        return f"{value:.1f}%"
    if isinstance(value, int):
        return f"{value:,}"
    return "" if value is None else str(value)
