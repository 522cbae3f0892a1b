"""The nightly load report: a single HTML page with a summary followed by a detail table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import escape
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallyard.batch import DEFAULT_BATCH, Batch
from tallyard.filesystem import FileSystem
from tallyard.plans.reporting import render
from tallyard.plans.reporting.kpis import WAREHOUSE_SOURCE, compute_kpis
from tallyard.plans.reporting.latest import (
    NO_METRICS_MESSAGE,
    UnreadableMetricsError,
    get_latest_metrics,
)
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.loads import nightly_full_refresh
from tallyard.sources import metrics
from tallyard.sources.inline import create_local_df

TITLE = "Nightly commission load"
DETAIL_HEADINGS = ("Query", "Rows Queried", "Rows Inserted", "Success Rate")

_LINE_SCHEMA = """
    line_no int, section string, label string, value string, rows_queried string,
    rows_inserted string, success_rate string, source string
"""


class _ReportLine(NamedTuple):
    """One report line, with its values formatted for display."""

    section: str
    label: str
    value: str | None = None
    rows_queried: str | None = None
    rows_inserted: str | None = None
    success_rate: str | None = None
    source: str | None = None


def nightly_report_document(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
    report_file: str | None = None,
) -> DataFrame:
    """Run the nightly load, write its report, and return the report lines.

    The report is written to ``report_file``, by default ``report.html`` in the staging area.
    """
    staging_area = StagingArea(spark, output_dir)
    nightly_full_refresh(spark, data_dir, batch=batch, output_dir=staging_area.root)
    return write_report(
        staging_area.read_metrics(), report_file or f"{staging_area.root}/report.html"
    )


def write_report(history: DataFrame, path: str) -> DataFrame:
    """Write the HTML report for the latest stored metrics document, and return its lines.

    If that document is unreadable, write an error page and raise :class:`UnreadableMetricsError`.
    """
    spark = history.sparkSession
    document = get_latest_metrics(history)
    fs = FileSystem(spark, path)
    path = fs.absolute(path)
    kpis = compute_kpis(document).first()
    if kpis is None:
        fs.write_text(path, render.html_document(TITLE, f"<p>{NO_METRICS_MESSAGE}</p>"))
        raise UnreadableMetricsError(NO_METRICS_MESSAGE)
    # One row per catalog entry, in document order.
    counts = metrics.explode_query_counts(document).collect()
    lines = [*_build_summary_lines(kpis, counts), *_build_detail_lines(counts)]
    fs.write_text(
        path, render.html_document(TITLE, "\n".join(_render_body(kpis, lines)))
    )
    numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines, 1)]
    return create_local_df(spark, numbered_lines, _LINE_SCHEMA).drop("source")


def _build_summary_lines(kpis: Row, counts: Sequence[Row]) -> list[_ReportLine]:
    def get_query_totals(query_name: str) -> tuple[int, int]:
        warehouse_counts = (row for row in counts if row.source == WAREHOUSE_SOURCE)
        return _sum_row_counts(
            [row for row in warehouse_counts if row.query_name == query_name]
        )

    (volume, staged), (referrals, _) = get_query_totals(
        "commission_items"
    ), get_query_totals("referral_payments")
    queried, inserted = _sum_row_counts(counts)
    return [
        _ReportLine("summary", "Commission Volume", f"{volume:,}"),
        _ReportLine("summary", "Data Quality", _format_percent(staged, volume)),
        _ReportLine("summary", "Health", kpis.health),
        _ReportLine("summary", "Referral Rate", _format_percent(referrals, volume)),
        _ReportLine("totals", "Batch ID", kpis.batch_id),
        _ReportLine("totals", "Total Rows Queried", f"{queried:,}"),
        _ReportLine("totals", "Total Rows Inserted", f"{inserted:,}"),
    ]


def _build_detail_lines(counts: Sequence[Row]) -> Iterator[_ReportLine]:
    for source, group in groupby(counts, lambda row: row.source):
        source_counts = list(group)
        labeled_rows = [(row.query_name, [row]) for row in source_counts] + [
            (f"{source.upper()} Total", source_counts)
        ]
        for label, rows in labeled_rows:
            queried, inserted = _sum_row_counts(rows)
            formatted = (
                f"{queried:,}",
                f"{inserted:,}",
                _format_percent(inserted, queried),
            )
            yield _ReportLine("detail", label, None, *formatted, source)


def _render_body(kpis: Row, lines: Sequence[_ReportLine]) -> Iterator[str]:
    yield f"<p>Metrics of {escape(kpis.metrics_timestamp or 'an unknown time')}</p>"
    for section, section_lines in groupby(lines, lambda line: line.section):
        if section == "detail":
            rows = [render.html_row("th", DETAIL_HEADINGS)]
            for source, details in groupby(section_lines, lambda line: line.source):
                rows.append(
                    f'<tr><th colspan="4" align="left">{escape(source.upper())}</th></tr>'
                )
                rows += [
                    render.html_row("td", (line.label, *line[3:6])) for line in details
                ]
        else:
            rows = [
                render.html_row("td", (line.label, line.value))
                for line in section_lines
            ]
        yield f"<h2>{section.capitalize()}</h2>"
        yield render.html_table(rows)


def _sum_row_counts(counts: Sequence[Row]) -> tuple[int, int]:
    return sum(row.rows_queried for row in counts), sum(
        row.rows_inserted for row in counts
    )


def _format_percent(numerator: int, denominator: int) -> str:
    return f"{numerator / denominator * 100 if denominator > 0 else 0:.1f}%"
