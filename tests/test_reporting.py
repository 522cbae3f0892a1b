"""Test load reports. All metrics documents are synthetic, including the truncated ones."""

import json
from datetime import datetime

import pytest

from tallyard.plans.reporting.document import nightly_report_document, write_report
from tallyard.plans.reporting.kpis import load_kpi_trend
from tallyard.plans.reporting.latest import (
    UnreadableMetricsError,
    latest_load_report,
    latest_load_summary,
)
from tallyard.plans.reporting.past_loads import (
    execution_log_summary,
    load_metrics_history,
    load_volume_drops,
)
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.loads import stage_crm_supplier
from tallyard.sinks.table import Table
from tallyard.sources.files import read_table
from tests.builders import item, active_crm_payload, payment, write_warehouse
from tests.support import make_crm_rows, collect_multiset, write_tables


def make_metrics_json(rows_queried, rows_inserted=None):
    counts = {"rows_queried": rows_queried, "rows_inserted": rows_inserted}
    return json.dumps(
        {"sources": {"redshift": {"commission_items": counts}, "salesforce": {}}}
    )


def write_load_history(folder, *documents):
    rows = [
        {"execution_id": f"202507{day:02d}050000", "metrics_json": document}
        for day, document in enumerate(documents, 1)
    ]
    return write_tables(folder, load_history=rows)


def test_history_preserves_raw_timestamp_text(spark, tmp_path):
    raw_timestamps = ["1.50", "-1E+2", '"07.10"', "null", "01", "1.5.0"]
    documents = [
        f'{{"timestamp" : {value}, {make_metrics_json(1)[1:]}'
        for value in raw_timestamps
    ]
    history_df = load_metrics_history(spark, write_load_history(tmp_path, *documents))
    expected = dict.fromkeys([("1.50",), ("-1E+2",), ("07.10",), (None,)], 1)
    assert collect_multiset(history_df, "metrics_timestamp") == expected


def test_rates_are_computed_from_sums_and_names_are_escaped(spark, tmp_path):
    queries = {
        "<a>": {"rows_queried": 1000, "rows_inserted": 1000},
        "b": {"rows_queried": 3000},
    }
    sources = {"misshapen": [], "s": queries, "empty": {}}
    data_dir = write_load_history(tmp_path, json.dumps({"sources": sources}), None)
    report_df = latest_load_report(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert [
        (row.level, row.query_name, row.success_rate) for row in report_df.collect()
    ] == [
        ("query", "<a>", 100),
        ("query", "b", 0),
        ("source", None, 25),
        ("total", None, 25),
    ]
    report_html = (tmp_path / "out" / "load_report.html").read_text()
    assert (
        "&lt;a&gt;" in report_html and "4,000" in report_html and "25.0%" in report_html
    )


def test_document_without_queries_still_has_total_row(spark, tmp_path):
    report_df = latest_load_report(spark, write_load_history(tmp_path, "{}"))
    assert collect_multiset(report_df, "level", "rows_queried", "success_rate") == {
        ("total", 0, 0): 1
    }


@pytest.mark.parametrize("job", [latest_load_report, latest_load_summary])
def test_unreadable_metrics_do_not_fall_back_to_older_load(spark, tmp_path, job):
    data_dir = write_load_history(
        tmp_path, make_metrics_json(5), make_metrics_json(5)[:-1]
    )
    assert job(spark, data_dir).count() == 0
    with pytest.raises(UnreadableMetricsError):
        job(spark, data_dir, strict=True)


def test_trend_and_health_at_threshold_boundaries(spark, tmp_path):
    large_count = 10**18
    almost_excellent = make_metrics_json(large_count, large_count * 99 // 100 - 1)
    documents = [
        make_metrics_json(0),
        make_metrics_json(200, 198),
        make_metrics_json(100, 95),
        "[]",
        almost_excellent,
    ]
    trend_df = load_kpi_trend(spark, write_load_history(tmp_path, *documents)).orderBy(
        "batch_id"
    )
    columns = ("health", "average_volume", "volume_trend", "volume_change_pct")
    assert trend_df.select(*columns).collect() == [
        ("Needs Attention", None, None, None),
        ("Excellent", 0, "increasing", None),
        ("Good", 100, "decreasing", 0),
        ("Good", 100, "increasing", pytest.approx(large_count)),
    ]


def test_history_stores_each_batch_once_and_retries_unreadable_batches(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    load_metrics_history(
        spark,
        write_load_history(tmp_path / "a", make_metrics_json(1), "{"),
        output_dir=output_dir,
    )
    unreadable_table = Table(spark, f"{output_dir}/unreadable_metrics")
    assert collect_multiset(unreadable_table.read()) == {("20250702050000", "{"): 1}

    repaired_dir = write_load_history(
        tmp_path / "b", make_metrics_json(1), make_metrics_json(2)
    )
    history_df = load_metrics_history(spark, repaired_dir, output_dir=output_dir)
    assert collect_multiset(history_df, "rows_queried", "rows_lost") == {
        (1, 1): 1,
        (2, 2): 1,
    }
    assert unreadable_table.read().count() == 0


def test_wait_intervals_use_wall_clock_time_and_span_months(spark, tmp_path):
    log = [
        (2, 28, "succeeded"),
        (2, 28, "succeeded"),
        (3, 5, "Failed"),
        (3, 10, "succeeded"),
    ]
    rows = [
        {
            "execution_id": str(index),
            "start_time": datetime(2025, month, day),
            "status": status,
        }
        for index, (month, day, status) in enumerate(log)
    ]
    summary_df = execution_log_summary(spark, write_tables(tmp_path, load_history=rows))
    actual = collect_multiset(
        summary_df, "succeeded", "unfinished", "mean_seconds", "longest_wait_seconds"
    )
    assert set(actual) == {(2, 0, None, 0), (1, 1, None, 10 * 86_400)}


def test_missing_query_counts_as_volume_drop_to_zero(spark, tmp_path):
    documents = [
        "{}",
        make_metrics_json(100),
        '{"sources": {}}',
        "{",
        make_metrics_json(51),
        make_metrics_json(25),
    ]
    drops_df = load_volume_drops(spark, write_load_history(tmp_path, *documents))
    assert sorted(
        collect_multiset(
            drops_df, "batch_id", "rows_queried", "previous_rows"
        ).elements()
    ) == [
        ("20250703050000", 0, 100),
        ("20250706050000", 25, 51),
    ]


def test_report_matches_load_and_is_unchanged_after_reload(spark, tmp_path):
    items = [item(n, created_from_item_name="x" * 256 * (n < 50)) for n in range(2000)]
    data_dir = write_warehouse(
        tmp_path / "data",
        commission_items=items,
        referral_payments=[payment(100)] * 125,
        crm_records=make_crm_rows(
            ("supplier", active_crm_payload("s")),
            *[("supplier", active_crm_payload(None))] * 2,
        ),
    )
    area = StagingArea(spark)
    report_file = tmp_path / "report.html"
    report_df = nightly_report_document(
        spark, data_dir, output_dir=area.root, report_file=str(report_file)
    )
    values_by_line = {
        row.line_no: tuple(filter(None, row[1:])) for row in report_df.collect()
    }
    assert [values_by_line[line_no] for line_no in (*range(1, 13), 18)] == [
        ("summary", "Commission Volume", "2,000"),
        ("summary", "Data Quality", "97.5%"),
        ("summary", "Health", "Good"),
        ("summary", "Referral Rate", "6.2%"),
        ("totals", "Batch ID", "20250707050000"),
        ("totals", "Total Rows Queried", "2,128"),
        ("totals", "Total Rows Inserted", "2,076"),
        ("detail", "commission_items", "2,000", "1,950", "97.5%"),
        ("detail", "referral_payments", "125", "125", "100.0%"),
        ("detail", "adjustment_items", "0", "0", "0.0%"),
        ("detail", "REDSHIFT Total", "2,125", "2,075", "97.6%"),
        ("detail", "agency", "0", "0", "0.0%"),
        ("detail", "SALESFORCE Total", "3", "1", "33.3%"),
    ]
    ordered_substrings = [
        "2025-07-07 05:00:00",
        "6.2%",
        "2,128",
        ">REDSHIFT<",
        ">SALESFORCE<",
        "33.3%",
    ]
    assert (
        sorted(ordered_substrings, key=report_file.read_text().index)
        == ordered_substrings
    )

    stage_crm_supplier(spark, data_dir, output_dir=area.root)
    assert collect_multiset(
        write_report(area.read_metrics(), str(report_file))
    ) == collect_multiset(report_df)


def test_report_shows_error_when_metrics_are_unreadable(spark, tmp_path):
    history_df = read_table(
        spark, write_load_history(tmp_path, make_metrics_json(5), "{"), "load_history"
    )
    with pytest.raises(UnreadableMetricsError):
        write_report(history_df, str(tmp_path / "report.html"))
    assert "unreadable" in (tmp_path / "report.html").read_text()
