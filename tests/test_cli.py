from tallyard.cli import main
from tallyard.plans.matching.views import formatted_items_view
from tallyard.sinks.table import Table
from tests.builders import adjustment, item, write_warehouse
from tests.support import sample_dir, collect_multiset, write_rows


def test_refresh_report_and_query_end_to_end(spark, tmp_path, capsys):
    data_dir = sample_dir("sf0.001")
    data_arg = f"--data={data_dir}"
    staging_arg = f"--staging={tmp_path}/staging"
    assert main(["refresh", data_arg, staging_arg, "--start=2025-07-07T05:00"]) == 0
    assert main(["report", staging_arg, f"--output={tmp_path}/report"]) == 0
    assert "| 20250707050000 | total |" in capsys.readouterr().out
    assert main(["status", staging_arg]) == 0
    assert capsys.readouterr().out.count("| 20250707050000 | 0 | 1 |") == 9
    assert main(["unused", staging_arg]) == 0 and capsys.readouterr().out == ""
    assert (tmp_path / "report" / "load_summary.html").exists()

    assert (
        main(
            [
                "run",
                "formatted_items_view",
                data_arg,
                staging_arg,
                f"--save={tmp_path}/view",
            ]
        )
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/view")
    assert collect_multiset(saved_df) == collect_multiset(
        formatted_items_view(spark, data_dir)
    )
    assert main(["run", "execution_log_summary", data_arg, staging_arg]) == 0
    assert "2025-07-01" in capsys.readouterr().out


def test_failures_return_exit_code_one(spark, tmp_path):
    staging_arg = f"--staging={tmp_path}/staging"
    assert main(["refresh", f"--data={tmp_path}/nowhere", staging_arg]) == 1
    assert main(["report", staging_arg, f"--output={tmp_path}/report"]) == 1


def test_merge_incremental_and_stream_commands_update_tables(spark, tmp_path):
    data_arg = f"--data={write_warehouse(tmp_path / 'data', commission_adjustments=[adjustment(1)] * 2)}"
    assert main(["merge-adjustments", data_arg, f"--output={tmp_path}/merged"]) == 0
    assert Table(spark, f"{tmp_path}/merged").read().count() == 1
    assert (
        main(["incremental", data_arg, f"--output={tmp_path}/loaded", "--load-no=1"])
        == 0
    )
    assert Table(spark, f"{tmp_path}/loaded/marks").read().count() == 2

    write_rows(
        tmp_path / "new/commission_items.parquet/1.parquet",
        "commission_items",
        [item(1)],
    )
    assert (
        main(
            ["stream", "rep-totals", f"--data={tmp_path}/new", f"--output={tmp_path}/s"]
        )
        == 0
    )
    assert Table(spark, f"{tmp_path}/s/totals").read().first().item_count == 1


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "chargeback_matching: Tie each negative item" in capsys.readouterr().out
