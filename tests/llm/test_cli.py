from tallyard.llm.cli import JOBS, main
from tests.llm.corpus import write_corpus
from tests.support import collect_multiset


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(JOBS)
        and "SimHash" in descriptions["near_duplicates"]
    )


def test_run_saves_job_result(spark, tmp_path):
    # The email address is synthetic.
    data_dir = write_corpus(tmp_path, documents=[(1, "to ann@example.org"), (2, None)])
    main(["run", "personal_data", f"--data={data_dir}", f"--save={tmp_path}/found"])
    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert collect_multiset(result_df, "doc_id", "spans") == {
        (1, "email:3:18"): 1,
        (2, ""): 1,
    }


def test_export_contains_deduplicated_rows_from_processed_files_only(spark, tmp_path):
    def write_to_inbox(values_sql):
        df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(doc_id, text)")
        df.coalesce(1).write.parquet(f"{tmp_path}/inbox", mode="append")

    common_args = [
        f"--inbox={tmp_path}/inbox",
        f"--state={tmp_path}/s",
        "--schema=doc_id int, text string",
    ]
    write_to_inbox("(1, 'cat'), (2, 'CAT'), (3, 'dog')")
    main(["watch", *common_args])
    write_to_inbox("(4, 'dog')")
    main(["export", *common_args, f"--save={tmp_path}/unique"])
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/unique")) == {
        (2, "CAT"): 1,
        (3, "dog"): 1,
    }
