"""Tests for importing saved CRM responses. All are synthetic, including the malformed ones."""

import json

import pytest

from tallyard.batch import DEFAULT_BATCH
from tallyard.cli import main
from tallyard.plans.quality.crm_checks import crm_page_completeness
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.loads import stage_crm_agency, stage_saved_responses
from tallyard.sources.crm_pages import InvalidPagesError, import_pages
from tallyard.sources.files import read_table
from tests.builders import active_crm_payload
from tests.support import collect_multiset


def save(pages_dir, request_id, page_no, content):
    path = pages_dir / "agency" / str(request_id) / f"{page_no}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    response = {"totalSize": 4, "done": True, "records": content}
    path.write_text(
        content if isinstance(content, str) else json.dumps(response, indent=1)
    )
    return str(pages_dir)


def test_page_import_is_incremental_and_idempotent(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    data_dir = str(tmp_path)
    first_payload = '{"Id": "a", "IsDeleted": false, "Agency_ID__c": 1.10}'
    save(
        pages_dir,
        7,
        1,
        f'{{"totalSize": 4, "done": false, "records": [\n{first_payload}]}}',
    )
    save(pages_dir, 7, 10, [active_crm_payload("a"), active_crm_payload("b"), None])
    command = ["import-pages", f"--pages={pages_dir}", f"--data={data_dir}"]
    assert main(command) == 0
    save(pages_dir, 20250707050000, 1, [active_crm_payload("c")])
    assert main(command) == main(command) == 0

    imported_df = read_table(spark, data_dir, "crm_records")
    assert sorted(row.record_seq for row in imported_df.collect()) == [1, 2, 3, 4, 5]
    staged_rows = collect_multiset(
        stage_crm_agency(spark, data_dir), "id", "agency_id__c"
    )
    assert set(staged_rows) == {("a", "1.10"), ("b", None), ("c", None)}
    completeness = (
        crm_page_completeness(spark, data_dir).filter("cursor_id = 7").first()
    )
    assert (completeness.landed, completeness.missing_pages, completeness.complete) == (
        4,
        8,
        False,
    )


def test_keeps_first_record_by_request_and_page_regardless_of_arrival_order(
    spark, tmp_path
):
    staging_area = StagingArea(spark)
    late_dir = tmp_path / "late"
    early_dir = tmp_path / "early"
    save(
        late_dir,
        10,
        1,
        [{"Id": "a", "Name": "request 10"}, {"Id": "b", "IsDeleted": True}, {}],
    )
    save(early_dir, 9, 10, [{"Id": "a", "Name": "page 10"}])
    save(early_dir, 9, 2, [{"Id": "a", "Name": "first"}, {"Id": "a", "Name": "second"}])
    save(early_dir, 9, 3, [])
    for pages_dir in (late_dir, early_dir):
        staged_df = stage_saved_responses(
            spark, str(pages_dir), filtered=True, output_dir=staging_area.root
        )
    expected = {("agency", "a", "first"): 1, ("agency", "b", None): 1}
    assert collect_multiset(staged_df, "object_name", "id", "name") == expected
    assert staging_area.read("stg_sf_company").count() == 0
    summary = staging_area.partial_loads.metrics_of(DEFAULT_BATCH)["summary"]
    assert summary == {"total_queried": 6, "total_inserted": 2}

    save(late_dir, 1, 1, '{"records": [{"Id": "cut')
    assert (
        main(
            [
                "stage-pages",
                f"--pages={late_dir}",
                f"--staging={staging_area.root}",
                "--filtered",
            ]
        )
        == 1
    )
    assert staging_area.read("stg_sf_agency").count() == 2


@pytest.mark.parametrize(
    "text", ["", "<html>", '{"records": []} x', '[{"errorCode": "TIMEOUT"}]']
)
def test_one_malformed_page_fails_entire_import(spark, tmp_path, text):
    save(tmp_path / "pages", 1, 1, [active_crm_payload("a")])
    with pytest.raises(InvalidPagesError, match="1 responses"):
        import_pages(spark, save(tmp_path / "pages", 1, 2, text), str(tmp_path))
    assert not (tmp_path / "crm_records.parquet").exists()


def test_prefiltered_export_requires_filtered_flag(spark, tmp_path):
    with pytest.raises(InvalidPagesError, match="already filtered"):
        import_pages(
            spark, save(tmp_path / "pages", 1, 1, [{"Id": "a"}]), str(tmp_path)
        )
