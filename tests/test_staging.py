"""Test warehouse extract and view rules against hand-written edge cases."""

from datetime import datetime

import pytest

from tallyard.catalog import CRM_ACCOUNTS, NIGHTLY, Catalog, Layout
from tallyard.operators import conform
from tallyard.plans.matching.enrichment import enriched_items_corrected
from tallyard.plans.matching.views import enriched_items_view, formatted_items_view
from tallyard.plans.quality.rejects import extract_row_conservation, warehouse_rejects
from tallyard.plans.staging.live import ITEMS_TABLE, REFERRALS_TABLE, LazyStaging
from tallyard.sources.inline import create_local_df
from tests.builders import (
    adjustment,
    item,
    active_crm_payload,
    payment,
    write_warehouse,
)
from tests.support import make_crm_rows, collect_multiset


def test_every_catalog_entry_has_readable_definition():
    entries = Catalog.read(NIGHTLY, CRM_ACCOUNTS).entries
    column_counts = [len(entry.read_definition().layout.fields) for entry in entries]
    assert column_counts == [50, 54, 26, 4, 5, 7, 2, 3, 2, 5]


def test_invalid_configuration_is_rejected():
    with pytest.raises(ValueError, match="same table"):
        Catalog.read(NIGHTLY, NIGHTLY)
    with pytest.raises(ValueError, match="unknown type"):
        Layout.parse({"Id": "varchar"})
    with pytest.raises(ValueError, match="no declared column"):
        Layout.parse({"Id": "text"}, key="Name")


def test_value_with_wrong_type_is_rejected(spark):
    df = create_local_df(spark, [("2025",), ("soon",), (None,)], "year string")
    validated_df = conform.screen(df, Layout.parse({"year": "int"}))
    actual = set(collect_multiset(validated_df, "year", "reject_reason"))
    assert actual == {(2025, None), (None, "wrong_type"), (None, None)}


def test_extracts_only_open_and_recently_closed_runs(spark, tmp_path):
    run_states = [
        (False, datetime(2020, 1, 1)),
        (True, datetime(2025, 7, 3)),
        (True, datetime(2025, 7, 2, 23, 59, 59, 999999)),
        (True, None),
        (None, datetime(2025, 7, 6)),
    ]
    runs = [
        {"run_key": key, "run_is_closed": is_closed, "run_date_closed": closed_at}
        for key, (is_closed, closed_at) in enumerate(run_states)
    ]
    items = [item(1, run_key=key) for key in (*range(6), None)]
    data_dir = write_warehouse(tmp_path, commission_runs=runs, commission_items=items)
    assert collect_multiset(
        LazyStaging(spark, data_dir).read(ITEMS_TABLE), "run_key"
    ) == {("0",): 1, ("1",): 1}


def test_row_counts_reconcile_with_source(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path,
        agencies=[{"agency_key": key, "agency_id": "G1"} for key in (1, 2)],
        reps=[
            {"rep_key": 1, "rep_agency_id": "G1"},
            {"rep_key": 2, "rep_agency_id": "G1 "},
        ],
        commission_items=[
            item(1, variable_2471_bill_month="😀" * 100),
            item(2, variable_2471_bill_month=" " * 101),
            item(3, rep_key=2),
            item(4, run_key=9),
        ],
        referral_payments=[payment(4, rep_key=7), payment(None), payment(99)],
        commission_adjustments=[
            adjustment(1, net_billed="tbd", sales_commission=""),
            adjustment(2),
        ],
    )
    assert set(collect_multiset(extract_row_conservation(spark, data_dir))) == {
        ("commission_items", 4, 1, 1, 2, 4, 2, 2),
        ("referral_payments", 3, 0, 2, 0, 1, 0, 1),
        ("adjustment_items", 2, 0, 0, 0, 2, 1, 1),
    }
    assert collect_multiset(
        warehouse_rejects(spark, data_dir), "source_id", "reason", "bad_value"
    ) == {
        (2, "too_long", " " * 101): 2,
        (1, "not_a_number", "tbd"): 1,
        (1, "not_a_number", ""): 1,
    }
    referrals_df = LazyStaging(spark, data_dir).read(REFERRALS_TABLE)
    assert collect_multiset(
        referrals_df, "run_key", "rep_key", "commission_rep_key"
    ) == {("1", "7", "1"): 1}


def test_views_differ_in_id_format_and_duplicate_handling(spark, tmp_path):
    records = make_crm_rows(
        (
            "agency_company_identifier",
            active_crm_payload("i2", Company_ID__c="C1", Agency_ID__c="G1"),
        ),
        (
            "agency_company_identifier",
            active_crm_payload("i1", Company_ID__c="C1", Agency_ID__c="G2"),
        ),
        ("agency", active_crm_payload("g", Agency_ID__c="X_G1")),
        ("agency", active_crm_payload("G", Agency_ID__c="X_G1")),
        ("supplier", active_crm_payload("s", Supplier_ID__c="X_")),
    )
    data_dir = write_warehouse(
        tmp_path, commission_items=[item(1)], crm_records=records
    )

    formatted_df = formatted_items_view(spark, data_dir, prefix="X_")
    assert collect_multiset(formatted_df, "rpm_customer_id", "rpm_supplier_id") == {
        ("X_C1", "X_"): 1
    }
    enriched_df = enriched_items_view(spark, data_dir, prefix="X_")
    assert len(enriched_df.columns) == 63
    assert collect_multiset(enriched_df, "sf_company_id", "sf_agency_id") == {
        ("C1", None): 2
    }
    corrected_df = enriched_items_corrected(spark, data_dir, prefix="X_")
    record_id_columns = (
        "identifier_record_id",
        "agency_record_id",
        "supplier_record_id",
    )
    assert collect_multiset(corrected_df, *record_id_columns) == {("i2", "G", None): 1}
