"""Test checks and reports on small synthetic datasets against hand-calculated results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tallyard.functions.money import MONEY, RATE
from tallyard.jobs import JOBS
from tests.builders import (
    adjustment,
    item,
    active_crm_payload,
    payment,
    write_warehouse,
)
from tests.support import make_crm_rows, collect_multiset

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables; ``crm`` is (object, payload) pairs."""

    def run_job(name, *columns, crm=(), **tables):
        data_dir = write_warehouse(
            tmp_path / name, crm_records=make_crm_rows(*crm), **tables
        )
        return collect_multiset(JOBS[name](spark, data_dir), *columns)

    return run_job


def as_multiset(*expected):
    return Counter(expected)


def test_item_values_are_capped_and_missing_values_become_null(run):
    invalid_item = item(
        1, net_billed=123456789012345678901.0, split_rate=1e10, gross_commission=nan
    )
    columns = ("net_billed", "split_rate", "gross_commission", "date_added")
    assert run(
        "normalize_item_values", *columns, commission_items=[invalid_item]
    ) == as_multiset((MONEY.limit, RATE.limit, None, None))


def test_crm_timestamps_preserve_wall_clock_time(run):
    record = active_crm_payload(
        "a", CreatedDate="2023-05-01T10:30:00Z", SystemModstamp=None
    )
    actual = run(
        "crm_normalize_timestamps",
        "created_text",
        "modified_at",
        crm=[("agency", record)],
    )
    assert actual == as_multiset(("2023-05-01 10:30:00", None))


def test_referral_normalization_reports_rounding_and_capping(run):
    amounts_by_run = {
        1: ["1.005", "-2.675", "0.1234567891", None],
        None: ["-1e20", "999999999999999.991"],
    }
    payments = [
        payment(1, run_key=run_key, amount=amount and Decimal(amount))
        for run_key, amounts in amounts_by_run.items()
        for amount in amounts
    ]
    assert run("normalize_referral_amounts", referral_payments=payments) == as_multiset(
        (1, 4, 1, 0, Decimal("-1.55"), Decimal("-0.0034567891")), (None, 2, 0, 2, 0, 0)
    )


def test_undeclared_field_types_are_inferred_from_names(run):
    record = {
        "Amount": " 2.675 ",
        "Payment_Date": "2025-01-02T03:04:05Z",
        "Closed": "2025-01-02T03:04:05-05:00",
        "Created": 20250102,
        "Commission_Rate": 1e10,
        "Split": "nan",
        "Staff": 12.345,
        "Code": "007",
        "Flag": True,
    }
    actual = run("crm_normalize_by_name", crm=[("agency", record), ("agency", "{")])
    assert actual == as_multiset(
        (1, "Amount", "money", Decimal("2.68"), None),
        (1, "Payment_Date", "money", None, "2025-01-02T03:04:05Z"),
        (1, "Closed", "date", None, "2025-01-02 03:04:05"),
        (1, "Created", "date", None, "20250102"),
        (1, "Commission_Rate", "money", RATE.limit, None),
        (1, "Split", "rate", None, None),
        (1, "Staff", "other", Decimal("12.35"), None),
        (1, "Code", "other", None, "007"),
    )


def test_crm_primary_key_check_flags_duplicates_conflicts_and_nulls(run):
    agencies = [
        active_crm_payload("a"),
        active_crm_payload("a"),
        active_crm_payload("b"),
        active_crm_payload("b", Name="x"),
        active_crm_payload("A"),
        active_crm_payload(None),
    ]
    crm = [
        ("agency", payload)
        for payload in (*agencies, active_crm_payload("A", IsDeleted=True))
    ]
    assert run(
        "crm_primary_key_check", crm=[*crm, ("company", active_crm_payload("a"))]
    ) == as_multiset(
        ("agency", "a", 2, 1, 1, 2, "copies"),
        ("agency", "b", 2, 2, 3, 4, "conflict"),
        ("agency", None, 1, 1, 6, 6, "null_key"),
    )


def test_detects_dangling_references_to_deleted_and_missing_records(run):
    crm = [
        ("agency", active_crm_payload("g")),
        *(
            ("agency", active_crm_payload(record_id, IsDeleted=True))
            for record_id in "gd"
        ),
    ]
    targets = {"1": "g", "2": "d", "3": "G", "4": None}
    crm += [
        ("strategist", active_crm_payload(record_id, Agency_Id__c=target))
        for record_id, target in targets.items()
    ]
    assert run("crm_dangling_references", crm=crm) == as_multiset(
        ("strategist", "2", "agency_id__c", "agency", "d", "deleted"),
        ("strategist", "3", "agency_id__c", "agency", "G", "missing"),
    )


def test_staged_record_is_outdated_iff_latest_version_differs(run):
    def make_version(record_id, day, **fields):
        return "agency", active_crm_payload(
            record_id, SystemModstamp=day and f"2025-01-0{day}", **fields
        )

    crm = [
        *(make_version("equal time", 1, Name=name) for name in "ab"),
        *(make_version("no time", None, Name=name) for name in "ab"),
        *(make_version("deleted", day, IsDeleted=day == 2) for day in (1, 2)),
        *(
            make_version("first rejected", day, Name="x" * (257 - day))
            for day in (1, 2)
        ),
        *(make_version("landed twice", 1) for _ in range(2)),
        *(make_version("older lands later", day) for day in (2, 1)),
    ]
    actual = run(
        "crm_outdated_records", "id", "staged_seq", "newest_seq", "problem", crm=crm
    )
    assert actual == as_multiset(
        ("equal time", 1, 2, "changed"),
        ("no time", 3, 4, "changed"),
        ("deleted", 5, 6, "deleted"),
    )


def test_duplicate_id_check_counts_rows_and_distinct_versions(run):
    noon = datetime(2025, 1, 1, 12)
    items = [
        *(item(1, net_billed=zero, gross_profit=nan) for zero in (0.0, -0.0)),
        *(item(2, note_for_staff=note) for note in (None, "", "null", "")),
        *(
            item(3, date_added=timestamp)
            for timestamp in (noon, noon + ONE_MICROSECOND)
        ),
        *(item(4, note_for_agents="x"), item(4, note_for_staff="x")),
        item(5),
    ]
    rep_ids = ["7", "7", "07", "7 ", None, None]
    reps = [{"rep_key": key, "rep_id": rep_id} for key, rep_id in enumerate(rep_ids)]
    assert run(
        "warehouse_repeated_ids", commission_items=items, reps=reps
    ) == as_multiset(
        ("commission_items", "1", 2, 1),
        ("commission_items", "2", 4, 3),
        ("commission_items", "3", 2, 2),
        ("commission_items", "4", 2, 2),
        ("reps", "7", 2, 2),
    )


def test_orphan_key_check_counts_null_and_unmatched_keys_per_column(run):
    actual = run(
        "warehouse_orphan_keys",
        commission_items=[item(1, run_key=9, rep_key=None)] * 2,
        referral_payments=[payment(1), payment(8, pay_to_agency_key=7)],
        commission_adjustments=[adjustment(1, supplier_key=None)],
        reps=[{"rep_key": 1, "rep_agency_id": "G1 "}],
    )
    assert actual == as_multiset(
        ("commission_items", "run_key", "9", 2),
        ("commission_items", "rep_key", None, 2),
        ("referral_payments", "referral_payment_commission_item_id", "8", 1),
        ("referral_payments", "pay_to_agency_key", "7", 1),
        ("commission_adjustments", "supplier_key", None, 1),
        ("reps", "rep_agency_id", "G1 ", 1),
    )


def test_runs_are_current_until_four_days_after_closing(run):
    cutoff = datetime(2025, 7, 3)
    states = [
        (False, cutoff),
        (True, cutoff),
        (True, cutoff - ONE_MICROSECOND),
        (True, None),
        (None, cutoff),
    ]
    actual = run(
        "run_window_status",
        commission_runs=[
            {"run_key": key, "run_is_closed": is_closed, "run_date_closed": closed_at}
            for key, (is_closed, closed_at) in enumerate(states, 1)
        ],
        commission_items=[
            item(1, date_added=timestamp)
            for timestamp in (cutoff, cutoff + ONE_MICROSECOND, None)
        ],
        referral_payments=[payment(None, run_key=2)] * 2,
        commission_adjustments=[adjustment(1, run_key=3, agency_key=None)],
    )
    assert actual == as_multiset(
        (1, None, "open", True, 3, 0, 0, 1),
        (2, None, "recently_closed", True, 0, 2, 0, 0),
        (3, None, "closed", False, 0, 0, 1, 0),
        (4, None, "undetermined", False, 0, 0, 0, 0),
        (5, None, "undetermined", False, 0, 0, 0, 0),
    )


def test_text_width_profile_counts_code_points_and_treats_only_spaces_as_blank(run):
    names = [None, "", "  ", "\t", "😀" * 50, "x" * 51, "x" * 101]
    reps = [{"rep_key": key, "rep_name": name} for key, name in enumerate(names)]
    actual = run("text_width_profile", reps=reps)
    assert ("reps", "rep_name", 7, 1, 2, 1, 101, 200, 2, 1, 0) in actual
    assert ("reps", "rep_id", 7, 7, 0, 0, None, None, 0, 0, 0) in actual


def test_match_coverage_requires_object_specific_id_formats(run):
    actual = run(
        "crm_match_coverage",
        accounts=[{"account_key": 0}, {"account_key": 1, "account_id": "A1"}],
        commission_items=[*[item(1, sales_commission=2.0)] * 3, item(2, account_key=0)],
        crm=[
            ("commission_account", active_crm_payload("a", Account_ID__c="A1")),
            ("agency", active_crm_payload("g", Agency_ID__c="ORG1__G1")),
            ("strategist", active_crm_payload("r", Sales_Rep_ID__c="R1")),
            ("supplier", active_crm_payload("s", Supplier_ID__c="ORG1__")),
        ],
    )
    assert actual == as_multiset(
        ("1", "account", 4, 3, 75, 0, 0),
        ("1", "agency", 4, 4, 100, 0, 0),
        *(
            ("1", link, 4, 0, 0, 6, 1)
            for link in ("identifier", "supplier", "rep", "company")
        ),
    )


def test_duplicate_join_keys_fan_out_enriched_view(run):
    accounts = [
        {"account_key": key, "account_id": f"A{key}", "account_customer_id": f"C{key}"}
        for key in (1, 2)
    ]
    crm = [
        ("commission_account", active_crm_payload(record_id, Account_ID__c="A1"))
        for record_id in "ab"
    ]
    crm += [
        ("agency_company_identifier", active_crm_payload(record_id, Company_ID__c="C1"))
        for record_id in "cde"
    ]
    items = [
        item(1, sales_commission=-10.0),
        item(2, account_key=2, sales_commission=1.0),
    ]
    tables = dict(accounts=accounts, commission_items=items, crm=crm)
    assert run("join_fanout_overstatement", **tables) == as_multiset(
        ("1", "G1", 2, 7, 1, 6, -9, -59, -50)
    )
    view_rows = run("enriched_items_view", "sf_account_id", "sf_company_id", **tables)
    assert view_rows == {("A1", "C1"): 6, (None, None): 1}


def test_referral_payments_are_reconciled_against_booked_amounts(run):
    items = [
        item(item_id, referral_override=1.0, referral_deduction=2.0)
        for item_id in range(1, 5)
    ]
    paid_by_item = {1: "3.01", 2: "3.02", 3: "1e15", 9: "0", None: "4"}
    payments = [
        payment(item_id, amount=Decimal(amount))
        for item_id, amount in paid_by_item.items()
    ]
    actual = run(
        "referral_reconciliation", commission_items=items, referral_payments=payments
    )
    assert actual == as_multiset(
        (2, 1, 1, 3, Decimal("3.02"), Decimal("0.02"), "overpaid"),
        (3, 1, 1, 3, 0, -3, "underpaid"),
        (4, 1, 0, 3, 0, -3, "unpaid"),
        (9, 0, 1, 0, 0, 0, "unknown_item"),
        (None, 0, 1, 0, 4, 4, "unknown_item"),
    )


def test_duplicate_payment_check_flags_same_charge_only_with_distinct_ids(run):
    def make_charge(item_id, billed, month="2025-03", **overrides):
        return item(
            item_id, net_billed=billed, variable_2471_bill_month=month, **overrides
        )

    items = [make_charge(1, 9.995), make_charge(5, 10.0, " 2025-03 ", run_key=None)]
    items += [
        make_charge(7, 10.0, "202503"),
        make_charge(8, 20.0),
        make_charge(8, 20.0),
    ]
    for excluded_args in ([0.0], [-5.0], [inf], [3.0, " "]):
        items += [make_charge(9, *excluded_args), make_charge(10, *excluded_args)]
    actual = run("duplicate_payment_suspects", commission_items=items)
    assert actual == as_multiset((1, 1, "2025-03", 10, 2, 1, 5, 1))


def test_reports_ownership_mismatch_when_crm_agency_differs(run):
    owners = {"A1": "ORG1__G2", "A2": "ORG1__G1", "A3": "G1", "A4": None}
    crm = [
        ("agency", active_crm_payload(account_id, Agency_ID__c=owner))
        for account_id, owner in owners.items()
    ]
    crm += [
        (
            "commission_account",
            active_crm_payload(
                f"r{account_id}", Account_ID__c=account_id, Primary_Agency__c=account_id
            ),
        )
        for account_id in owners
    ]
    crm += [
        (
            "commission_account",
            active_crm_payload("z", Account_ID__c="A2", Primary_Agency__c="A1"),
        )
    ]
    actual = run(
        "crm_ownership_mismatch",
        accounts=[
            {"account_key": key, "account_id": account_id}
            for key, account_id in enumerate(owners)
        ],
        commission_items=[
            item(1, account_key=key, sales_commission=1.5) for key in range(4)
        ]
        * 2,
        crm=crm,
    )
    assert actual == as_multiset(("A1", "G1", "rA1", "G2", 2, 3))


def test_rollup_distinguishes_null_keys_from_subtotals(run):
    items = [
        item(1, net_billed=100.0, gross_commission=9.995, gross_profit=2.0),
        item(2, product_key=None, net_billed=inf, gross_profit=3.0),
    ]
    assert run("supplier_product_rollup", commission_items=items) == as_multiset(
        ("product", 1, "S1", 1, 1, 100, 10, 2, 20),
        ("product", 1, None, None, 1, 0, 0, 3, None),
        ("supplier", 1, "S1", None, 1, 100, 10, 2, 20),
        ("supplier", 1, None, None, 1, 0, 0, 3, None),
        ("run", 1, None, None, 2, 100, 10, 5, 50),
        ("total", None, None, None, 2, 100, 10, 5, 50),
    )


def test_payment_lag_parses_three_month_formats(run):
    months = ["2024-12", " 12/2024 ", "202412", "2025-07", "2025-13", "Dec 2024", None]
    actual = run(
        "supplier_payment_lag",
        commission_runs=[{"run_key": 1, "run_first_day_of_month": date(2025, 6, 1)}],
        accounts=[{"account_key": 1, "account_supplier_id": "S1"}],
        commission_items=[
            *(
                item(1, variable_2471_bill_month=month, gross_commission=1.0)
                for month in months
            ),
            item(2, variable_2471_bill_month="2025-06", run_key=9, account_key=9),
        ],
    )
    assert actual == as_multiset(
        ("S1", 6, 3, 3), ("S1", -1, 1, 1), ("S1", None, 3, 3), (None, None, 1, 0)
    )


def test_balance_audit_flags_differences_over_two_cents(run):
    shares = dict(sales_commission=6.0, referral_deduction=1.0, gross_profit=3.0)
    items = [
        item(1, gross_commission=10.02, raw_sales_commission=7.0, **shares),
        item(2, gross_commission=10.03, raw_sales_commission=nan, **shares),
    ]
    assert run("item_balance_audit", commission_items=items) == as_multiset(
        (2, 1, "gross_commission", Decimal("10.03"), 10, Decimal("0.03")),
        (2, 1, "raw_sales_commission", 0, 7, -7),
    )
