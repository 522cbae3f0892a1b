"""Tests for the analytics business rules, using datasets small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal
from math import inf

from tallyard.plans.analytics import audits, months
from tallyard.plans.matching.crosswalk import (
    account_match_suggestions,
    crm_id_crosswalk,
)
from tallyard.plans.matching.families import customer_identity_clusters
from tallyard.plans.payouts import ledger, referrals
from tests.builders import (
    adjustment,
    item,
    active_crm_payload,
    payment,
    write_warehouse,
)
from tests.support import make_crm_rows, collect_multiset


def test_chargeback_matches_latest_prior_item_with_opposite_amount(spark, tmp_path):
    def make_item(day, item_id, amount):
        return item(
            item_id,
            net_billed=amount,
            date_added=day and datetime(2025, 6, day, 24 - day),
        )

    items = [
        make_item(1, 1, 5.0),
        make_item(2, 2, 5.0),
        make_item(2, 3, 4.995),
        make_item(3, 4, 6.0),
        make_item(9, 5, 5.0),
    ]
    items += [
        make_item(4, 6, -5.0),
        make_item(None, 7, -5.0),
        make_item(4, 8, -0.004),
        make_item(4, 9, -inf),
    ]
    matches_df = audits.chargeback_matching(
        spark, write_warehouse(tmp_path, commission_items=items)
    )
    assert set(collect_multiset(matches_df)) == {
        (6, 1, -5, 3, 2),
        (7, 1, -5, None, None),
    }


def test_tracks_account_churn_reactivation_and_ytd_reset(spark, tmp_path):
    start_dates = [
        date(2024, 10, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 1, 15),
    ]
    runs = [
        {"run_key": key, "run_first_day_of_month": day}
        for key, day in enumerate(start_dates)
    ]
    items = [item(key, run_key=key, gross_commission=10.0) for key in range(4)]
    data_dir = write_warehouse(tmp_path, commission_runs=runs, commission_items=items)

    variance_df = months.account_month_variance(spark, data_dir).orderBy("month_start")
    assert variance_df.select("movement", "year_to_date").collect() == [
        ("new", 10),
        ("lost", 10),
        ("returned", 20),
        ("up", 20),
    ]
    november = date(2024, 11, 1)
    gaps_df = months.missing_commission_gaps(spark, data_dir)
    assert collect_multiset(gaps_df) == {(1, 1, november, november, 1, 10): 1}


def test_payout_statement_withholds_missing_and_capped_amounts(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path / "data",
        commission_items=[
            item(1, sales_commission=10.0),
            item(2, sales_commission=-inf),
            item(3),
        ],
        referral_payments=[payment(1, amount=Decimal("0.995"))],
        commission_adjustments=[adjustment(1, sales_commission="-20")],
    )
    statements_df = ledger.agency_payout_statements(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert collect_multiset(statements_df) == {
        ("1", "G1", None, 5, 2, 10, 1, -20, -9): 1
    }
    assert [
        partition_dir.name for partition_dir in (tmp_path / "out").rglob("*=*")
    ] == ["by_run_key=1"]


def test_referral_is_paid_per_matching_item_row_across_runs(spark, tmp_path):
    runs = [{"run_key": 1, "run_is_closed": False}, {"run_key": 2}, {"run_key": None}]
    item_run_pairs = [
        (1, 1),
        (1, 1),
        (1, 9),
        (2, None),
        (3, -1),
        (4, 2),
        (5, 8),
        (6, 7),
    ]
    items = [item(item_id, run_key=run_key) for item_id, run_key in item_run_pairs]

    def collect_referral_income(*paid_item_ids):
        payments = [payment(item_id, amount=Decimal(1)) for item_id in paid_item_ids]
        tables = dict(
            commission_runs=runs, commission_items=items, referral_payments=payments
        )
        data_dir = write_warehouse(tmp_path / str(len(paid_item_ids)), **tables)
        return collect_multiset(
            ledger.agency_payout_statements(spark, data_dir), "referral_income"
        )

    assert collect_referral_income(1, 2, 3, 4, 6, 6, 99, None) == {(8,): 1}
    assert collect_referral_income(None) == collect_referral_income() == {(0,): 1}


def test_opposite_referral_flows_are_netted(spark, tmp_path):
    payments = [(1, 2, 7), (2, 1, 3), (2, 2, 5)]
    data_dir = write_warehouse(
        tmp_path,
        agencies=[{"agency_key": key, "agency_id": f"G{key}"} for key in (1, 2)],
        reps=[{"rep_key": key, "rep_agency_id": f"G{key}"} for key in (1, 2)],
        commission_items=[item(1), item(1, rep_key=2), item(2, rep_key=2)],
        referral_payments=[
            payment(item_id, pay_to_agency_key=payee, amount=Decimal(amount))
            for item_id, payee, amount in payments
        ],
    )
    assert set(collect_multiset(referrals.referral_agency_flows(spark, data_dir))) == {
        ("G1", "G2", 1, 7, 4),
        ("G2", "G1", 1, 3, -4),
        ("G2", "G2", 1, 5, 0),
    }


def test_crosswalk_ignores_only_ascii_case_and_trailing_spaces(spark, tmp_path):
    agency_id_variants = {
        "b": "É1X ",
        "C": "org1__É1x",
        "A": "é1x",
        "0": " É1x",
        "1": "É1x\t",
    }
    data_dir = write_warehouse(
        tmp_path,
        agencies=[{"agency_key": key, "agency_id": "É1x  "} for key in (1, 2)],
        crm_records=make_crm_rows(
            *(
                ("agency", active_crm_payload(record_id, Agency_ID__c=agency_id))
                for record_id, agency_id in agency_id_variants.items()
            )
        ),
    )
    crosswalk_df = crm_id_crosswalk(spark, data_dir).filter("object_name = 'agency'")
    assert collect_multiset(crosswalk_df) == {("agency", "É1x  ", "C", 1, 1): 1}


def test_suggests_matches_for_max_length_account_numbers(spark, tmp_path):
    account_numbers = ["a-" + "7" * 100, "7" * 102, "12345"]
    data_dir = write_warehouse(
        tmp_path,
        accounts=[
            {"account_key": key, "account_number": number}
            for key, number in enumerate(account_numbers)
        ],
        crm_records=make_crm_rows(
            (
                "commission_account",
                active_crm_payload("long", Full_Account_Number__c="7" * 100),
            ),
            (
                "commission_account",
                active_crm_payload("short", Full_Account_Number__c="123456"),
            ),
        ),
    )
    suggestions_df = account_match_suggestions(spark, data_dir)
    assert collect_multiset(suggestions_df, "account_key", "record_id", "distance") == {
        (0, "long", 1): 1
    }


def test_customers_cluster_through_unknown_ids_but_not_customer_company_id_collisions(
    spark, tmp_path
):
    edges = [("B", "r1"), ("A", "r1"), ("A", "D"), ("C", "D"), ("D", None)]
    records = (
        (
            "agency_company_identifier",
            active_crm_payload(
                str(i), Company_ID__c=customer_id, Company__c=company_id
            ),
        )
        for i, (customer_id, company_id) in enumerate(edges)
    )
    accounts = [
        {"account_key": key, "account_customer_id": customer_id}
        for key, customer_id in enumerate("BCCD")
    ]
    data_dir = write_warehouse(
        tmp_path, accounts=accounts, crm_records=make_crm_rows(*records)
    )
    clusters_df = customer_identity_clusters(spark, data_dir)
    assert set(collect_multiset(clusters_df)) == {
        ("B", "B", 2, 3),
        ("C", "B", 2, 3),
        ("D", "D", 1, 1),
    }
