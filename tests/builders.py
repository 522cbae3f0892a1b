"""Builders for synthetic warehouse and CRM rows with consistent keys and overridable defaults."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tests.support import write_tables

DIMENSIONS = {
    "commission_runs": [
        {
            "run_key": 1,
            "run_is_closed": False,
            "run_first_day_of_month": date(2025, 6, 1),
        }
    ],
    "accounts": [{"account_key": 1, "account_id": "A1", "account_customer_id": "C1"}],
    "reps": [{"rep_key": 1, "rep_id": "R1", "rep_agency_id": "G1"}],
    "agencies": [{"agency_key": 1, "agency_id": "G1"}],
    "products": [{"product_key": 1, "product_id": "P1", "product_supplier_id": "S1"}],
    "service_suppliers": [{"supplier_key": 1, "supplier_id": "S1"}],
    "adjustment_types": [{"commission_adjustment_type_key": 1}],
}


def write_warehouse(folder: Path, **tables) -> str:
    """Write a data directory with one row per dimension table, unless overridden by ``tables``."""
    return write_tables(folder, **{**DIMENSIONS, **tables})


def item(item_id: int, **values) -> dict:
    """Build an item referencing the default dimensions. Non-key columns get the table prefix."""
    keys = dict.fromkeys(("run_key", "account_key", "rep_key", "product_key"), 1)
    return {
        "commission_item_id": item_id,
        **keys,
        **_prefix_columns("commission_item_", values),
    }


def adjustment(adjustment_id: int, **values) -> dict:
    key_columns = (
        "run_key",
        "supplier_key",
        "agency_key",
        "commission_adjustment_type_key",
    )
    fields = _prefix_columns("commission_adjustment_", {"id": adjustment_id, **values})
    return {**dict.fromkeys(key_columns, 1), **fields}


def payment(item_id: int | None, **values) -> dict:
    keys = dict.fromkeys(
        ("run_key", "account_key", "product_key", "pay_to_agency_key"), 1
    )
    fields = {"referral_id": 1, "commission_item_id": item_id, **values}
    return {**keys, **_prefix_columns("referral_payment_", fields)}


def active_crm_payload(record_id: object, **fields) -> dict:
    """Build the payload of a CRM record that is not deleted."""
    return {
        "attributes": {"type": "Test"},
        "Id": record_id,
        "IsDeleted": False,
        **fields,
    }


def _prefix_columns(prefix: str, values: dict) -> dict:
    return {
        name if name.endswith("_key") else prefix + name: v
        for name, v in values.items()
    }
