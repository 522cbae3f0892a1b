"""Test that a quarantine built only from potentially invalid rows has every reject of the full extract."""

import pytest
from pyspark.sql.types import StringType, StructType

from tallyard.batch import DEFAULT_BATCH
from tallyard.operators import conform
from tallyard.plans.quality.rejects import warehouse_rejects
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.live import (
    ADJUSTMENTS_TABLE,
    ITEMS_TABLE,
    REFERRALS_TABLE,
    LazyStaging,
)
from tallyard.session import settings_applied
from tallyard.sources.schemas import SCHEMAS
from tests.builders import DIMENSIONS, adjustment, item, payment, write_warehouse
from tests.support import collect_multiset, write_tables

# Synthetic invalid value: exceeds every staging column length limit and is not numeric.
OVERLONG_TEXT = "x" * 256


def make_invalid_rows(table, row):
    """Return one copy of the row per string column, with a unique key and an invalid value in that column."""
    key_field, *other_fields = StructType.fromDDL(SCHEMAS[table])
    string_columns = [
        field.name for field in other_fields if isinstance(field.dataType, StringType)
    ]
    return [
        {**row, key_field.name: row_id, column: OVERLONG_TEXT}
        for row_id, column in enumerate(string_columns, 2)
    ]


def make_foreign_key_variants(row, id_column):
    """Return copies of the row, each with one foreign key that is null, unmatched or references an invalid row."""
    foreign_keys = [name for name in row if name.endswith("_key")]
    variants = [
        {**row, key: value} for key in foreign_keys for value in (*range(2, 9), None)
    ]
    return [
        {**variant, id_column: row_id} for row_id, variant in enumerate(variants, 100)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_quarantine_matches_full_extract_rejects(spark, tmp_path, broadcast_limit):
    tables = {
        name: [*rows, *make_invalid_rows(name, rows[0])]
        for name, rows in DIMENSIONS.items()
    }
    # Add a valid account that shares its key with an invalid one, and an invalid account with a null key.
    tables["accounts"] += [{"account_key": 2}, {"account_id": OVERLONG_TEXT}]
    items = [item(1), *make_invalid_rows("commission_items", item(1))]
    items += [
        *make_foreign_key_variants(item(1), "commission_item_id"),
        item(2),
        items[1],
    ]
    payments = [payment(row["commission_item_id"]) for row in items]
    payments += [
        payment(None),
        *make_foreign_key_variants(payment(1), "referral_payment_referral_id"),
    ]
    adjustments = [
        adjustment(1),
        *make_invalid_rows("commission_adjustments", adjustment(1)) * 2,
    ]
    adjustments += make_foreign_key_variants(adjustment(1), "commission_adjustment_id")
    data_dir = write_tables(
        tmp_path / "data",
        commission_items=items,
        referral_payments=payments,
        commission_adjustments=adjustments,
        **tables,
    )

    area = StagingArea(spark, str(tmp_path / "out"))
    full_staging = LazyStaging(spark, data_dir)
    with settings_applied(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        warehouse_rejects(spark, data_dir, output_dir=area.root)
    for table in (ITEMS_TABLE, REFERRALS_TABLE, ADJUSTMENTS_TABLE):
        expected = DEFAULT_BATCH.stamp(full_staging.rejected(table)).collect()
        actual = area.quarantine_of(table).read().collect()
        assert expected and sorted(map(str, actual)) == sorted(map(str, expected))


def test_valid_rows_are_filtered_out_before_joins(spark, tmp_path, monkeypatch):
    data_dir = write_warehouse(
        tmp_path,
        accounts=[{"account_key": 1}, {"account_key": 2, "account_id": OVERLONG_TEXT}],
        commission_items=[*map(item, range(50)), item(50, account_key=2)],
        referral_payments=[*map(payment, range(51)), payment(7, account_key=2)],
        commission_adjustments=map(adjustment, range(50)),
    )
    original_screen = conform.screen
    joined_row_counts = []

    def spy_screen(df, layout):
        joined_row_counts.append(df.count())
        return original_screen(df, layout)

    monkeypatch.setattr(conform, "screen", spy_screen)
    actual = collect_multiset(
        warehouse_rejects(spark, data_dir), "query_name", "source_id"
    )
    assert actual == {("commission_items", 50): 1, ("referral_payments", 1): 1}
    assert sorted(joined_row_counts) == [0, 1, 1]


def test_empty_warehouse_has_no_rejects(spark, tmp_path):
    assert warehouse_rejects(spark, write_tables(tmp_path)).count() == 0
