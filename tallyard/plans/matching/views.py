"""The two presentation views of the staged commission items."""

from __future__ import annotations

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import ids, money
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.plans.staging.live import (
    ITEMS_TABLE,
    LazyStaging,
    StagingReader,
    crm_table_name,
    materialize_items_and_lookups,
)

# Formatted view column -> staged source column.
BUSINESS_COLUMN_ALIASES = {
    "run_ym": "run_ym",
    "run_is_closed": "run_is_closed",
    "run_date_opened": "run_date_opened",
    "run_date_closed": "run_date_closed",
    "primary_rep_name": "primary_rep_name",
    "primary_rep_agency_name": "primary_rep_agency_name",
    "primary_rep_agency_group": "primary_rep_agency_group",
    "referral_agency_name": "referral_agency_name",
    "referral_agency_group": "referral_agency_group",
    "rpm_account_id": "account_id",
    "rpm_account_number": "account_number",
    "rpm_supplier_name": "account_supplier_name",
    "rpm_customer_name": "account_customer_name",
    "rpm_product_name": "product_name",
    "item_id": "commission_item_id",
    "original_item_name": "commission_item_created_from_item_name",
    "net_billed": "commission_item_net_billed",
    "gross_commission": "commission_item_gross_commission",
    "sales_commission": "commission_item_sales_commission",
    "referral_override": "commission_item_referral_override",
    "referral_deduction": "commission_item_referral_deduction",
    "gross_profit": "commission_item_gross_profit",
    "is_adjusted_rate": "commission_item_is_adjusted_rate",
    "split_rate": "commission_item_split_rate",
    "sales_commission_rate": "commission_item_sales_commission_rate",
    "raw_sales_commission": "commission_item_raw_sales_commission",
    "item_date_added": "commission_item_date_added",
    "note_for_agents": "commission_item_note_for_agents",
    "note_for_staff": "commission_item_note_for_staff",
    "bill_month": "commission_item_variable_2471_bill_month",
    "master_supplier": "commission_item_variable_4641_master_supplier",
    "etl_batch_id": "etl_batch_id",
    "extracted_at": "extracted_at",
}

# Id columns that both views expose with the CRM prefix.
DISPLAY_ID_COLUMNS = {
    "rpm_customer_id": "account_customer_id",
    "rpm_supplier_id": "account_supplier_id",
    "rpm_primary_rep_id": "primary_rep_id",
    "rpm_primary_agency_id": "primary_rep_agency_id",
    "rpm_product_id": "product_id",
}


class RawIdMatch(NamedTuple):
    """An enriched view join between a raw id and a CRM column, with an optional output alias."""

    item_column: str
    crm_object: str
    crm_column: str
    shown_as: str | None


RAW_ID_MATCHES = (
    RawIdMatch(
        "account_customer_id",
        "agency_company_identifier",
        "company_id__c",
        "sf_company_id",
    ),
    RawIdMatch("primary_rep_agency_id", "agency", "agency_id__c", "sf_agency_id"),
    RawIdMatch("account_supplier_id", "supplier", "supplier_id__c", "sf_supplier_id"),
    RawIdMatch("primary_rep_agency_id", "strategist", "sales_rep_id__c", "sf_rep_id"),
    RawIdMatch("account_id", "commission_account", "account_id__c", "sf_account_id"),
    RawIdMatch("account_customer_id", "company", "company_id__c", None),
)
MATCHED_COLUMNS = tuple(dict.fromkeys(match.item_column for match in RAW_ID_MATCHES))


def formatted_items_view(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    prefix: str = ids.DEFAULT_PREFIX,
) -> DataFrame:
    """Return staged items with business column names and prefixed ids, omitting internal keys."""
    items = (staging or LazyStaging(spark, data_dir)).read(ITEMS_TABLE)
    renamed = (
        F.expr(f"{column} AS {name}")
        for name, column in BUSINESS_COLUMN_ALIASES.items()
    )
    return items.select(*renamed, *_display_columns(prefix))


def enriched_items_view(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    prefix: str = ids.DEFAULT_PREFIX,
) -> DataFrame:
    """Return all staged item columns plus the matching CRM ids, as existing reports expect them.

    This view has known defects that consumers rely on. It joins on raw ids even where the CRM
    prefixes them, looks up reps by agency id, and duplicates an item for every combination of matches.
    :func:`join_fanout_overstatement` measures this fan-out; ``enriched_items_corrected`` avoids it.
    """
    staging = staging or LazyStaging(spark, data_dir)
    items, *match_counts = materialize_items_and_lookups(
        staging, _count_crm_matches(staging)
    )
    matched_ids = [
        F.when(F.col(match.crm_object) > 0, F.col(match.item_column)).alias(
            match.shown_as
        )
        for match in RAW_ID_MATCHES
        if match.shown_as
    ]
    # Look up matches per distinct composite key, so the wide rows are joined only once.
    composite_key = F.struct(*MATCHED_COLUMNS).alias("combination")
    keys_with_counts = _add_match_counts(
        items.select(*MATCHED_COLUMNS).distinct(), match_counts
    )
    # Explode one CRM object at a time to avoid an array as long as the product of the match counts.
    # Do it before the join so that adaptive query execution sees the fan-out.
    for match in RAW_ID_MATCHES:
        copy_indices = F.sequence(F.lit(1), F.greatest(match.crm_object, F.lit(1)))
        keys_with_counts = keys_with_counts.withColumn(
            "repeat", F.explode(copy_indices)
        )
    matches = keys_with_counts.select(
        composite_key, F.struct(*matched_ids).alias("matched")
    )
    return (
        skew_join(items.select("*", composite_key), matches, "combination")
        .select(*items.columns, *_display_columns(prefix), "matched.*")
        .withColumnRenamed("account_id", "rpm_account_id")
    )


def join_fanout_overstatement(
    spark: SparkSession, data_dir: str, *, staging: StagingReader | None = None
) -> DataFrame:
    """Measure how much join fan-out inflates :func:`enriched_items_view` per run and agency."""
    staging = staging or LazyStaging(spark, data_dir)
    item_totals = (
        staging.read(ITEMS_TABLE)
        .groupBy("run_key", *MATCHED_COLUMNS)
        .agg(
            F.count("*").alias("items"),
            money.total("commission_item_sales_commission").alias("commission"),
        )
    )
    item_count = F.col("items")
    fanout = F.col("copies")
    return (
        _add_match_counts(item_totals, _count_crm_matches(staging))
        .groupBy("run_key", "primary_rep_agency_id")
        .agg(
            F.sum(item_count).alias("staged_rows"),
            F.sum(item_count * fanout).alias("view_rows"),
            F.sum(F.when(fanout > 1, item_count).otherwise(0)).alias("multiplied_rows"),
            F.max(fanout).alias("max_copies"),
            money.total("commission").alias("staged_commission"),
            money.total(F.col("commission") * fanout).alias("view_commission"),
        )
        .withColumn(
            "overstatement", F.col("view_commission") - F.col("staged_commission")
        )
    )


def _display_columns(prefix: str) -> list[Column]:
    display_ids = [
        ids.display_id(column, prefix).alias(name)
        for name, column in DISPLAY_ID_COLUMNS.items()
    ]
    return [*display_ids, F.lit("Item").alias("item_type")]


def _count_crm_matches(staging: StagingReader) -> list[DataFrame]:
    """Build a lookup for each join column with the record count per value and CRM object."""
    counts = []
    for column in MATCHED_COLUMNS:
        matches = [match for match in RAW_ID_MATCHES if match.item_column == column]
        crm_objects = [match.crm_object for match in matches]
        records = union_by_name(
            staging.read(crm_table_name(name)).selectExpr(
                f"{crm_column} AS {column}", f"1 AS {name}"
            )
            for _, name, crm_column, _ in matches
        )
        counts.append(
            records.groupBy(column).agg(
                *(F.count(name).alias(name) for name in crm_objects)
            )
        )
    return counts


def _add_match_counts(df: DataFrame, match_counts: list[DataFrame]) -> DataFrame:
    """Add the match count per CRM object and ``copies``, the row's fan-out factor in the view.

    The counts are pre-aggregated, so these joins never duplicate rows.
    """
    for column, counts in zip(MATCHED_COLUMNS, match_counts, strict=True):
        df = skew_join(df, counts, column, "left")
    factors = (F.greatest(match.crm_object, F.lit(1)) for match in RAW_ID_MATCHES)
    return df.withColumn("copies", reduce(mul, factors))
