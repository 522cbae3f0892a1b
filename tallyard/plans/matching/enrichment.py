"""Enrich staged items with CRM records, using the correct join keys and id formats."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import ids, money
from tallyard.functions.ratios import percent
from tallyard.operators.joins import skew_join
from tallyard.plans.staging.live import (
    ITEMS_TABLE,
    LazyStaging,
    StagingReader,
    crm_table_name,
    materialize_items_and_lookups,
)


class JoinSpec(NamedTuple):
    """A join from items to a CRM object. ``columns`` maps item columns to CRM columns."""

    crm_object: str
    columns: dict[str, str]
    is_prefixed: bool


JOIN_SPECS = {
    "account": JoinSpec(
        "commission_account", {"account_id": "account_id__c"}, is_prefixed=False
    ),
    "identifier": JoinSpec(
        "agency_company_identifier",
        {
            "account_customer_id": "company_id__c",
            "primary_rep_agency_id": "agency_id__c",
        },
        is_prefixed=False,
    ),
    "agency": JoinSpec(
        "agency", {"primary_rep_agency_id": "agency_id__c"}, is_prefixed=True
    ),
    "supplier": JoinSpec(
        "supplier", {"account_supplier_id": "supplier_id__c"}, is_prefixed=True
    ),
    "rep": JoinSpec(
        "strategist", {"primary_rep_id": "sales_rep_id__c"}, is_prefixed=True
    ),
    "company": JoinSpec(
        "company", {"account_customer_id": "company_id__c"}, is_prefixed=True
    ),
}
JOIN_KEY_COLUMNS = tuple(
    dict.fromkeys(column for spec in JOIN_SPECS.values() for column in spec.columns)
)
COMMISSION = "commission_item_sales_commission"


def enriched_items_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    prefix: str = ids.DEFAULT_PREFIX,
) -> DataFrame:
    """Return one row per staged item with its record id in each CRM object, or null if unmatched."""
    staging = staging or LazyStaging(spark, data_dir)
    item_columns = "commission_item_id", "run_key", COMMISSION, *JOIN_KEY_COLUMNS
    items, *lookups = materialize_items_and_lookups(
        staging, _build_record_id_lookups(staging, prefix), *item_columns
    )
    # Look up records per distinct composite key, so the items are joined only once.
    composite_key = F.struct(*JOIN_KEY_COLUMNS).alias("combination")
    resolved = _add_record_ids(items.select(*JOIN_KEY_COLUMNS).distinct(), lookups)
    records = resolved.select("*", composite_key).drop(*JOIN_KEY_COLUMNS)
    return skew_join(items.select("*", composite_key), records, "combination").select(
        "commission_item_id",
        "run_key",
        "account_id",
        "account_customer_id",
        "primary_rep_id",
        "primary_rep_agency_id",
        COMMISSION,
        *(f"{name}_record_id" for name in JOIN_SPECS),
    )


def crm_match_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    prefix: str = ids.DEFAULT_PREFIX,
) -> DataFrame:
    """Report the CRM match rate and unmatched commission of staged items per run and join spec."""
    staging = staging or LazyStaging(spark, data_dir)
    item_totals = _aggregate_item_totals(staging, "run_key", *JOIN_KEY_COLUMNS)
    match_flags = {name: F.col(f"{name}_record_id").isNotNull() for name in JOIN_SPECS}
    is_matched = F.col("is_matched")
    coverage = (
        _add_record_ids(item_totals, _build_record_id_lookups(staging, prefix))
        .withColumns(match_flags)
        .unpivot(item_totals.columns, list(JOIN_SPECS), "link", "is_matched")
        .groupBy("run_key", "link")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum(F.when(is_matched, F.col("item_rows")).otherwise(0)).alias(
                "matched_rows"
            ),
            money.total(F.when(~is_matched, F.col("sales_commission"))).alias(
                "commission"
            ),
            F.count_distinct(F.when(~is_matched, F.col("account_id"))).alias(
                "unmatched_accounts"
            ),
        )
    )
    return coverage.select(
        "run_key",
        "link",
        "item_rows",
        "matched_rows",
        percent("matched_rows", "item_rows").alias("match_rate"),
        F.col("commission").alias("unmatched_commission"),
        "unmatched_accounts",
    )


def crm_ownership_mismatch(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    prefix: str = ids.DEFAULT_PREFIX,
) -> DataFrame:
    """Return accounts whose commission is paid to an agency other than their CRM primary agency."""
    staging = staging or LazyStaging(spark, data_dir)
    accounts = (
        staging.read(crm_table_name("commission_account"))
        .groupBy(F.col("account_id__c").alias("account_id"))
        .agg(
            F.min("id").alias("account_record_id"),
            F.min_by("primary_agency__c", "id").alias("agency_record_id"),
        )
    )
    agencies = staging.read(crm_table_name("agency")).select(
        F.col("id").alias("agency_record_id"),
        ids.strip_prefix(F.col("agency_id__c"), prefix).alias("crm_agency_id"),
    )
    owners = skew_join(accounts, agencies, "agency_record_id")
    group_keys = ["account_id", "primary_rep_agency_id"]
    return (
        skew_join(_aggregate_item_totals(staging, *group_keys), owners, "account_id")
        .filter("crm_agency_id <> primary_rep_agency_id")
        .select(
            *group_keys,
            "account_record_id",
            "crm_agency_id",
            "item_rows",
            "sales_commission",
        )
    )


def _build_record_id_lookups(staging: StagingReader, prefix: str) -> list[DataFrame]:
    """Build a ``<name>_record_id`` lookup per join spec, keeping the smallest id per join key."""
    lookups = []
    for name, spec in JOIN_SPECS.items():
        records = staging.read(crm_table_name(spec.crm_object))
        for item_column, crm_column in spec.columns.items():
            join_key = F.col(crm_column)
            if spec.is_prefixed:
                join_key = F.when(
                    join_key.startswith(prefix), ids.strip_prefix(join_key, prefix)
                )
            records = records.withColumn(item_column, join_key)
        lookups.append(
            records.groupBy(*spec.columns).agg(F.min("id").alias(f"{name}_record_id"))
        )
    return lookups


def _add_record_ids(df: DataFrame, lookups: list[DataFrame]) -> DataFrame:
    for spec, lookup in zip(JOIN_SPECS.values(), lookups, strict=True):
        df = skew_join(df, lookup, list(spec.columns), "left")
    return df


def _aggregate_item_totals(staging: StagingReader, *keys: str) -> DataFrame:
    """Pre-aggregate items before the lookups, since items with the same keys have the same matches."""
    aggregations = F.count("*").alias("item_rows"), money.total(COMMISSION).alias(
        "sales_commission"
    )
    return staging.read(ITEMS_TABLE).groupBy(*keys).agg(*aggregations)
