"""Unified ledger of items, referral payments and adjustments, and its payout statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import money
from tallyard.operators.joins import union_by_name
from tallyard.plans.staging.live import (
    ADJUSTMENTS_TABLE,
    ITEMS_TABLE,
    REFERRALS_TABLE,
    LazyStaging,
    StagingReader,
)
from tallyard.sinks.table import get_output_table

# Maps each ledger line type to the statement column that holds its total.
STATEMENT_TOTAL_COLUMNS = {
    "Item": "item_commission",
    "Referral": "referral_income",
    "Adjustment": "adjustments",
}


def unified_commission_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite and return the ledger, with one line per staged item, referral and adjustment."""
    ledger = get_output_table(spark, output_dir, "commission_ledger")
    ledger.replace(build_ledger_lines(staging or LazyStaging(spark, data_dir)))
    return ledger.read()


def build_ledger_lines(staging: StagingReader) -> DataFrame:
    """Union the three staging tables into a common schema.

    Referral lines have no revenue, because it is recorded on the corresponding item.
    """
    items = staging.read(ITEMS_TABLE).selectExpr(
        "'Item' AS item_type",
        "commission_item_id AS source_id",
        "run_key",
        "run_ym",
        "primary_rep_agency_id AS payee_agency_id",
        "account_supplier_id AS supplier_id",
        "account_id",
        "commission_item_net_billed AS net_billed",
        "commission_item_gross_commission AS gross_commission",
        "commission_item_sales_commission AS payable",
    )
    referrals = staging.read(REFERRALS_TABLE).selectExpr(
        "'Referral' AS item_type",
        "referral_payment_referral_id AS source_id",
        "run_key",
        "run_ym",
        "referral_agency_id AS payee_agency_id",
        "account_supplier_id AS supplier_id",
        "account_id",
        "referral_payment_amount AS payable",
    )
    adjustments = staging.read(ADJUSTMENTS_TABLE).selectExpr(
        "'Adjustment' AS item_type",
        "commission_adjustment_id AS source_id",
        "run_key",
        "run_ym",
        "agency_id AS payee_agency_id",
        "supplier_id",
        "commission_adjustment_net_billed AS net_billed",
        "commission_adjustment_gross_commission AS gross_commission",
        "commission_adjustment_sales_commission AS payable",
    )
    return union_by_name([items, referrals, adjustments])


def agency_payout_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each agency's expected payout per current run, partitioned by run.

    A line whose amount is missing or was capped is held back for review rather than paid.
    """
    payable = F.col("payable")
    is_held = money.needs_review(payable)
    totals = (
        money.total(
            F.when((F.col("item_type") == item_type) & ~is_held, payable)
        ).alias(name)
        for item_type, name in STATEMENT_TOTAL_COLUMNS.items()
    )
    statements = (
        build_ledger_lines(staging or LazyStaging(spark, data_dir))
        .groupBy("run_key", "payee_agency_id", "run_ym")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_held).alias("held_lines"),
            *totals,
        )
        .withColumn(
            "total_payable", F.expr(" + ".join(STATEMENT_TOTAL_COLUMNS.values()))
        )
    )
    table = get_output_table(spark, output_dir, "payout_statements")
    table.put_by("run_key", statements, replacing=table.current().parts)
    return table.read()
