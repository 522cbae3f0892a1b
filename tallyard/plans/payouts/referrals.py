"""Referral payment reconciliation and agency-to-agency flows across all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.money import CENT, round_to_cents, total
from tallyard.operators.graph import with_component
from tallyard.operators.groups import with_group_totals
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.scratch import materialize
from tallyard.sources.files import read_table

AGENCY_PAIR_COLUMNS = ("from_agency_id", "to_agency_id")


def referral_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose referral payments differ from the booked amount by more than a cent.

    Payments that reference no known item are included. The tables are unioned and aggregated
    rather than joined, so duplicate ids can't cause fan-out.
    """
    items = read_table(spark, data_dir, "commission_items").select(
        "commission_item_id",
        F.lit(True).alias("is_item"),
        (
            F.zeroifnull(round_to_cents("commission_item_referral_override"))
            + F.zeroifnull(round_to_cents("commission_item_referral_deduction"))
        ).alias("booked"),
    )
    payments = _read_payments(spark, data_dir).selectExpr(
        "commission_item_id", "false AS is_item", "amount AS paid"
    )
    balances = (
        union_by_name([items, payments])
        .groupBy("commission_item_id")
        .agg(
            F.count_if("is_item").alias("item_rows"),
            F.count_if(~F.col("is_item")).alias("payment_rows"),
            total("booked").alias("booked"),
            total("paid").alias("paid"),
        )
        .withColumn("difference", F.col("paid") - F.col("booked"))
    )
    is_unknown = F.col("item_rows") == 0
    status = (
        F.when(is_unknown, "unknown_item")
        .when(F.col("payment_rows") == 0, "unpaid")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return balances.filter(is_unknown | (F.abs("difference") > CENT)).withColumn(
        "status", status
    )


def referral_agency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral totals from selling to referring agencies, gross and net of reverse flows."""
    pair_window = Window.partitionBy(
        F.least(*AGENCY_PAIR_COLUMNS), F.greatest(*AGENCY_PAIR_COLUMNS)
    )
    amount = F.col("amount")
    reverse_amount = F.when(
        F.col("from_agency_id") == F.col("to_agency_id"), amount
    ).otherwise(F.sum(amount).over(pair_window) - amount)
    return _aggregate_referral_flows(spark, data_dir).withColumn(
        "net_amount", amount - reverse_amount
    )


def referral_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agencies into the connected components of the referral payment graph."""
    flows = materialize(_aggregate_referral_flows(spark, data_dir))
    outgoing = flows.selectExpr(
        "from_agency_id AS agency_id", "to_agency_id AS partner", "amount"
    )
    incoming = flows.selectExpr(
        "to_agency_id AS agency_id", "from_agency_id AS partner"
    )
    agencies = (
        union_by_name([outgoing, incoming])
        .groupBy("agency_id")
        .agg(
            F.count_distinct(F.nullif("partner", "agency_id")).alias("partners"),
            total("amount").alias("sent"),
        )
    )
    return with_group_totals(
        with_component(agencies, "agency_id", flows.select(*AGENCY_PAIR_COLUMNS)),
        ["component"],
        F.min("agency_id").alias("network_id"),
        F.count("*").alias("network_size"),
        total("sent").alias("network_amount"),
    ).select("agency_id", "network_id", "network_size", "partners", "network_amount")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "referral_payments").select(
        F.col("referral_payment_commission_item_id").alias("commission_item_id"),
        F.col("pay_to_agency_key").alias("agency_key"),
        round_to_cents("referral_payment_amount").alias("amount"),
    )


def _aggregate_referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount for each ordered pair of agencies.

    The seller is the agency of the item's rep. Items are deduplicated by id, keeping the smallest
    rep key, so that every payment is counted once.
    """
    item_reps = (
        read_table(spark, data_dir, "commission_items")
        .groupBy("commission_item_id")
        .agg(F.min("rep_key").alias("rep_key"))
    )
    payments_by_rep = (
        skew_join(_read_payments(spark, data_dir), item_reps, "commission_item_id")
        .groupBy("rep_key", "agency_key")
        .agg(F.count("*").alias("payments"), total("amount").alias("amount"))
    )
    reps, agencies = (
        read_table(spark, data_dir, name) for name in ("reps", "agencies")
    )
    return (
        payments_by_rep.join(
            reps.selectExpr("rep_key", "rep_agency_id AS from_agency_id"), "rep_key"
        )
        .join(
            agencies.selectExpr("agency_key", "agency_id AS to_agency_id"), "agency_key"
        )
        .dropna(subset=AGENCY_PAIR_COLUMNS)
        .groupBy(*AGENCY_PAIR_COLUMNS)
        .agg(F.sum("payments").alias("payments"), total("amount").alias("amount"))
    )
