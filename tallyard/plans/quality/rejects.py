"""Quarantine rejected rows and reconcile row counts between source and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, Batch
from tallyard.catalog import CRM, WAREHOUSE, Catalog, Entry
from tallyard.operators.groups import with_group_totals
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.parallel import run_in_parallel
from tallyard.plans.quality.suspects import prune_to_reject_candidates
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.live import LazyStaging
from tallyard.sources.warehouse import FileWarehouse

# For each warehouse query, the column that identifies a row in its source table.
SOURCE_ID_COLUMNS = {
    "commission_items": "commission_item_id",
    "referral_payments": "referral_payment_referral_id",
    "adjustment_items": "commission_adjustment_id",
}


def warehouse_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine the warehouse rows that staging rejects, and return one row per invalid value."""
    rejects = _quarantine_rejects(WAREHOUSE, spark, data_dir, batch, output_dir)
    return union_by_name(
        df.select(
            F.lit(name).alias("query_name"),
            F.col(SOURCE_ID_COLUMNS[name]).cast("bigint").alias("source_id"),
            F.col("run_key").cast("bigint").alias("run_key"),
            F.inline("problems"),
        )
        for name, df in rejects.items()
    )


def crm_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine the CRM records that can't be staged, and return each with its reject reason.

    For a duplicate, ``kept_seq`` identifies the record that was staged instead.
    """
    rejects = union_by_name(
        df.selectExpr(
            "record_seq",
            f"'{name}' AS object_name",
            "id",
            "reject_reason AS reason",
            "repeats_seq",
        )
        for name, df in _quarantine_rejects(
            CRM, spark, data_dir, batch, output_dir
        ).items()
    )
    staged_seq = F.min("repeats_seq").alias("staged_seq")
    kept_seq = F.when(F.col("reason") == "duplicate_key", F.col("staged_seq"))
    return with_group_totals(rejects, ["object_name", "id"], staged_seq).select(
        "record_seq", "object_name", "id", "reason", kept_seq.alias("kept_seq")
    )


def _quarantine_rejects(
    kind: str, spark: SparkSession, data_dir: str, batch: Batch, output_dir: str | None
) -> dict[str, DataFrame]:
    """Quarantine the rejected rows of all queries of ``kind``, without staging the valid rows."""
    staging_area = StagingArea(spark, output_dir)

    def write_rejects(entry: Entry) -> tuple[str, DataFrame]:
        pruned_tables = (
            prune_to_reject_candidates(spark, data_dir, entry, batch)
            if kind == WAREHOUSE
            else {}
        )
        staging = LazyStaging(spark, data_dir, batch, **pruned_tables)
        quarantine = staging_area.quarantine_of(entry.table)
        quarantine.put(batch.batch_id, batch.stamp(staging.rejected(entry.table)))
        return entry.name, quarantine.read().filter(
            F.col("etl_batch_id") == batch.batch_id
        )

    return dict(run_in_parallel(spark, write_rejects, Catalog.read().of_kind(kind)))


def extract_row_conservation(
    spark: SparkSession, data_dir: str, *, batch: Batch = DEFAULT_BATCH
) -> DataFrame:
    """Reconcile warehouse row counts: not current, unmatched, join fan-out, rejected and staged.

    The first three counts are predicted from the keys alone, and the last three come from the
    actual extract. Comparing them is therefore an independent check of the extract queries.

    Rows from other runs are only counted, except for items referenced by a current payment.
    """
    warehouse = FileWarehouse(spark, data_dir)
    staging = LazyStaging(spark, data_dir, batch)
    query_counts = []
    for entry in Catalog.read().of_kind(WAREHOUSE):
        source, lookups = _get_required_join_keys(warehouse, entry.name, batch)
        extract_counts = staging.screened(entry.table).agg(
            F.count("*").alias("extracted"), F.count("reject_reason").alias("rejected")
        )
        counts = [
            warehouse.table(source).agg(F.count("*").alias("source_rows")),
            _count_matches(warehouse.current_rows(source, batch), lookups),
            extract_counts,
        ]
        query_counts.append(
            union_by_name(counts).withColumn("query_name", F.lit(entry.name))
        )
    return (
        union_by_name(query_counts)
        .groupBy("query_name")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            (F.sum("source_rows") - F.sum("current_rows")).alias("not_current"),
            F.sum("unmatched").alias("unmatched"),
            F.sum("extra_rows").alias("extra_rows"),
            F.sum("extracted").alias("extracted"),
            F.sum("rejected").alias("rejected"),
            (F.sum("extracted") - F.sum("rejected")).alias("staged"),
        )
    )


def _get_required_join_keys(
    warehouse: FileWarehouse, query_name: str, batch: Batch
) -> tuple[str, list[DataFrame]]:
    """Return a query's source table name and a single-column lookup for each join key.

    Each lookup has one row per possible match.
    """
    get_table = warehouse.table
    accounts = get_table("accounts").select("account_key")
    products = get_table("products").select("product_key")
    if query_name == "commission_items":
        sellers = get_table("reps").join(
            get_table("agencies"), F.expr("rep_agency_id = agency_id")
        )
        return "commission_items", [sellers.select("rep_key"), accounts, products]
    if query_name == "referral_payments":
        item_id_col = "referral_payment_commission_item_id"
        referenced_ids = (
            warehouse.current_rows("referral_payments", batch)
            .select(item_id_col)
            .distinct()
        )
        all_items = get_table("commission_items").withColumnRenamed(
            "commission_item_id", item_id_col
        )
        referenced_items = skew_join(
            all_items, referenced_ids, item_id_col, "left_semi"
        )
        items = skew_join(referenced_items, get_table("reps"), "rep_key").select(
            item_id_col
        )
        payees = get_table("agencies").selectExpr("agency_key AS pay_to_agency_key")
        return "referral_payments", [items, payees, accounts, products]
    return "commission_adjustments", [
        get_table("agencies").select("agency_key"),
        get_table("service_suppliers").select("supplier_key"),
        get_table("adjustment_types").select("commission_adjustment_type_key"),
    ]


def _count_matches(df: DataFrame, lookups: list[DataFrame]) -> DataFrame:
    """Compute join cardinality by multiplying per-key match counts, avoiding a row-level join."""
    join_keys = [lookup.columns[0] for lookup in lookups]
    key_counts = df.groupBy(*join_keys).count()
    fan_out = F.lit(1)
    for key, lookup in zip(join_keys, lookups):
        match_counts = lookup.groupBy(key).agg(F.count("*").alias(f"{key}_matches"))
        key_counts = skew_join(key_counts, match_counts, key, "left")
        fan_out = fan_out * F.col(f"{key}_matches")
    count = F.col("count")
    count_exprs = {
        "current_rows": count,
        "unmatched": F.when(fan_out.isNull(), count),
        "extra_rows": count * (fan_out - 1),
    }
    return key_counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )
