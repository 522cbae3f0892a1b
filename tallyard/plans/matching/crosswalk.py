"""Match warehouse ids to CRM records by normalized id, with fuzzy matching for unmatched accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.catalog import Catalog
from tallyard.functions import ids
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.operators.near_match import pairs_within_one_edit
from tallyard.plans.staging.live import LazyStaging, StagingReader, crm_table_name
from tallyard.scratch import materialize
from tallyard.sinks.table import get_output_table
from tallyard.sources.files import read_table

# CRM object -> (CRM id column, warehouse table, warehouse id column).
ID_COLUMNS = {
    "agency": ("agency_id__c", "agencies", "agency_id"),
    "commission_account": ("account_id__c", "accounts", "account_id"),
    "company": ("company_id__c", "accounts", "account_customer_id"),
    "strategist": ("sales_rep_id__c", "reps", "rep_id"),
    "supplier": ("supplier_id__c", "service_suppliers", "supplier_id"),
}

# Shorter account numbers produce too many false positives at an edit distance of 1.
MIN_NUMBER_LENGTH = 6


def crm_id_crosswalk(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: StagingReader | None = None,
    prefix: str = ids.DEFAULT_PREFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the mapping of warehouse ids to CRM records, matching raw or prefixed ids.

    Matching ignores ASCII case and trailing spaces. If several records match, the smallest record
    id is used.
    """
    staging = staging or LazyStaging(spark, data_dir)
    warehouse_ids = union_by_name(
        read_table(spark, data_dir, table).selectExpr(
            f"'{name}' AS object_name", f"{column} AS warehouse_id"
        )
        for name, (_, table, column) in ID_COLUMNS.items()
    )
    records = union_by_name(
        staging.read(crm_table_name(name)).selectExpr(
            f"'{name}' AS object_name", "id", f"{column} AS value"
        )
        for name, (column, _, _) in ID_COLUMNS.items()
    )
    warehouse_keys = (
        warehouse_ids.dropna()
        .distinct()
        .withColumn("key", ids.collation_key(F.col("warehouse_id")))
    )
    count_columns = ["bare_matches", "prefixed_matches"]
    crosswalk = (
        warehouse_keys.join(
            _records_by_key(records, prefix), ["object_name", "key"], "left"
        )
        .select("object_name", "warehouse_id", "record_id", *count_columns)
        .fillna(0, count_columns)
    )
    table = get_output_table(spark, output_dir, "crm_id_crosswalk")
    table.replace(crosswalk)
    return table.read()


def _records_by_key(records: DataFrame, prefix: str) -> DataFrame:
    """Index each record by its normalized value and, if prefixed, also by its unprefixed value."""
    value = F.col("value")
    has_prefix = ids.ascii_lower(value).startswith(ids.ascii_lower(F.lit(prefix)))
    id_variants = F.array(
        value, F.when(has_prefix, F.substr(value, F.lit(len(prefix) + 1)))
    )
    return (
        records.select(
            "object_name", "id", F.posexplode(id_variants).alias("prefixes", "bare_id")
        )
        .dropna(subset="bare_id")
        .groupBy("object_name", ids.collation_key(F.col("bare_id")).alias("key"))
        .agg(
            F.min("id").alias("record_id"),
            F.count_if(F.col("prefixes") == 0).alias("bare_matches"),
            F.count_if(F.col("prefixes") == 1).alias("prefixed_matches"),
        )
    )


def account_match_suggestions(
    spark: SparkSession, data_dir: str, *, staging: StagingReader | None = None
) -> DataFrame:
    """Return all fuzzy matches on account number for accounts that have no CRM match by id.

    Matching ignores case, whitespace and punctuation, and allows a Levenshtein distance of up to 1.
    """
    table = crm_table_name("commission_account")
    records = (staging or LazyStaging(spark, data_dir)).read(table)
    records = materialize(
        records.selectExpr(
            "id AS record_id",
            "account_id__c AS account_id",
            "full_account_number__c AS crm_account_number",
        )
    )
    crm_ids = records.select("account_id").distinct()
    unmatched = skew_join(
        read_table(spark, data_dir, "accounts"), crm_ids, "account_id", "anti"
    )

    # Staged numbers never exceed the column width, so anything longer than width + 1 can't match.
    layout = Catalog.read().entry(table).read_definition().layout
    max_length = layout.field("full_account_number__c").width + 1

    def normalize_and_filter(
        df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        normalized = df.withColumn(output_col, ids.normalize_alphanumeric(input_col))
        return normalized.filter(
            F.length(output_col).between(MIN_NUMBER_LENGTH, max_length)
        )

    warehouse_df = normalize_and_filter(unmatched, "account_number", "ours")
    crm_df = normalize_and_filter(
        records.drop("account_id"), "crm_account_number", "theirs"
    )
    fuzzy_matches = pairs_within_one_edit(warehouse_df, "ours", crm_df, "theirs")
    return skew_join(
        skew_join(warehouse_df, fuzzy_matches, "ours"), crm_df, "theirs"
    ).select(
        "account_key", "record_id", "account_number", "crm_account_number", "distance"
    )
