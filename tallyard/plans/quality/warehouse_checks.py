"""Quality checks for the warehouse, which doesn't enforce unique ids, foreign keys or widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, Batch
from tallyard.functions.digests import row_digest
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.sources.files import read_table
from tallyard.sources.warehouse import FileWarehouse

# The column that should uniquely identify a row in each table.
BUSINESS_KEYS = {
    "commission_items": "commission_item_id",
    "commission_adjustments": "commission_adjustment_id",
    "agencies": "agency_id",
    "accounts": "account_id",
    "reps": "rep_id",
}

# The foreign keys of each table, and the table and column that each key references.
FOREIGN_KEYS = {
    "commission_items": ("run_key", "account_key", "rep_key", "product_key"),
    "referral_payments": (
        "run_key",
        "account_key",
        "product_key",
        "pay_to_agency_key",
        "referral_payment_commission_item_id",
    ),
    "commission_adjustments": (
        "run_key",
        "agency_key",
        "supplier_key",
        "commission_adjustment_type_key",
    ),
    "reps": ("rep_agency_id",),
}
FOREIGN_KEY_TARGETS = {
    "run_key": ("commission_runs", "run_key"),
    "account_key": ("accounts", "account_key"),
    "rep_key": ("reps", "rep_key"),
    "product_key": ("products", "product_key"),
    "agency_key": ("agencies", "agency_key"),
    "pay_to_agency_key": ("agencies", "agency_key"),
    "rep_agency_id": ("agencies", "agency_id"),
    "supplier_key": ("service_suppliers", "supplier_key"),
    "commission_adjustment_type_key": (
        "adjustment_types",
        "commission_adjustment_type_key",
    ),
    "referral_payment_commission_item_id": ("commission_items", "commission_item_id"),
}

TEXT_TABLES = (
    "commission_items",
    "commission_adjustments",
    "accounts",
    "reps",
    "agencies",
    "products",
)
STAGING_WIDTHS = (50, 100, 255)


def warehouse_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids with their row count and number of distinct row versions."""
    return union_by_name(
        _find_duplicate_ids(read_table(spark, data_dir, table), table, id_col)
        for table, id_col in BUSINESS_KEYS.items()
    )


def _find_duplicate_ids(df: DataFrame, table: str, id_col: str) -> DataFrame:
    versions = (
        df.filter(F.col(id_col).isNotNull()).groupBy(id_col, row_digest(df)).count()
    )
    return (
        versions.groupBy(id_col)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{table}' AS table_name",
            f"string({id_col}) AS id",
            "row_count",
            "versions",
        )
    )


def warehouse_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and orphan foreign keys, which cause the extracts' inner joins to drop rows."""
    warehouse = FileWarehouse(spark, data_dir)
    return union_by_name(
        _find_orphan_keys(warehouse, table, keys)
        for table, keys in FOREIGN_KEYS.items()
    )


def _find_orphan_keys(
    warehouse: FileWarehouse, table: str, foreign_keys: tuple[str, ...]
) -> DataFrame:
    """Count rows per foreign key value in one scan, then anti-join only the distinct values."""

    def get_parent_keys(key: str) -> DataFrame:
        parent_table, column = FOREIGN_KEY_TARGETS[key]
        parent_df = warehouse.table(parent_table)
        return parent_df.selectExpr(f"'{key}' AS column_name", f"{column} AS key_value")

    join_keys = ["column_name", "key_value"]
    key_counts = (
        warehouse.table(table)
        .unpivot([], list(foreign_keys), *join_keys)
        .groupBy(*join_keys)
        .count()
    )
    # Spark can't split a skewed key on the right side of an anti-join, so deduplicate it first.
    parent_keys = union_by_name(map(get_parent_keys, foreign_keys)).distinct()
    return key_counts.join(parent_keys, join_keys, "left_anti").selectExpr(
        f"'{table}' AS table_name",
        "column_name",
        "string(key_value) AS key_value",
        "count AS row_count",
    )


def run_window_status(
    spark: SparkSession, data_dir: str, *, batch: Batch = DEFAULT_BATCH
) -> DataFrame:
    """Return each run's status, batch inclusion, row counts and items added after it closed."""
    get_table = FileWarehouse(spark, data_dir).table
    runs = get_table("commission_runs")
    items = skew_join(get_table("commission_items"), runs, "run_key")
    is_late = (
        "if(commission_item_date_added > run_date_closed, 1, NULL) AS items_after_close"
    )
    lines = [
        items.selectExpr("run_key", "1 AS item_rows", is_late),
        get_table("referral_payments").selectExpr("run_key", "1 AS referral_rows"),
        get_table("commission_adjustments").selectExpr(
            "run_key", "1 AS adjustment_rows"
        ),
    ]
    count_cols = ("item_rows", "referral_rows", "adjustment_rows", "items_after_close")
    run_counts = (
        union_by_name(lines)
        .groupBy("run_key")
        .agg(*(F.count(name).alias(name) for name in count_cols))
    )
    is_current = F.coalesce(F.expr(batch.run_condition), F.lit(False))
    status = (
        F.when(~F.col("run_is_closed"), "open")
        .when(is_current, "recently_closed")
        .when(F.col("run_is_closed") & F.col("run_date_closed").isNotNull(), "closed")
        .otherwise("undetermined")
    )
    return (
        runs.join(run_counts, "run_key", "left")
        .withColumns({"status": status, "is_current": is_current})
        .select("run_key", "run_ym", "status", "is_current", *count_cols)
        .fillna(0, count_cols)
    )


def text_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lengths and character range of every text column, for sizing staging columns."""
    return union_by_name(
        _profile_text_widths(read_table(spark, data_dir, table), table)
        for table in TEXT_TABLES
    )


def _profile_text_widths(df: DataFrame, table: str) -> DataFrame:
    profile_exprs = [
        _text_profile_expr(name)
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    profiles = df.agg(F.array(*profile_exprs).alias("columns"))
    return profiles.select(F.lit(table).alias("table_name"), F.inline("columns"))


def _text_profile_expr(column: str) -> Column:
    metric_exprs = {
        "column_name": f"'{column}'",
        "row_count": "count(*)",
        "null_values": f"count(*) - count({column})",
        "blank_values": f"count_if(trim({column}) = '')",
        "non_ascii_values": f"count_if(octet_length({column}) > length({column}))",
        "max_length": f"max(length({column}))",
        "max_bytes": f"max(octet_length({column}))",
        **{
            f"over_{width}": f"count_if(length({column}) > {width})"
            for width in STAGING_WIDTHS
        },
    }
    fields = ", ".join(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    return F.expr(f"struct({fields})")
