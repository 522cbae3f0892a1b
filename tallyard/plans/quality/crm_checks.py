"""CRM export checks: pagination, schema drift, primary keys and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.catalog import CRM, CRM_ACCOUNTS, NIGHTLY, Catalog
from tallyard.functions import json_values
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.plans.staging.live import LazyStaging, StagingReader, crm_table_name
from tallyard.sources import crm
from tallyard.sources.files import read_table

JSON_TYPES = ("null", "text", "number", "boolean", "nested")

# For each object, its foreign key columns and the objects they reference.
RECORD_LINKS = {
    "agency_company_identifier": {"company__c": "company", "agency__c": "agency"},
    "commission_account": {
        "supplier__c": "supplier",
        "primary_agency__c": "agency",
        "primary_company__c": "company",
    },
    "strategist": {"agency_id__c": "agency"},
}


def crm_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated request for completeness and count its missing and duplicate pages."""
    request_keys = ["object_name", "cursor_id"]
    total_size = F.max("total_size").alias("total_size")
    is_last = F.max("is_last_page").alias("is_last_page")
    position_counts = (
        read_table(spark, data_dir, "crm_records")
        .groupBy(*request_keys, "page_no", "page_pos")
        .agg(total_size, is_last, F.count("*").alias("landed"))
    )
    pages = position_counts.groupBy(*request_keys, "page_no").agg(
        total_size,
        is_last,
        F.sum("landed").alias("landed"),
        F.count("*").alias("places"),
    )
    expected_pages = F.greatest(F.max("page_no"), F.lit(0))
    requests = pages.groupBy(*request_keys).agg(
        F.max("total_size").alias("announced"),
        F.sum("landed").alias("landed"),
        F.sum("places").alias("distinct_records"),
        F.count_if(F.col("landed") > F.col("places")).alias("repeated_pages"),
        (expected_pages - F.count_if(F.col("page_no") >= 1)).alias("missing_pages"),
        F.max("is_last_page").alias("has_last_page"),
    )
    is_complete = F.expr(
        "has_last_page AND missing_pages = 0 AND distinct_records = announced"
    )
    return requests.withColumn("complete", is_complete)


def crm_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absences and values of each JSON type per object and field, over non-deleted records.

    A field that is not ``in_first_record`` is dropped by any load that infers its schema from the
    first record.
    """
    exploded = crm.explode_fields(
        read_table(spark, data_dir, "crm_records"), live_only=True
    )
    typed_values = exploded.withColumn(
        "json_type", json_values.json_type(F.col("value"))
    )
    field_stats = typed_values.groupBy("object_name", "field").agg(
        F.min("record_seq").alias("first_seq"),
        F.count("*").alias("present"),
        *(
            F.count_if(F.col("json_type") == name).alias(f"{name}_values")
            for name in JSON_TYPES
        ),
    )
    # Every non-deleted record has the soft-delete flag, so its stats cover the whole object.
    object_window = Window.partitionBy("object_name")
    return field_stats.select(
        "object_name",
        "field",
        (F.col("first_seq") == F.min("first_seq").over(object_window)).alias(
            "in_first_record"
        ),
        (F.max("present").over(object_window) - F.col("present")).alias("absent"),
        *(f"{name}_values" for name in JSON_TYPES),
    ).filter(F.col("field") != json_values.METADATA_MEMBER)


def crm_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null ids, exact duplicates and conflicting duplicates among non-deleted records."""
    records = crm.parse_payloads(read_table(spark, data_dir, "crm_records"), [crm.ID])
    id_stats = (
        records.filter(crm.is_not_deleted())
        .select(
            "object_name",
            json_values.flattened(crm.member(crm.ID)).alias("id"),
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            "record_seq",
        )
        .groupBy("object_name", "id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("digest").alias("versions"),
            F.min("record_seq").alias("first_seq"),
            F.max("record_seq").alias("last_seq"),
        )
    )
    problem = (
        F.when(F.col("id").isNull(), "null_key")
        .when(F.col("versions") > 1, "conflict")
        .otherwise("copies")
    )
    return id_stats.filter("id IS NULL OR records > 1").withColumn("problem", problem)


def crm_outdated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged records that have since been changed or deleted in the CRM.

    The full refresh keeps the first valid record per id and does not apply deletes. A staged
    record is therefore outdated if its latest version is a delete or has a different payload.
    """
    staging = LazyStaging(spark, data_dir)
    staged = union_by_name(
        staging.screened(entry.table)
        .filter("reject_reason IS NULL")
        .select("record_seq")
        for entry in Catalog.read(NIGHTLY, CRM_ACCOUNTS).of_kind(CRM)
    )
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    version = F.struct("modified_at", "record_seq", "is_deleted", digest).alias(
        "version"
    )
    return (
        crm.parse_record_versions(read_table(spark, data_dir, "crm_records"))
        .filter("reject_reason IS NULL")
        .select("object_name", "id", "record_seq", version)
        .join(staged.withColumn("is_staged", F.lit(True)), "record_seq", "left")
        .groupBy("object_name", "id")
        .agg(
            F.max(F.when(F.col("is_staged"), F.col("version"))).alias("staged"),
            F.max("version").alias("newest"),
        )
        .filter("staged.digest <> newest.digest")
        .selectExpr(
            "object_name",
            "id",
            "staged.record_seq AS staged_seq",
            "staged.modified_at AS staged_modified_at",
            "newest.record_seq AS newest_seq",
            "newest.modified_at AS newest_modified_at",
            "if(newest.is_deleted, 'deleted', 'changed') AS problem",
        )
    )


def crm_dangling_references(
    spark: SparkSession, data_dir: str, *, staging: StagingReader | None = None
) -> DataFrame:
    """Find references from staged CRM records to unstaged targets, labeled missing or deleted."""
    staging = staging or LazyStaging(spark, data_dir)
    links = union_by_name(
        _extract_links(staging, name, targets) for name, targets in RECORD_LINKS.items()
    )
    object_names = sorted(
        {target for targets in RECORD_LINKS.values() for target in targets.values()}
    )
    staged = [
        staging.read(crm_table_name(name)).selectExpr(
            f"'{name}' AS target_object", "id AS target_id", "true AS is_staged"
        )
        for name in object_names
    ]
    deleted = _get_deleted_records(
        read_table(spark, data_dir, "crm_records"), object_names
    )
    join_keys = ["target_object", "target_id"]
    known_targets = (
        union_by_name([*staged, deleted])
        .groupBy(*join_keys)
        .agg(F.max("is_staged").alias("is_staged"))
    )
    cause = F.when(F.col("is_staged").isNull(), "missing").when(
        ~F.col("is_staged"), "deleted"
    )
    return (
        skew_join(links, known_targets, join_keys, "left")
        .select("object_name", "id", "field", *join_keys, cause.alias("cause"))
        .dropna(subset="cause")
    )


def _extract_links(
    staging: StagingReader, object_name: str, targets: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{field}', '{target}', {field}" for field, target in targets.items()
    )
    unpivoted = staging.read(crm_table_name(object_name)).selectExpr(
        f"'{object_name}' AS object_name",
        "id",
        f"stack({len(targets)}, {stack_args}) AS (field, target_object, target_id)",
    )
    return unpivoted.dropna(subset="target_id")


def _get_deleted_records(records: DataFrame, object_names: list[str]) -> DataFrame:
    parsed = crm.parse_payloads(
        records.filter(F.col("object_name").isin(object_names)), [crm.ID]
    )
    return parsed.filter(json_values.as_boolean(crm.member(crm.DELETED))).select(
        F.col("object_name").alias("target_object"),
        json_values.flattened(crm.member(crm.ID)).alias("target_id"),
        F.lit(False).alias("is_staged"),
    )
