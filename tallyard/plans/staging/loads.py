"""Entry points for the nightly full refresh and for loading individual staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, LINEAGE_COLUMNS, Batch
from tallyard.catalog import BILLED_ACCOUNTS, CRM, CRM_ACCOUNTS, NIGHTLY, Catalog, Entry
from tallyard.functions.ratios import percent_of_rows
from tallyard.operators.joins import union_by_name
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.extract import create_file_sources
from tallyard.plans.staging.refresh import LoadResult, raise_on_errors, refresh
from tallyard.scratch import materialize
from tallyard.sources.crm import CrmExport
from tallyard.sources.crm_pages import import_pages, renumber_in_page_order
from tallyard.sources.files import read_table
from tallyard.sources.inline import create_local_df

_LOAD_RESULT_SCHEMA = """
    source string, query_name string, target_table string, status string, rows_queried bigint,
    rows_inserted bigint, message string
"""


def nightly_full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Replace every staging table in the catalog, record the load and return counts per query.

    Raises ``RefreshError`` without modifying any table if a source fails. If an individual table
    fails, the error is raised after the other tables have loaded; pass its ``outcomes`` to
    :func:`summarize_load_counts` to get the counts.
    """
    entries = (catalog or Catalog.read()).entries
    area = StagingArea(spark, output_dir)
    results = refresh(entries, create_file_sources(spark, data_dir), area, batch)
    raise_on_errors(results)
    return summarize_load_counts(spark, results, batch)


def summarize_load_counts(
    spark: SparkSession, results: Sequence[LoadResult], batch: Batch
) -> DataFrame:
    """Return queried, inserted and rejected row counts per catalog entry.

    Failed and skipped entries report 0 inserted rows.
    """
    counts = load_results_to_df(spark, results).fillna(0)
    return counts.select(
        F.lit(batch.batch_id).alias("batch_id"),
        "source",
        "query_name",
        "target_table",
        "rows_queried",
        "rows_inserted",
        (F.col("rows_queried") - F.col("rows_inserted")).alias("rows_rejected"),
        percent_of_rows("rows_inserted", "rows_queried").alias("success_rate"),
    )


def load_results_to_df(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Return one row per catalog entry in a refresh, with its status, counts and any error."""
    rows = [
        (
            result.entry.source,
            result.entry.name,
            result.entry.table,
            result.status,
            result.rows_queried,
            result.rows_inserted,
            result.message,
        )
        for result in results
    ]
    return create_local_df(spark, rows, _LOAD_RESULT_SCHEMA)


def load_entries(
    entries: Sequence[Entry],
    spark: SparkSession,
    data_dir: str,
    *,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
    partial: bool = False,
) -> StagingArea:
    """Refresh the entries' staging tables from files, raising an error if any fails to load."""
    area = StagingArea(spark, output_dir)
    raise_on_errors(
        refresh(
            entries, create_file_sources(spark, data_dir), area, batch, partial=partial
        )
    )
    return area


def stage_saved_responses(
    spark: SparkSession,
    pages_dir: str,
    *,
    filtered: bool = False,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace the CRM staging tables from saved API responses and return the union of their rows.

    Imported pages are retained per batch, so they may arrive incrementally, out of order or more
    than once. Records are deduplicated by ID, keeping the first by request, page and position.
    Set ``filtered`` if the CRM has already excluded deleted records. If a file is unreadable,
    no table is modified.
    """
    area = StagingArea(spark, output_dir)
    entries = Catalog.read().of_kind(CRM)
    import_dir = f"{area.root}/responses/{batch.batch_id}"
    import_pages(spark, pages_dir, import_dir, filtered=filtered)
    records = materialize(
        renumber_in_page_order(read_table(spark, import_dir, "crm_records"))
    )
    sources = {CRM: CrmExport(spark, import_dir, records)}
    raise_on_errors(refresh(entries, sources, area, batch, partial=True))
    staged_df = union_by_name(
        area.read(entry.table).select(F.lit(entry.name).alias("object_name"), "*")
        for entry in entries
    )
    return staged_df.select(*staged_df.drop(*LINEAGE_COLUMNS).columns, *LINEAGE_COLUMNS)


def stage_commission_items(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the commission items of the current runs with their run, rep, account and product."""
    return _stage_table("stg_commission_items", spark, data_dir, batch, output_dir)


def stage_referral_payments(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the referral payments of the current runs with their items and dimensions."""
    return _stage_table("stg_referral_payments", spark, data_dir, batch, output_dir)


def stage_adjustment_items(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the manual adjustments of the current runs, parsing free-text monetary amounts."""
    return _stage_table("stg_adjustment_items", spark, data_dir, batch, output_dir)


def stage_crm_agency(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage non-deleted CRM agencies."""
    return _stage_table("stg_sf_agency", spark, data_dir, batch, output_dir)


def stage_crm_agency_company_identifier(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage non-deleted CRM links between agencies and customers."""
    return _stage_table(
        "stg_sf_agency_company_identifier", spark, data_dir, batch, output_dir
    )


def stage_crm_commission_account(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage non-deleted CRM commission accounts."""
    return _stage_table("stg_sf_commission_account", spark, data_dir, batch, output_dir)


def stage_crm_company(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage non-deleted CRM companies."""
    return _stage_table("stg_sf_company", spark, data_dir, batch, output_dir)


def stage_crm_strategist(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage non-deleted CRM sales reps."""
    return _stage_table("stg_sf_strategist", spark, data_dir, batch, output_dir)


def stage_crm_supplier(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage non-deleted CRM suppliers."""
    return _stage_table("stg_sf_supplier", spark, data_dir, batch, output_dir)


def catalog_added_object(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage CRM accounts, an object added to the load by configuration alone."""
    return _stage_table(
        "stg_sf_account", spark, data_dir, batch, output_dir, CRM_ACCOUNTS
    )


def catalog_filtered_relationship(
    spark: SparkSession,
    data_dir: str,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the larger commission accounts with their supplier's name, by configuration alone."""
    return _stage_table(
        "stg_sf_billed_account", spark, data_dir, batch, output_dir, BILLED_ACCOUNTS
    )


def _stage_table(
    table: str,
    spark: SparkSession,
    data_dir: str,
    batch: Batch,
    output_dir: str | None,
    catalog_file: Path = NIGHTLY,
) -> DataFrame:
    """Replace one table, quarantining its rejected rows, and read it back."""
    entry = Catalog.read(catalog_file).entry(table)
    area = load_entries(
        [entry], spark, data_dir, batch=batch, output_dir=output_dir, partial=True
    )
    return area.read(table)
