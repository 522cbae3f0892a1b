"""Staging tables computed from the sources on demand, for jobs that run without a stored load."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, Batch
from tallyard.catalog import (
    BILLED_ACCOUNTS,
    CRM,
    CRM_ACCOUNTS,
    NIGHTLY,
    Catalog,
    Layout,
)
from tallyard.functions.times import timestamp_ntz_literal
from tallyard.operators import conform
from tallyard.parallel import run_in_parallel
from tallyard.plans.staging.extract import create_file_sources
from tallyard.scratch import materialize
from tallyard.sources.files import read_table

ITEMS_TABLE = "stg_commission_items"
REFERRALS_TABLE = "stg_referral_payments"
ADJUSTMENTS_TABLE = "stg_adjustment_items"


def crm_table_name(crm_object: str) -> str:
    return f"stg_sf_{crm_object}"


class StagingReader(Protocol):
    """Interface for reading staging tables from a staging area, a database or the sources."""

    def read(self, table: str) -> DataFrame: ...


class LazyStaging:
    """A staging reader that lazily computes exactly the rows a load would store.

    Nothing is written, and Spark reads and converts only the columns used downstream.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        batch: Batch = DEFAULT_BATCH,
        **tables: DataFrame,
    ):
        self._catalog = Catalog.read(NIGHTLY, CRM_ACCOUNTS, BILLED_ACCOUNTS)
        self._sources = create_file_sources(spark, data_dir, **tables)
        self._batch = batch

    @classmethod
    def as_it_was(cls, spark: SparkSession, data_dir: str, batch: Batch) -> LazyStaging:
        """Return staging as of a past batch, excluding commission items added since it started."""
        added_at = F.col("commission_item_date_added")
        items = read_table(spark, data_dir, "commission_items")
        snapshot = items.filter(
            added_at.isNull() | (added_at < timestamp_ntz_literal(batch.loaded_at))
        )
        return cls(spark, data_dir, batch, commission_items=snapshot)

    def read(self, table: str) -> DataFrame:
        return self._batch.stamp(conform.accepted(*self._extract(table)))

    def screened(self, table: str) -> DataFrame:
        """Return all extracted rows, accepted and rejected, with their validation results."""
        return conform.screen(*self._extract(table))

    def rejected(self, table: str) -> DataFrame:
        """Return the rows a load would quarantine, including payloads for CRM records."""
        entry = self._catalog.entry(table)
        rejected_df = self.screened(table).filter(F.col("reject_reason").isNotNull())
        if entry.kind != CRM:
            return rejected_df
        return self._sources[CRM].with_payloads(
            materialize(rejected_df), entry.read_definition()
        )

    def _extract(self, table: str) -> tuple[DataFrame, Layout]:
        entry = self._catalog.entry(table)
        definition = entry.read_definition()
        return (
            self._sources[entry.kind].extract(definition, self._batch),
            definition.layout,
        )


def materialize_items_and_lookups(
    staging: StagingReader, lookups: Sequence[DataFrame], *columns: str
) -> list[DataFrame]:
    """Return the staged items, limited to ``columns`` if given, followed by the lookups.

    Intended for plans that read the items twice. With lazy staging, the DataFrames are materialized
    in parallel first, which avoids recomputation and lets Spark plan joins from actual sizes.
    """
    items = staging.read(ITEMS_TABLE).select(*columns or "*")
    if isinstance(staging, LazyStaging):
        return run_in_parallel(items.sparkSession, materialize, [items, *lookups])
    return [items, *lookups]
