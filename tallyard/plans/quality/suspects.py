"""Prune warehouse tables to the few rows that could produce a reject.

A value that fails staging validation can be detected in its own table, before any join. To find
all of a query's rejects, only source rows that contain or reference such a value need to be joined.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import Batch
from tallyard.catalog import Entry, Layout
from tallyard.operators import conform
from tallyard.parallel import run_in_parallel
from tallyard.scratch import materialize
from tallyard.sources.warehouse import FileWarehouse


class LookupJoin(NamedTuple):
    """A join on ``foreign_key`` = ``key`` to a lookup table that supplies staging columns.

    The staging column names are the lookup table's column names, prefixed with ``prefix``.
    """

    foreign_key: str
    table: str
    key: str
    prefix: str = ""
    links: tuple[LookupJoin, ...] = ()


_RUN_JOIN = LookupJoin("run_key", "commission_runs", "run_key")
_PRODUCT_JOIN = LookupJoin("product_key", "products", "product_key")
_ACCOUNT_JOIN = LookupJoin("account_key", "accounts", "account_key")
_REP_JOIN = LookupJoin("rep_key", "reps", "rep_key", "primary_")
_PAYEE_JOIN = LookupJoin("pay_to_agency_key", "agencies", "agency_key", "referral_")
_ITEM_JOIN = LookupJoin(
    "referral_payment_commission_item_id",
    "commission_items",
    "commission_item_id",
    links=(_REP_JOIN,),
)
_AGENCY_JOIN = LookupJoin("agency_key", "agencies", "agency_key")
_SUPPLIER_JOIN = LookupJoin("supplier_key", "service_suppliers", "supplier_key")
_ADJUSTMENT_TYPE_JOIN = LookupJoin(
    "commission_adjustment_type_key",
    "adjustment_types",
    "commission_adjustment_type_key",
)

# The source table of each warehouse query, and all lookup joins that supply its staging columns.
QUERY_LINEAGE = {
    "commission_items": (
        "commission_items",
        (_RUN_JOIN, _PRODUCT_JOIN, _ACCOUNT_JOIN, _REP_JOIN),
    ),
    "referral_payments": (
        "referral_payments",
        (_RUN_JOIN, _PRODUCT_JOIN, _ACCOUNT_JOIN, _PAYEE_JOIN, _ITEM_JOIN),
    ),
    "adjustment_items": (
        "commission_adjustments",
        (_RUN_JOIN, _SUPPLIER_JOIN, _ADJUSTMENT_TYPE_JOIN, _AGENCY_JOIN),
    ),
}

# Spark estimates any subset of these tables at the full table size and would plan a shuffle join.
# Materializing the subset lets Spark broadcast it, provided it is actually small.
_LARGE_TABLES = {"commission_items", "accounts", "reps", "agencies"}

TableReader = Callable[[str], DataFrame]


def prune_to_reject_candidates(
    spark: SparkSession, data_dir: str, entry: Entry, batch: Batch
) -> dict[str, DataFrame]:
    """Return subsets of a query's large tables that produce the same rejects as the full tables."""
    source, lookups = QUERY_LINEAGE[entry.name]
    definition = entry.read_definition()
    warehouse = FileWarehouse(spark, data_dir)
    current_rows = warehouse.current_rows(source, batch)
    candidates = materialize(
        _find_reject_candidates(
            current_rows, lookups, warehouse.table, definition.layout
        )
    )
    pruned = FileWarehouse(spark, data_dir, {source: candidates})
    lookup_tables = _get_referenced_rows(
        candidates, lookups, lambda name: pruned.needed_rows(name, definition, batch)
    )
    return {source: candidates, **lookup_tables}


def _find_reject_candidates(
    df: DataFrame,
    lookups: tuple[LookupJoin, ...],
    get_table: TableReader,
    layout: Layout,
    prefix: str = "",
) -> DataFrame:
    """Return rows that contain an invalid value or reference one through their lookup joins."""

    def find_invalid_keys(lookup: LookupJoin) -> DataFrame:
        invalid_rows = _find_reject_candidates(
            get_table(lookup.table), lookup.links, get_table, layout, lookup.prefix
        )
        keys = invalid_rows.select(
            F.col(lookup.key).alias(f"faulty_{lookup.foreign_key}")
        ).distinct()
        return materialize(keys) if lookup.table in _LARGE_TABLES else keys

    flagged = df.withColumns({prefix + name: F.col(name) for name in df.columns})
    is_candidate = conform.has_invalid_value(flagged, layout)
    for lookup, keys in zip(
        lookups, run_in_parallel(df.sparkSession, find_invalid_keys, lookups)
    ):
        invalid_key = F.col(keys.columns[0])
        flagged = flagged.join(keys, F.col(lookup.foreign_key) == invalid_key, "left")
        is_candidate |= invalid_key.isNotNull()
    return flagged.filter(is_candidate).select(df.columns)


def _get_referenced_rows(
    df: DataFrame, lookups: tuple[LookupJoin, ...], get_table: TableReader
) -> dict[str, DataFrame]:
    """Recursively filter each large lookup table to the rows referenced by ``df``."""
    lookup_tables = {}
    for lookup in lookups:
        if lookup.table in _LARGE_TABLES:
            keys = df.select(F.col(lookup.foreign_key).alias(lookup.key)).distinct()
            referenced = materialize(
                get_table(lookup.table).join(keys, lookup.key, "left_semi")
            )
            lookup_tables |= {
                lookup.table: referenced,
                **_get_referenced_rows(referenced, lookup.links, get_table),
            }
    return lookup_tables
