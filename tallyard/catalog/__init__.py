"""Catalog of the named queries that a load runs and the schemas of their staging tables.

The catalog is plain configuration. A catalog file lists each source's queries, and each query has
a definition file declaring its staging columns. ``nightly.toml`` configures the nightly load.
"""

from tallyard.catalog.entries import (
    BILLED_ACCOUNTS,
    CRM,
    CRM_ACCOUNTS,
    NIGHTLY,
    WAREHOUSE,
    Catalog,
    Definition,
    DefinitionError,
    Entry,
    Lookup,
)
from tallyard.catalog.layout import Field, Layout

__all__ = [
    "BILLED_ACCOUNTS",
    "CRM",
    "CRM_ACCOUNTS",
    "NIGHTLY",
    "WAREHOUSE",
    "Catalog",
    "Definition",
    "DefinitionError",
    "Entry",
    "Field",
    "Layout",
    "Lookup",
]
