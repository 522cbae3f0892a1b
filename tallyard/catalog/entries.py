"""Parse catalog files and the query definitions they reference."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tallyard.catalog.layout import Field, Layout

NIGHTLY = Path(__file__).with_name("nightly.toml")
CRM_ACCOUNTS = Path(__file__).with_name("crm_accounts.toml")
BILLED_ACCOUNTS = Path(__file__).with_name("billed_accounts.toml")

WAREHOUSE, CRM = "warehouse", "crm"


class DefinitionError(Exception):
    """Raised when a query definition is missing or malformed."""


@dataclass(frozen=True)
class Lookup:
    """A hint that a query only uses rows of ``table`` whose ``key`` is returned by ``wanted``.

    ``wanted`` is a SQL query and the key is an integer. The hint speeds up file scans; databases
    rely on their indexes instead.
    """

    table: str
    key: str
    wanted: str


@dataclass(frozen=True)
class Definition:
    """An extract query and its staging schema.

    ``query`` is SQL text for a warehouse, or the object name for the CRM. ``split_by`` is the
    integer partition column for parallel database reads. A CRM query may set ``where``, a Spark
    SQL predicate over its staged columns and over ``filter_fields``, which are not staged.
    """

    query: str
    layout: Layout
    split_by: str | None = None
    lookup: Lookup | None = None
    where: str | None = None
    filter_fields: tuple[Field, ...] = ()


@dataclass(frozen=True)
class Entry:
    """A named source query and its target staging table."""

    source: str
    kind: str
    name: str
    table: str
    definition_file: Path

    def read_definition(self) -> Definition:
        """Read the definition on demand, so one invalid file doesn't fail the whole catalog."""
        try:
            config = tomllib.loads(self.definition_file.read_text(encoding="utf-8"))
            layout = Layout.parse(config["columns"], config.get("key"))
            if self.kind == CRM:
                full_layout = Layout.parse(
                    config["columns"] | config.get("filter_columns", {})
                )
                return Definition(
                    config["object"],
                    layout,
                    where=config.get("where"),
                    filter_fields=full_layout.fields[len(layout.fields) :],
                )
            query_file = self.definition_file.parent / config["query_file"]
            query = query_file.read_text(encoding="utf-8")
            lookup = Lookup(**config["lookup"]) if "lookup" in config else None
            return Definition(query, layout, config.get("split_by"), lookup)
        except (OSError, ValueError, KeyError, TypeError) as error:
            raise DefinitionError(
                f"can't read {self.definition_file}: {error!r}"
            ) from error


@dataclass(frozen=True)
class Catalog:
    """The entries of one or more catalog files."""

    entries: tuple[Entry, ...]

    @classmethod
    def read(cls, *files: str | Path) -> Catalog:
        """Read and combine catalog files, defaulting to the nightly catalog."""
        entries = tuple(
            entry for file in files or [NIGHTLY] for entry in _read_entries(Path(file))
        )
        if len({entry.table for entry in entries}) < len(entries):
            raise ValueError("two catalog entries are routed to the same table")
        return cls(entries)

    def entry(self, table: str) -> Entry:
        """Return the entry that loads the given staging table."""
        for entry in self.entries:
            if entry.table == table:
                return entry
        raise KeyError(f"no catalog entry feeds {table}")

    def of_kind(self, kind: str) -> list[Entry]:
        return [entry for entry in self.entries if entry.kind == kind]


def _read_entries(file: Path) -> Iterator[Entry]:
    for source, config in tomllib.loads(file.read_text(encoding="utf-8")).items():
        if config["kind"] not in (WAREHOUSE, CRM):
            raise ValueError(f"source {source} has the unknown kind {config['kind']!r}")
        for name, definition_file in config["queries"].items():
            table = config["table_prefix"] + name
            yield Entry(
                source, config["kind"], name, table, file.parent / definition_file
            )
