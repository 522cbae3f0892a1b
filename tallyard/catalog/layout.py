"""Schema definitions for staging tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from tallyard.functions.money import MONEY, RATE, NumberFormat

_NUMBER_FORMATS = {"money": MONEY, "rate": RATE}
_SPARK_TYPES = {
    "text": "string",
    "money": MONEY.data_type.simpleString(),
    "rate": RATE.data_type.simpleString(),
    "int": "int",
    "bigint": "bigint",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A staging column. ``width`` is the maximum length of a text column, in code points.

    A CRM column maps to the record member of the same name unless ``member`` overrides it.
    ``member`` may be a dotted path into a related record, such as ``Supplier__r.Name``.
    """

    source_name: str
    kind: str
    width: int | None = None
    member: str | None = None

    @classmethod
    def parse(cls, source_name: str, declaration: str | Mapping[str, str]) -> Field:
        """Parse a type like ``money`` or ``text(50)``, or a mapping of ``type`` and ``member``."""
        if not source_name.isidentifier():
            raise ValueError(f"{source_name!r} is no valid column name")
        member = None
        if isinstance(declaration, Mapping):
            member = declaration["member"]
            declaration = declaration["type"]
            if not re.fullmatch(r"\w+(\.\w+)*", member):
                raise ValueError(f"{member!r} is no valid member name")
        if width_match := re.fullmatch(r"text\((\d+)\)", declaration):
            return cls(source_name, "text", int(width_match[1]), member)
        if declaration not in _SPARK_TYPES:
            raise ValueError(
                f"column {source_name} has the unknown type {declaration!r}"
            )
        return cls(source_name, declaration, member=member)

    @property
    def name(self) -> str:
        """The staging column name. CRM names are mixed case; staging names are lowercase."""
        return self.source_name.lower()

    @property
    def path(self) -> list[str]:
        """The path segments to this column's value in a CRM record."""
        return (self.member or self.source_name).split(".")

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self.kind]

    @property
    def number_format(self) -> NumberFormat | None:
        return _NUMBER_FORMATS.get(self.kind)


@dataclass(frozen=True)
class Layout:
    """A staging table schema: ordered columns, excluding lineage columns, and an optional key."""

    fields: tuple[Field, ...]
    key: str | None = None

    @classmethod
    def parse(cls, columns: Mapping[str, str], key: str | None = None) -> Layout:
        fields = tuple(
            Field.parse(name, declaration) for name, declaration in columns.items()
        )
        layout = cls(fields, key and key.lower())
        if not fields or len(set(layout.names)) < len(fields):
            raise ValueError("a layout needs columns with distinct names")
        if layout.key and layout.key not in layout.names:
            raise ValueError(f"the key {key} is no declared column")
        return layout

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.names.index(name)]
