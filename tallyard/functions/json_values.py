"""Preserve the type and original formatting of JSON values through ``from_json``.

When parsing values as strings, ``from_json`` can't distinguish ``false`` from ``"false"`` and
rewrites ``1.50`` as ``1.5``. Numeric ids and the soft-delete flag depend on these distinctions, so
:func:`tag` converts every scalar to a type-tagged string before Spark parses the text:

==============  ================================
JSON            parsed value
==============  ================================
``"abc"``       ``:abc`` (member names likewise)
``1.50``        ``1.50:``
``false``       ``false:``
object, array   its tagged JSON text
``null``        null
==============  ================================

The other functions in this module operate on these parsed values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUE, FALSE = "true:", "false:"
METADATA_MEMBER = "attributes"
RELATED_LIST_MEMBER = "records"

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Unquoted literals are only tagged in value positions, so malformed JSON stays malformed.
_LITERAL = rf"(?=[-\dtf])(?<=[\s:,\[])({_NUMBER}|true|false)(?=\s*+[,\]}}])"
_SCALAR = rf'"(?<!\\")({_STRING_CONTENT})"|{_LITERAL}'
_UNESCAPED_TAGGED = r'"(?::([^"]*+)(")|([^":]*+):")'
_NEEDS_NO_ESCAPE = r'\A[^"\\\x00-\x1f]*+\z'


def tag(json_text: Column) -> Column:
    """Tag every scalar and member name in a JSON document."""
    return F.regexp_replace(json_text, _SCALAR, '"$2:$1"')


def quote_number(json_text: Column, member: str) -> Column:
    """Quote only the numeric values of members named ``member``, instead of tagging all scalars."""
    return F.regexp_replace(
        json_text, rf'("\Q{member}\E"\s*+:\s*+)({_NUMBER})', '$1"$2"'
    )


def tagged_name(member: str) -> str:
    """Return a member's name as it appears after tagging."""
    return f":{member}"


def from_text(text: Column) -> Column:
    """Encode text as a tagged string value."""
    return F.concat(F.lit(":"), text)


def is_text(value: Column) -> Column:
    return value.startswith(":")


def is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def json_type(value: Column) -> Column:
    """Return the value's type: ``null``, ``text``, ``nested``, ``boolean`` or ``number``."""
    return (
        F.when(value.isNull(), "null")
        .when(is_text(value), "text")
        .when(is_nested(value), "nested")
        .when(value.isin(TRUE, FALSE), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Decode a JSON string, returning null for any other value."""
    return F.when(is_text(value), _strip_tag(value))


def as_boolean(value: Column) -> Column:
    """Decode a JSON boolean, returning null for anything else, including the string ``"true"``."""
    return F.when(value == TRUE, True).when(value == FALSE, False)


def scalar_to_string(scalar: Column) -> Column:
    """Return the text of a string, or the original literal of a number or boolean."""
    return F.when(is_text(scalar), _strip_tag(scalar)).otherwise(
        F.substring_index(scalar, ":", 1)
    )


def member_of(value: Column, name: str) -> Column:
    """Return a nested object's member, or null if it is missing or the value is not an object."""
    tagged_key = tagged_name(name)
    return F.when(
        value.startswith("{"), F.from_json(value, f"`{tagged_key}` string")[tagged_key]
    )


def flattened(value: Column) -> Column:
    """Flatten a tagged value to a single string.

    A related list becomes ``<n> records``. Any other object becomes compact JSON without its
    metadata member, or null if no members remain. An array becomes compact JSON.
    """
    records = member_of(value, RELATED_LIST_MEMBER)
    content = F.when(value.startswith("["), value).otherwise(
        drop_member(value, METADATA_MEMBER)
    )
    return (
        F.when(value.isNull() | ~is_nested(value), scalar_to_string(value))
        .when(
            records.startswith("["),
            F.format_string("%s records", F.json_array_length(records)),
        )
        .otherwise(untag(content))
    )


def drop_member(tagged_object: Column, name: str) -> Column:
    """Drop the top-level member ``name`` from a tagged object; return null if no members remain."""
    return drop_map_member(F.from_json(tagged_object, "map<string,string>"), name)


def drop_map_member(members: Column, name: str) -> Column:
    """Like :func:`drop_member`, for an object that is already parsed into a map."""

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        value_json = F.when(is_nested(value), value).otherwise(_quote_string(value))
        return F.concat_ws(":", _quote_string(entry["key"]), value_json)

    def wrap_in_braces(body: Column) -> Column:
        return F.when(body != "", F.concat(F.lit("{"), body, F.lit("}")))

    entries = F.filter(
        F.map_entries(members), lambda entry: entry["key"] != tagged_name(name)
    )
    return _let(
        F.array_join(F.transform(entries, serialize_entry), ","), wrap_in_braces
    )


def untag(tagged_json: Column) -> Column:
    """Undo :func:`tag` on compact JSON, writing non-ASCII characters unescaped.

    Only strings with escape sequences are parsed and reserialized; the rest just have their tag
    stripped.
    """

    def strip_tags(unescaped: Column) -> Column:
        return F.regexp_replace(unescaped, _UNESCAPED_TAGGED, "$2$1$2$3")

    def untag_token(token: Column) -> Column:
        reserialized = _escape_string(_strip_tag(F.get_json_object(token, "$")))
        return F.when(token.contains("\\"), reserialized).otherwise(strip_tags(token))

    def untag_document(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(f'"{_STRING_CONTENT}"|[^"]++'), 0)
        untagged_json = F.array_join(F.transform(tokens, untag_token), "")
        return F.when(text.contains("\\"), untagged_json).otherwise(strip_tags(text))

    return _let(tagged_json, untag_document)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is used."""
    return F.transform(F.array(value), func)[0]


def _strip_tag(value: Column) -> Column:
    return F.substr(value, F.lit(2))


def _quote_string(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(_NEEDS_NO_ESCAPE), F.concat(F.lit('"'), text, F.lit('"')))
        .otherwise(_escape_string(text))
    )


def _escape_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
