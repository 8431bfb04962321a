"""Parse, sort, compare and serialize property lists.

Entries are unordered, and both names and whole entries may be duplicated. The **content** of a
list is the multiset of its non-reserved entries; change detection only considers content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from graphsync.functions.binding import let
from graphsync.functions.json_text import to_compact_json, parse_strict_json
from graphsync.model import PROPERTY_LIST_SCHEMA, RESERVED_NAMES

# Canonical property list format. All quantifiers are possessive to avoid stack overflows on long inputs.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALUE = rf"(?:{_STRING}|null|true|false|0|-?[1-9][0-9]*+)"
_ENTRY = _SPACE.join(
    [r"\{", '"name"', ":", _STRING, ",", '"value"', ":", _VALUE, r"\}", ""]
)
_CANONICAL_LIST = _SPACE.join(
    [r"\A", r"\[", rf"(?:{_ENTRY}(?:,{_SPACE}{_ENTRY})*+)?+\]", r"\z"]
)
# Captures everything before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)([0-9-][0-9.eE+-]*+)'
# Captures a "value" key and its number, if the number has a fractional part or an exponent.
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_FRACTIONAL_VALUE = rf'("value"{_SPACE}:{_SPACE})({_FRACTION})'


def is_well_formed(text: Column) -> Column:
    """Check that the text is a single strict JSON array of objects that all have a string ``name``.

    A regex fast path accepts the canonical format. Other inputs fall back to a more expensive strict parse.
    """
    return coalesce(
        text.rlike(_CANONICAL_LIST) | _is_list_of_named_objects(text), lit(False)
    )


def parse_properties(text: Column) -> Column:
    """Parse a JSON string into a property list, returning null if it is malformed.

    Missing values become null, and non-string values are kept as JSON text. Spark's parser would convert
    numbers to doubles, so each is wrapped in a marker-delimited string and unwrapped after parsing.
    The marker is the input's own hash, which the input cannot contain. Canonical inputs skip the wrapping.
    """

    def parse(marker: Column) -> Column:
        wrapped = _wrap_numbers(text, _NEXT_NUMBER, marker)
        json_text = when(marker.isNull(), text).when(
            _is_list_of_named_objects(text), wrapped
        )
        return let(
            from_json(json_text, PROPERTY_LIST_SCHEMA),
            lambda entries: _unwrap_numbers(entries, marker),
        )

    return let(when(~text.rlike(_CANONICAL_LIST), _build_marker(text)), parse)


def escape_decimals(document: Column) -> Column:
    """Escape decimal property values nested in a JSON document, so parsing preserves literals such as ``19.90``."""
    return _wrap_numbers(document, _FRACTIONAL_VALUE, _build_marker(document))


def unescape_decimals(records: Column, document: Column) -> Column:
    """Reverse ``escape_decimals(document)`` in the ``properties`` field of the records parsed from it."""

    def unescape(parsed: Column, marker: Column) -> Column:
        unescaped = transform(
            parsed,
            lambda record: record.withField(
                "properties", _unwrap_numbers(record["properties"], marker)
            ),
        )
        return when(marker.isNull(), parsed).otherwise(unescaped)

    optional_marker = when(document.rlike(_FRACTIONAL_VALUE), _build_marker(document))
    return let(
        records,
        lambda parsed: let(optional_marker, lambda marker: unescape(parsed, marker)),
    )


def sort_properties(properties: Column | str) -> Column:
    """Sort entries by name, then by value with nulls first."""
    return sort_array(properties)


def strip_reserved(properties: Column | str) -> Column:
    """Remove the store's reserved metadata entries. Names are case-sensitive."""
    return F.filter(properties, lambda entry: ~_is_reserved(entry))


def filter_reserved(properties: Column | str) -> Column:
    """Keep only the store's reserved metadata entries."""
    return F.filter(properties, _is_reserved)


def content(properties: Column | str) -> Column:
    """Return the sorted non-reserved entries, the canonical form used for comparison."""
    return sort_properties(strip_reserved(properties))


def same_entries(left: Column | str, right: Column | str) -> Column:
    """Check whether two lists are equal as multisets, ignoring order but counting duplicates."""
    return sort_properties(left).eqNullSafe(sort_properties(right))


def same_content(left: Column | str, right: Column | str) -> Column:
    """Check whether two lists are equal, ignoring order and reserved entries."""
    return same_entries(strip_reserved(left), strip_reserved(right))


def replace_properties(stored: Column, incoming: Column) -> Column:
    """Replace the stored list with the incoming one, preserving stored reserved entries that it does not override."""
    preserved = F.filter(
        filter_reserved(stored),
        lambda entry: ~array_contains(incoming["name"], entry["name"]),
    )
    return sort_properties(concat(incoming, preserved))


def get_property_values(properties: Column | str, name: str) -> Column:
    """Return all non-null values of the named property."""
    return F.filter(
        properties, lambda entry: (entry["name"] == name) & entry["value"].isNotNull()
    )["value"]


def get_property_value(properties: Column | str, name: str) -> Column:
    """Return the minimum non-null value of the named property, or null if there is none."""
    return array_min(get_property_values(properties, name))


def coalesce_properties(properties: Column | str) -> Column:
    """Replace a null property list with an empty list."""
    return coalesce(properties, array().cast(PROPERTY_LIST_SCHEMA))


def to_sorted_json(properties: Column | str) -> Column:
    """Serialize to canonical JSON, so equal lists produce identical strings."""
    return to_compact_json(sort_properties(properties))


def serialize_properties(df: DataFrame, *columns: str) -> DataFrame:
    """Serialize property list columns (``properties`` by default) to sorted JSON, to produce a flat schema."""
    return df.withColumns(
        {column: to_sorted_json(column) for column in columns or ("properties",)}
    )


def _is_list_of_named_objects(text: Column) -> Column:
    entries = parse_strict_json(text).try_cast("array<struct<name:variant>>")
    return forall(entries, lambda entry: schema_of_variant(entry["name"]) == "STRING")


def _build_marker(text: Column) -> Column:
    return concat(lit("#"), F.hex(xxhash64(text)), lit("#"))


def _wrap_numbers(text: Column, pattern: str, marker: Column) -> Column:
    """Wrap the pattern's second capture group in a marker-delimited JSON string."""
    return regexp_replace(
        text, pattern, concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
    )


def _unwrap_numbers(entries: Column, marker: Column) -> Column:
    """Strip markers from entry values, along with the quotes that wrapped numbers retain inside nested values."""

    def unwrap(entry: Column) -> Column:
        value = entry["value"]
        for delimiter in (concat(lit('"'), marker), concat(marker, lit('"')), marker):
            value = replace(value, delimiter)
        return struct(entry["name"].alias("name"), value.alias("value"))

    return when(marker.isNull(), entries).otherwise(transform(entries, unwrap))


def _is_reserved(entry: Column) -> Column:
    return entry["name"].isin(*RESERVED_NAMES)
