"""Strict JSON parsing and canonical JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from graphsync.functions.binding import let


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parsers stop after the first value, so they accept ``[] x``. To detect this, the text is
    wrapped in a two-element array with its own hash as a trailing sentinel. Trailing content either
    breaks the parse or shifts the sentinel, and the text cannot forge it by containing its own hash.
    """
    sentinel = xxhash64(text)
    parsed_pair = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return let(
        parsed_pair,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def to_compact_json(value: Column | str) -> Column:
    """Serialize to JSON without extra whitespace, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
