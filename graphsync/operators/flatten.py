"""Flatten dynamic property lists into typed columns.

Parsing is strict: values are never trimmed or coerced, and a string that is invalid for the target type becomes null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    col,
    lit,
    regexp_substr,
    size,
    sort_array,
    when,
)

from graphsync.functions.properties import strip_reserved, get_property_values


@dataclass(frozen=True)
class Field:
    """An output column, computed by applying ``convert`` to the array of one property's non-null values."""

    property: str
    convert: Callable[[Column], Column]


def text(name: str) -> Field:
    """Define a string field holding the property's minimum value."""
    return Field(name, array_min)


def integer_field(name: str) -> Field:
    """Define a field that casts the minimum value to bigint if it consists of 1 to 18 digits."""
    return _numeric_field(name, "[0-9]{1,18}", "bigint")


def decimal_field(name: str, precision: int = 12, scale: int = 2) -> Field:
    """Define a field that casts the minimum value to decimal if it is a plain unsigned number that fits exactly."""
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    return _numeric_field(
        name,
        f"[0-9]{{1,{precision - scale}}}{fraction_pattern}",
        f"decimal({precision},{scale})",
    )


def joined_field(name: str, separator: str = ",") -> Field:
    """Define a field that concatenates the sorted distinct values, or is null if there are none."""
    return Field(
        name,
        lambda values: when(
            size(values) > 0, array_join(sort_array(array_distinct(values)), separator)
        ),
    )


def flatten(
    stored_nodes: DataFrame, label: str, columns: Mapping[str, Field]
) -> DataFrame:
    """Return one row per node with the given label. ``n_other`` counts the unmapped, non-reserved entries."""
    mapped_properties = [field.property for field in columns.values()]
    unmapped_entries = F.filter(
        strip_reserved("properties"),
        lambda entry: ~entry["name"].isin(mapped_properties),
    )
    return stored_nodes.filter(col("node_label") == label).select(
        "node_name",
        *(
            field.convert(get_property_values("properties", field.property)).alias(name)
            for name, field in columns.items()
        ),
        size(unmapped_entries).alias("n_other"),
    )


def _numeric_field(name: str, pattern: str, data_type: str) -> Field:
    return Field(
        name,
        lambda values: regexp_substr(array_min(values), lit(rf"\A{pattern}\z")).cast(
            data_type
        ),
    )
